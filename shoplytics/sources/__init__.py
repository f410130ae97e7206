"""Readers for the raw landing tables and writers for the serving tables."""

from shoplytics.sources.tables import (
    APP_LOG_RAW_SCHEMA,
    ORDER_CHANGE_LOG_SCHEMA,
    ORDER_MESSAGES_SCHEMA,
    SALE_DAYCOUNT_SCHEMA,
    read_table,
    stream_table,
    table_path,
)

__all__ = [
    "APP_LOG_RAW_SCHEMA",
    "ORDER_CHANGE_LOG_SCHEMA",
    "ORDER_MESSAGES_SCHEMA",
    "SALE_DAYCOUNT_SCHEMA",
    "read_table",
    "stream_table",
    "table_path",
]
