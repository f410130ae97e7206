"""Small raw tables built inside tests.

All values here are made up for the tests: device ids, phone numbers, names and
messages are invented to exercise one rule each.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

from shoplytics.sources.tables import (
    APP_LOG_RAW_SCHEMA,
    ORDER_CHANGE_LOG_SCHEMA,
    ORDER_MESSAGES_SCHEMA,
    SALE_DAYCOUNT_SCHEMA,
)

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    """``yyyy-MM-dd HH:mm:ss`` as an aware UTC datetime."""
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def ms(text: str) -> int:
    return int(ts(text).timestamp() * 1000)


def body(**fields) -> str:
    return json.dumps(fields, ensure_ascii=False)


def launch(mid: str, at: str, uid: str = "1", **extra) -> str:
    return body(type="startup", mid=mid, uid=uid, os="ios", appid="app", area="north", ts=ms(at), **extra)


def logs(spark: SparkSession, rows: list[tuple[int, str, str]]) -> DataFrame:
    """``(log_seq, received_at text, body)`` rows as an app_log_raw table."""
    return spark.createDataFrame([(seq, ts(at), b) for seq, at, b in rows], APP_LOG_RAW_SCHEMA)


def messages(spark: SparkSession, rows: list[tuple[int, str, str]]) -> DataFrame:
    return spark.createDataFrame([(seq, ts(at), v) for seq, at, v in rows], ORDER_MESSAGES_SCHEMA)


def changes(spark: SparkSession, rows: list[tuple[int, str, str]]) -> DataFrame:
    return spark.createDataFrame([(seq, ts(at), e) for seq, at, e in rows], ORDER_CHANGE_LOG_SCHEMA)


SALE_FIELDS = [f.split()[0] for f in SALE_DAYCOUNT_SCHEMA.split(", ")]


def sales(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Sale rows from dicts; missing fields are null."""
    defaults = {"sku_num": 1, "dt": "2024-03-05", "user_id": "u", "sku_id": "s"}
    data = [tuple({**defaults, **r}.get(f) for f in SALE_FIELDS) for r in rows]
    return spark.createDataFrame(data, SALE_DAYCOUNT_SCHEMA)


def image(**values) -> list[dict]:
    return [{"name": k, "value": v} for k, v in values.items()]


def entry(event: str, rows: list[tuple[list, list]], table: str = "order_info", database: str = "shop",
          execute_time: int = 0, entry_type: str = "ROWDATA") -> str:
    return json.dumps(
        {
            "entry_type": entry_type,
            "database_name": database,
            "table_name": table,
            "event_type": event,
            "execute_time": execute_time,
            "rows": [{"before": b, "after": a} for b, a in rows],
        }
    )
