"""Raw landing tables: the collector's bodies, the order topic, the change feed and sales.

Each table is one Parquet file or folder named ``<table>.parquet`` inside a data folder.
Batch reads go through ``spark.read.parquet`` so Catalyst prunes columns and pushes
filters into the scan. Stream reads use the file source with a declared schema.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

APP_LOG_RAW_SCHEMA = "log_seq bigint, received_at timestamp, body string"
ORDER_MESSAGES_SCHEMA = "msg_seq bigint, topic_ts timestamp, value string"
ORDER_CHANGE_LOG_SCHEMA = "entry_seq bigint, received_at timestamp, entry string"
SALE_DAYCOUNT_SCHEMA = (
    "user_id string, sku_id string, user_gender string, user_age string, "
    "user_level string, sku_price string, sku_name string, sku_tm_id string, "
    "sku_category1_id string, sku_category2_id string, sku_category3_id string, "
    "sku_category1_name string, sku_category2_name string, sku_category3_name string, "
    "spu_id string, sku_num bigint, order_count string, order_amount string, dt string"
)

SCHEMAS = {
    "app_log_raw": APP_LOG_RAW_SCHEMA,
    "order_messages": ORDER_MESSAGES_SCHEMA,
    "order_change_log": ORDER_CHANGE_LOG_SCHEMA,
    "sale_daycount": SALE_DAYCOUNT_SCHEMA,
}

BATCH_BYTES = 64 << 30  # how much of a backlog a stream takes at once
REPLAY_ROWS = 5_000_000  # rows of a table replayed at once


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of one table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming read of one table, in batches of about ``BATCH_BYTES`` or the given files.

    A folder ``<name>.parquet`` is watched for new files. A single file of that name is
    read through its parent folder with a glob filter, which the file source requires.
    """
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    if os.path.isfile(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def replay(table: DataFrame, key: str, landing: str, consume: Callable[[DataFrame], None], batches: int = 4) -> None:
    """Replay a stored table as a stream in the order of ``key``, in ``batches`` or more parts.

    Each part lands in ``landing`` before ``consume`` gets the stream over that folder, which it runs
    until all is read; its checkpoint makes it go on where it stopped. Rows equal in ``key`` stay
    together.
    """
    parts = max(batches, -(-table.count() // REPLAY_ROWS))
    cuts = table.agg(F.percentile_approx(key, [i / parts for i in range(1, parts)], 100 * parts)).first()[0] or []
    bounds = [None, *sorted(set(cuts)), None]
    for low, high in zip(bounds, bounds[1:]):
        part = table if low is None else table.where(F.col(key) > F.lit(low))
        part = part if high is None else part.where(F.col(key) <= F.lit(high))
        part.write.mode("append").parquet(landing)
        consume(table.sparkSession.readStream.schema(table.schema).parquet(landing))
