"""Serving tables: date-partitioned Parquet written so reruns are repeatable.

* ``replace_partitions`` overwrites only the partitions present in the DataFrame
  (dynamic partition overwrite), so re-exporting a day replaces that day and leaves
  every other day untouched.
* ``append_rows`` appends; callers make appends idempotent themselves (anti-joins).
* ``create_serving_tables`` declares the three serving tables with fixed schemas.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DAU_TABLE_SCHEMA = (
    "mid string, uid string, os string, appid string, area string, ch string, vs string, "
    "event_time timestamp, log_hour string, log_hour_minute string, log_seq bigint, log_date string"
)
ORDER_TABLE_SCHEMA = (
    "msg_seq bigint, area string, consignee string, order_comment string, consignee_tel string, "
    "operate_time string, order_status string, payment_way string, user_id string, img_url string, "
    "expire_time string, delivery_address string, create_time string, tracking_no string, "
    "parent_order_id string, out_trade_no string, id string, trade_body string, "
    "total_amount decimal(18,2), create_hour string, create_hour_minute string, create_date string"
)
SALE_TABLE_SCHEMA = (
    "user_id string, sku_id string, user_gender string, user_age int, user_level string, "
    "sku_price decimal(18,2), sku_name string, sku_tm_id string, sku_category1_id string, "
    "sku_category2_id string, sku_category3_id string, sku_category1_name string, "
    "sku_category2_name string, sku_category3_name string, spu_id string, sku_num bigint, "
    "order_count bigint, order_amount decimal(18,2), name_tokens array<string>, "
    "category_tokens array<string>, dt string"
)

# Columns of the sale table with so many values that single ones are worth looking up in Bloom filters.
SALE_LOOKUPS = ("user_id", "sku_id", "spu_id")

SERVING_TABLES = {
    "dau": (DAU_TABLE_SCHEMA, "log_date"),
    "orders": (ORDER_TABLE_SCHEMA, "create_date"),
    "sales": (SALE_TABLE_SCHEMA, "dt"),
}


def replace_partitions(
    df: DataFrame, path: str, partition_by: str, max_records_per_file: int | None = None, lookups: tuple[str, ...] = ()
) -> None:
    """Write ``df`` under ``path``, replacing only the ``partition_by`` values it contains.

    Rows are not shuffled by the partition column first: that would send every row of a
    day to one task, and one day may hold a large share of the data. Each task writes its
    own rows of each day; ``max_records_per_file`` bounds the file size. Files get a Bloom filter for
    each column of ``lookups``, so that a search for one value skips most of them. That pays for columns
    of many values; for others the files' dictionaries do the same.
    """
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition_by)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    for column in lookups:
        writer = writer.option(f"parquet.bloom.filter.enabled#{column}", "true").option(f"parquet.enable.dictionary#{column}", "false")
    writer.parquet(path)


def append_rows(df: DataFrame, path: str, partition_by: str) -> None:
    """Append ``df`` to the table at ``path``."""
    df.write.mode("append").partitionBy(partition_by).parquet(path)


def read_if_written(spark: SparkSession, path: str, schema: str, table: str | None = None) -> DataFrame | None:
    """The table at ``path``, or None if nothing has been written there. Other errors are raised.

    If ``path`` is a part of a partitioned table, ``table`` is where that one starts.
    """
    try:
        return spark.read.schema(schema).option("basePath", table or path).parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def day_folder(path: str, day_column: str, *days: str | None) -> str:
    """The folders of some days in a table partitioned by ``day_column`` first, as one path pattern."""
    names = ",".join("__HIVE_DEFAULT_PARTITION__" if day is None else day for day in days)
    return f"{path}/{day_column}={{{names}}}" if len(days) > 1 else f"{path}/{day_column}={names}"


def read_days(spark: SparkSession, path: str, schema: str, day_column: str, days: list[str | None]) -> DataFrame | None:
    """The rows of ``days`` in the table at ``path``, None if there are none. No other day's folder is looked into."""
    if not days:
        return None
    return read_if_written(spark, day_folder(path, day_column, *days), schema, path)


def unwritten(batch: DataFrame, keys: list[str], day_column: str, read: Callable[[list[str | None]], DataFrame | None]) -> DataFrame:
    """The rows of a micro-batch that are not among those that ``read`` gives for the batch's days.

    Rows equal in ``keys`` are copies of each other and so of one day. Repeats within the batch are
    dropped too. Of the days read, only the batch's range of the last key is compared.
    """
    unique, last = batch.dropDuplicates(keys), keys[-1]
    spans = batch.groupBy(day_column).agg(F.min(last).alias("low"), F.max(last).alias("high")).collect()
    written = read([s[day_column] for s in spans])
    if written is None:
        return unique
    others = written.where(F.col(last).between(min(s["low"] for s in spans), max(s["high"] for s in spans)))
    return unique.join(others.select(keys), keys, "left_anti")


def unwritten_rows(batch: DataFrame, batch_id: int, path: str, keys: list[str], day_column: str) -> DataFrame:
    """The rows of a micro-batch that no other batch has written to the table at ``path``.

    The table is partitioned by ``day_column``. Rows of an earlier attempt at the same batch do not
    count, as the replay overwrites them.
    """
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in batch.select(*keys, day_column).schema)

    def read(days: list[str | None]) -> DataFrame | None:
        written = read_days(batch.sparkSession, path, f"{schema}, batch_id bigint", day_column, days)
        return written and written.where(F.col("batch_id") != batch_id)

    return unwritten(batch, keys, day_column, read)


def write_batch(rows: DataFrame, batch_id: int, path: str, *partition_by: str) -> None:
    """Write a micro-batch under its own ``batch_id``, replacing an earlier attempt at it."""
    (
        rows.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by, "batch_id")
        .parquet(path)
    )


def read_serving(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a serving table with its declared schema (partition values stay strings)."""
    schema, _ = SERVING_TABLES[table]
    return spark.read.schema(schema).parquet(path)


def create_serving_tables(spark: SparkSession, root: str, database: str | None = None) -> dict[str, str]:
    """Declare the DAU, order and sale tables under ``root`` if they do not exist.

    Each table is registered in the session catalog as an external Parquet table with
    its declared schema and its date partition column. Returns name -> location.
    """
    locations = {}
    for name, (schema, part) in SERVING_TABLES.items():
        location = f"{root.rstrip('/')}/{name}"
        qualified = f"{database}.{name}" if database else name
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {qualified} ({schema}) USING parquet "
            f"PARTITIONED BY ({part}) LOCATION '{location}'"
        )
        locations[name] = location
    return locations
