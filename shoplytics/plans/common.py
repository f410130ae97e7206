"""Default parameters and small helpers shared by the named jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplytics.operators import activity
from shoplytics.sources.tables import read_table

# Defaults used when a job is run without explicit parameters.
DEFAULT_DAY = "2024-03-05"
DEFAULT_DEVICE = "mid_7"
DEFAULT_CUT = "2024-03-08 00:00:00"
DEFAULT_KEYWORD = "Red 手机"
DEFAULT_FACET = "sku_tm_id"
DEFAULT_TOP_N = 10


def raw_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "app_log_raw")


def launch_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.launches(raw_logs(spark, data_dir))


def event_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.events(raw_logs(spark, data_dir))
