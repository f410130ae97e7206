"""Active devices of any range of days, from one exact bitmap of devices per day.

Every device gets a number once, and a day keeps a bit per device. The bits of a range are the
union of its days' bits, so no launch is read again and a device active on several days counts
once. Bitmaps are stored in buckets of 32,768 devices, which spread over tasks.

``<root>/devices`` holds ``(mid, number)``, ``<root>/days`` the bitmaps, partitioned by day.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.functions.time import validate_day
from shoplytics.operators.activity import device_days
from shoplytics.operators.ranking import with_global_position
from shoplytics.session import materialize
from shoplytics.sources import sinks

DEVICES_SCHEMA = "mid string, number bigint"
BUCKET_BYTES = 4096
DAYS_SCHEMA = "bucket bigint, devices binary, log_date string"


def _number_devices(spark: SparkSession, mids: DataFrame, path: str) -> DataFrame:
    """The numbers of all devices so far, after giving the next ones to those of ``mids`` that have none."""
    known = sinks.read_if_written(spark, path, DEVICES_SCHEMA)
    last = 0
    if known is not None:
        mids = mids.join(known.select("mid"), "mid", "left_anti")
        last = known.agg(F.max("number")).first()[0] or 0
    with_global_position(mids, [F.col("mid")], "number", last + 1).write.mode("append").parquet(path)
    return spark.read.schema(DEVICES_SCHEMA).parquet(path)


def add_launches(launches: DataFrame, root: str) -> None:
    """Add the devices of ``launches(mid, log_date)`` to the bitmaps of their days.

    Only days with a launch here are read and written again, so new and late launches leave all
    other days as they are. Adding the same launches twice changes nothing.
    """
    spark = launches.sparkSession
    pairs = materialize(device_days(launches))
    numbers = _number_devices(spark, pairs.select("mid").distinct(), f"{root}/devices")
    bits = pairs.join(numbers, "mid").groupBy("log_date", F.bitmap_bucket_number("number").alias("bucket"))
    new = bits.agg(F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("devices"))
    days = [r.log_date for r in pairs.select("log_date").distinct().collect()]
    stored = sinks.read_days(spark, f"{root}/days", DAYS_SCHEMA, "log_date", days)
    if stored is not None:
        new = stored.select("log_date", "bucket", "devices").unionByName(new)
    merged = new.groupBy("log_date", "bucket").agg(F.bitmap_or_agg("devices").alias("devices"))
    # Written elsewhere first, as it is made from the partitions that it replaces.
    sinks.replace_partitions(materialize(merged), f"{root}/days", "log_date")


def active_devices(spark: SparkSession, root: str, from_date: str, to_date: str) -> DataFrame:
    """``(from_date, to_date, devices)`` of one range, both days included; reads only its days."""
    days = spark.read.schema(DAYS_SCHEMA).parquet(f"{root}/days").where(
        F.col("log_date").between(validate_day(from_date), validate_day(to_date))
    )
    union = days.groupBy("bucket").agg(F.bitmap_count(F.bitmap_or_agg("devices")).alias("n"))
    return union.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("devices")).select(
        F.lit(from_date).alias("from_date"), F.lit(to_date).alias("to_date"), "devices"
    )


def active_devices_by_range(spark: SparkSession, root: str) -> DataFrame:
    """``(from_date, to_date, devices)`` for every two days with a launch, a day with itself included.

    A task unites the days of one bucket, at most 4 kB each, whatever the number of launches.
    """

    # Defined here so that it travels with the job.
    def count_ranges(days: pd.DataFrame) -> pd.DataFrame:
        """Devices of one bucket in every range: each first day's bits grow by one day after the other."""
        days = days.sort_values("log_date", ignore_index=True)
        dates = days["log_date"].to_numpy()
        bits = np.stack([np.frombuffer(b, np.uint8).view("<u8") for b in days["devices"]])
        counted = []
        for first in range(len(dates)):
            counts = np.bitwise_count(np.bitwise_or.accumulate(bits[first:])).sum(1, dtype=np.int64)
            counted.append(pd.DataFrame({"from_date": dates[first], "to_date": dates[first:], "devices": counts}))
        return pd.concat(counted)

    days = spark.read.schema(DAYS_SCHEMA).parquet(f"{root}/days")
    # Each bucket lists all days, so that a day without one of its devices still ends ranges.
    dates = F.array(*(F.lit(r.log_date) for r in days.select("log_date").distinct().collect()))
    none = F.lit(bytes(BUCKET_BYTES)).alias("devices")
    empty = days.select("bucket").distinct().select("bucket", none, F.explode(dates.cast("array<string>")).alias("log_date"))
    full = days.unionByName(empty).groupBy("bucket", "log_date").agg(F.bitmap_or_agg("devices").alias("devices"))
    counted = full.groupBy("bucket").applyInPandas(count_ranges, "from_date string, to_date string, devices long")
    return counted.groupBy("from_date", "to_date").agg(F.sum("devices").alias("devices"))
