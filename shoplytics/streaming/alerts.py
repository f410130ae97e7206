"""Alerts about devices that several accounts launch the app on within minutes without looking at anything.

Every window of some minutes, ending on each full minute, is judged by its launches and clicks. A batch
changes only the windows around its own rows, so just these are judged again, from the rows stored for
their part of the day. Late rows can raise, correct or withdraw an alert: each judgement is stored under its batch,
and the latest one of a window counts. A replayed batch writes the same judgements again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplytics.functions.time import MICROS_PER_MINUTE, micros_to_date, micros_to_hour
from shoplytics.operators.activity import decode_logs
from shoplytics.sources import sinks

MINUTES = 5
USERS = 3
SLICE_MINUTES = 360
ROWS_SCHEMA = "log_seq bigint, mid string, uid string, minute bigint, is_launch boolean, is_click boolean, slice string, batch_id bigint"
ALERTS_SCHEMA = "mid string, window_end timestamp, users bigint, launches bigint, is_alert boolean, day string, batch_id bigint"


def _slice(minute: Column) -> Column:
    """Names the quarter of a day that a minute lies in, by which rows are stored and read back."""
    us = F.floor(minute / F.lit(SLICE_MINUTES)) * F.lit(SLICE_MINUTES * MICROS_PER_MINUTE)
    return F.concat(micros_to_date(us), F.lit("T"), micros_to_hour(us))


def _relevant_rows(source: DataFrame) -> DataFrame:
    """Launches and clicks on items, with the minute and slice of each."""
    logs = decode_logs(source)
    is_launch = F.col("log_type") == F.lit("startup")
    is_click = (F.col("log_type") == F.lit("event")) & F.col("evid").eqNullSafe(F.lit("clickItem"))
    minute = F.floor(F.col("event_us") / F.lit(MICROS_PER_MINUTE)).alias("minute")
    rows = logs.where(F.col("is_object") & (F.col("mid") != F.lit("")) & (is_launch | is_click))
    return rows.select("log_seq", "mid", "uid", minute, is_launch.alias("is_launch"), is_click.alias("is_click")).withColumn("slice", _slice(F.col("minute")))


def _windows(rows: DataFrame, minutes: int) -> DataFrame:
    """Each row once for every window that it lies in, named by the minute at which the window ends."""
    return rows.withColumn("end", F.explode(F.sequence(F.col("minute") + 1, F.col("minute") + minutes)))


def judge_windows(rows: DataFrame, minutes: int = MINUTES) -> DataFrame:
    """``(mid, end, users, launches, clicks)`` of every window with a row that ``is_new``.

    All its rows count, new or not; ``users`` are distinct non-null ones.
    """
    # By user first, so that a device that sends very many rows is spread over tasks.
    per_user = _windows(rows, minutes).groupBy("mid", "end", "uid").agg(
        F.count_if("is_launch").alias("launches"), F.count_if("is_click").alias("clicks"), F.max("is_new").alias("is_new")
    )
    judged = per_user.groupBy("mid", "end").agg(
        F.count_if(F.col("uid").isNotNull() & (F.col("launches") > 0)).alias("users"),
        F.sum("launches").alias("launches"),
        F.sum("clicks").alias("clicks"),
        F.max("is_new").alias("is_new"),
    )
    return judged.where("is_new").drop("is_new")


def start_shared_device_alerts(
    source: DataFrame, table: str, checkpoint: str, trigger: dict | None = None, minutes: int = MINUTES, users: int = USERS
) -> StreamingQuery:
    """Keep the alerts of a stream of collector bodies up to date below ``table``.

    A window of ``minutes`` raises an alert for a device if its launches carry at least ``users`` users
    and no item is clicked. ``read_alerts`` gives the alerts that stand. No row is too late to count.
    """

    def judge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = _relevant_rows(batch).persist()
        new = sinks.unwritten_rows(rows, batch_id, f"{table}/rows", ["log_seq"], "slice").persist()
        try:
            around = F.explode(F.array(F.col("minute") - (minutes - 1), "minute", F.col("minute") + (minutes - 1)))
            slices = [r.slice for r in new.select(around.alias("minute")).select(_slice(F.col("minute")).alias("slice")).distinct().collect()]
            stored = sinks.read_days(spark, f"{table}/rows", ROWS_SCHEMA, "slice", slices)
            known = new.withColumn("is_new", F.lit(True))
            if stored is not None:
                earlier = stored.where(F.col("batch_id") < batch_id).drop("batch_id").withColumn("is_new", F.lit(False))
                known = earlier.join(new.select("mid").distinct(), "mid", "left_semi").unionByName(known)
            judged = judge_windows(known, minutes).where(F.col("users") >= users)
            end_us = F.col("end") * F.lit(MICROS_PER_MINUTE)
            alerts = judged.select(
                "mid", F.timestamp_micros(end_us).alias("window_end"), "users", "launches", (F.col("clicks") == 0).alias("is_alert"), micros_to_date(end_us).alias("day")
            )
            # Rebalancing leaves a few files a slice instead of one from each task.
            sinks.write_batch(alerts.hint("rebalance", "day"), batch_id, f"{table}/alerts", "day")
            sinks.write_batch(new.hint("rebalance", "slice"), batch_id, f"{table}/rows", "slice")
        finally:
            new.unpersist()
            rows.unpersist()

    writer = source.writeStream.foreachBatch(judge).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "5 seconds"})).start()


def read_alerts(spark: SparkSession, table: str) -> DataFrame:
    """The alerts that stand: ``mid, window_end, users, launches``."""
    judged = sinks.read_if_written(spark, f"{table}/alerts", ALERTS_SCHEMA)
    judged = spark.createDataFrame([], ALERTS_SCHEMA) if judged is None else judged
    latest = judged.groupBy("mid", "window_end").agg(F.max_by(F.struct("users", "launches", "is_alert"), "batch_id").alias("j"))
    return latest.where("j.is_alert").select("mid", "window_end", "j.users", "j.launches")
