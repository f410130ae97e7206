"""An audit row for every batch of the DAU stream, also across restarts.

Spark reports a batch's figures after it is done and keeps the latest reports only. ``AuditListener``
stores each report as it comes. If the driver stops between a batch and its report, ``catch_up`` counts
that batch again from the files that the checkpoint names for it. A row is stored under its batch's id,
so storing it twice leaves one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener

from shoplytics.operators.activity import launches
from shoplytics.sources import sinks
from shoplytics.sources.tables import APP_LOG_RAW_SCHEMA

AUDIT_SCHEMA = (
    "first_seq bigint, last_seq bigint, launches_read bigint, rows_written bigint, launches_late bigint, batch_id bigint"
)


def _write(spark: SparkSession, rows: list[tuple], table: str) -> None:
    if rows:
        rows_table = spark.createDataFrame(rows, AUDIT_SCHEMA).coalesce(1)
        rows_table.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(table)


def store(spark: SparkSession, reports: list, table: str) -> None:
    """Store the figures of progress reports, a row for each batch of the DAU stream with a launch."""
    rows = []
    for report in reports:
        seen = (report.observedMetrics or {}).get("dau_launches_in")
        if seen and seen["launches_in"]:
            written = report.observedMetrics["dau_rows_out"]["rows_written"]
            late = sum(op.numRowsDroppedByWatermark for op in report.stateOperators)
            rows.append((seen["first_seq"], seen["last_seq"], seen["launches_in"], written, late, report.batchId))
    _write(spark, rows, table)


class AuditListener(StreamingQueryListener):
    """Stores the audit of each batch when Spark reports it. Add it with ``spark.streams.addListener``."""

    def __init__(self, spark: SparkSession, table: str):
        self.spark, self.table = spark, table

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        store(self.spark, [event.progress], self.table)

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        pass


def read(spark: SparkSession, table: str) -> DataFrame:
    """``(batch_id, first_seq, last_seq, launches_read, rows_written, launches_late)``, one row per batch."""
    counts = sinks.read_if_written(spark, table, AUDIT_SCHEMA)
    counts = spark.createDataFrame([], AUDIT_SCHEMA) if counts is None else counts
    return counts.select("batch_id", "first_seq", "last_seq", "launches_read", "rows_written", "launches_late")


def _lines(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """The JSON lines of a checkpoint's log as ``batch`` (the file's number) and ``line``."""
    text = spark.read.text(folder).select(F.col("_metadata.file_name").alias("batch"), F.from_json("value", schema).alias("line"))
    return text.where("line is not null")


def catch_up(spark: SparkSession, checkpoint: str, dau_table: str, table: str) -> int:
    """Add the audit rows that are missing for finished batches; returns how many batches were counted again.

    Call it before the DAU stream is started again. It can go back as far as the checkpoint does, 100
    batches unless configured otherwise, and needs the stream's landing files.
    """
    if sinks.read_if_written(spark, dau_table, sinks.DAU_TABLE_SCHEMA) is None:
        return 0  # the stream has never run
    offsets: dict[int, dict] = {}
    for r in _lines(spark, f"{checkpoint}/offsets", "batchWatermarkMs bigint, logOffset bigint").collect():
        found = {k: v for k, v in r.line.asDict().items() if v is not None}
        offsets.setdefault(int(r.batch), {}).update(found)
    finished = {int(r.batch) for r in _lines(spark, f"{checkpoint}/commits", "nextBatchWatermarkMs bigint").select("batch").distinct().collect()}
    missing = sorted(finished - {r.batch_id for r in read(spark, table).select("batch_id").collect()})
    missing = [b for b in missing if b == 0 or b - 1 in offsets]
    files = _lines(spark, f"{checkpoint}/sources/0", "path string, batchId bigint").select("line.*").distinct()
    rows = []
    for batch in missing:
        before = offsets.get(batch - 1, {"logOffset": -1, "batchWatermarkMs": 0})
        read_now = files.where(F.col("batchId") > before["logOffset"]).where(F.col("batchId") <= offsets[batch]["logOffset"])
        if not (paths := [r.path for r in read_now.collect()]):
            continue  # a batch that only moved the limit for late rows
        seen = launches(spark.read.schema(APP_LOG_RAW_SCHEMA).parquet(*paths)).select("log_seq", "event_us")
        # Late is what lies behind the limit of the batch before.
        late = F.count_if(F.col("event_us") <= before["batchWatermarkMs"] * 1000)
        first, last, n, n_late = seen.agg(F.min("log_seq"), F.max("log_seq"), F.count("*"), late).first()
        if n:
            stored = spark.read.schema(sinks.DAU_TABLE_SCHEMA).parquet(dau_table).where(F.col("log_seq").between(first, last))
            rows.append((first, last, n, stored.join(seen, "log_seq", "left_semi").count(), n_late, batch))
    _write(spark, rows, table)
    return len(rows)
