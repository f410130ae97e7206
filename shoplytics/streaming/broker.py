"""Keeping what arrives on a broker's topics.

A record is known by its topic, partition and offset. The streams of ``streaming.activity`` and
``streaming.orders`` read a topic through ``sources.topics.as_logs`` and ``as_order_messages``; the
record store keeps the records themselves, to read them again after the broker has dropped them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplytics.functions.time import micros_to_date
from shoplytics.sources import sinks

RECORD_KEY = ["topic", "partition", "offset"]
STORE_SCHEMA = (
    "topic string, partition int, offset bigint, published_at timestamp, value string, published_date string, batch_id bigint"
)


def start_record_store(records: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Store each of ``records(topic, partition, offset, published_at, value)`` once, by day of publication.

    A record delivered again is dropped, in whatever batch it comes. Values are kept to the character,
    also those that no other stream could decode.
    """
    dated = records.withColumn("published_date", micros_to_date(F.unix_micros("published_at")))

    def store(batch: DataFrame, batch_id: int) -> None:
        new = sinks.unwritten_rows(batch, batch_id, table, RECORD_KEY, "published_date")
        sinks.write_batch(new, batch_id, table, "published_date")

    writer = dated.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "5 seconds"})).start()


def read_record_store(spark: SparkSession, table: str) -> DataFrame:
    """The stored records: ``topic, partition, offset, published_at, value``."""
    return spark.read.schema(STORE_SCHEMA).parquet(table).select(*RECORD_KEY, "published_at", "value")
