"""Message topics: records for a broker, sent to it and read back.

A record is ``(topic, source_seq, row_no, key, value)``. Sending and reading need Spark's Kafka
connector on the cluster; making the records does not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.functions.json import STRICT, parse_once
from shoplytics.operators import cdc
from shoplytics.streaming.activity import routed_bodies

RECORD_SCHEMA = "source_seq bigint, row_no int, key string, value string, topic string"
ORDER_TOPIC = "order"
# Most records that a stream takes from the broker at once.
RECORDS_PER_BATCH = 10_000_000
PARTITION_BITS = 14  # room for 16,384 partitions beside an offset


def log_records(raw: DataFrame) -> DataFrame:
    """Collector bodies that are JSON objects as records of the topics ``startup`` and ``event``.

    Each value is the client's object with ``createTime`` set to the time of receipt in epoch
    milliseconds; other members keep their values and types. Of a repeated member the last counts.
    """
    objects = routed_bodies(raw).where(F.col("route") != F.lit("reject"))
    parsed = F.from_json("body", "map<string,variant>", STRICT)
    read = parse_once(objects, parsed, "_m", ["route", "log_seq", "received_at"])
    received = F.create_map(F.lit("createTime"), F.unix_millis("received_at").cast("variant"))
    sent = F.map_filter(_last_of_each_name(F.col("_m")), lambda name, _: name != F.lit("createTime"))
    return read.select(
        F.col("route").alias("topic"),
        F.col("log_seq").alias("source_seq"),
        F.lit(0).alias("row_no"),
        F.lit(None).cast("string").alias("key"),
        F.to_json(F.map_concat(sent, received)).alias("value"),
    )


def _last_of_each_name(members: Column) -> Column:
    """The parsed ``members`` of an object; of those with the same name only the last.

    ``members`` must be a stored column: the comparison reads it once for every member.
    """
    names = F.map_keys(members)
    last = F.filter(F.map_entries(members), lambda m, i: ~F.array_contains(F.slice(names, i + 2, F.size(names)), m["key"]))
    return F.when(F.size(F.array_distinct(names)) < F.size(names), F.map_from_entries(last)).otherwise(members)


def order_records(changes: DataFrame) -> DataFrame:
    """Newly inserted orders of the change feed as records of the topic ``order``."""
    return cdc.order_messages_of(cdc.captured_orders(changes)).select(
        F.lit(ORDER_TOPIC).alias("topic"),
        F.col("entry_seq").alias("source_seq"),
        "row_no",
        F.lit(None).cast("string").alias("key"),
        "value",
    )


def send(records: DataFrame, servers: str) -> None:
    """Send records to the broker at ``servers`` (``host:port,...``), each to its topic."""
    records.select("topic", "key", "value").write.format("kafka").option("kafka.bootstrap.servers", servers).save()


def read_topic(
    spark: SparkSession,
    servers: str,
    topics: str,
    stream: bool = False,
    start: str | None = None,
    records_per_batch: int = RECORDS_PER_BATCH,
) -> DataFrame:
    """``(topic, partition, offset, published_at, value)`` of a broker's topics (``a,b,...``).

    A stream starts at the latest offsets and a table at the earliest, unless ``start`` says
    otherwise: ``latest``, ``earliest`` or offsets as the connector writes them. A restarted stream goes
    on from its checkpoint, in batches of at most ``records_per_batch``.
    """
    reader = (spark.readStream if stream else spark.read).format("kafka").option("kafka.bootstrap.servers", servers)
    reader = reader.option("subscribe", topics).option("startingOffsets", start or ("latest" if stream else "earliest"))
    if stream:
        reader = reader.option("maxOffsetsPerTrigger", records_per_batch)
    return reader.load().select(
        "topic", "partition", "offset", F.col("timestamp").alias("published_at"), F.col("value").cast("string").alias("value")
    )


def _position(records: DataFrame) -> Column:
    """One number for a record's partition and offset. It grows with the offset, so records read together
    have numbers close together."""
    return F.shiftleft("offset", PARTITION_BITS).bitwiseOR(F.col("partition").cast("bigint"))


def as_logs(records: DataFrame) -> DataFrame:
    """Records of one topic of collector bodies in the shape of the collector's table, for its streams."""
    return records.select(_position(records).alias("log_seq"), F.col("published_at").alias("received_at"), F.col("value").alias("body"))


def as_order_messages(records: DataFrame) -> DataFrame:
    """Records of the order topic in the shape of the order messages, for the order streams."""
    return records.select(_position(records).alias("msg_seq"), F.col("published_at").alias("topic_ts"), "value")
