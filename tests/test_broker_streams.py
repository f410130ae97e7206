"""Streams over rows shaped like a broker's records; all records are made up for the tests."""

from __future__ import annotations

import os

from shoplytics.sources import sinks, topics
from shoplytics.streaming import  broker
from tests.builders import ts

ONCE = {"availableNow": True}
RECORDS = "topic string, partition int, offset bigint, published_at timestamp, value string"


def _deliver(spark, folder: str, rows: list[tuple]):
    """Land records of a batch each and give the stream over all of them."""
    table = spark.createDataFrame([(t, p, o, ts(at), v) for t, p, o, at, v in rows], RECORDS)
    table.coalesce(1).write.mode("append").parquet(folder)
    return spark.readStream.schema(RECORDS).option("maxFilesPerTrigger", 1).parquet(folder)


def test_each_record_is_stored_once_however_often_it_is_delivered(spark, scratch):
    first = ("order", 0, 7, "2024-03-05 10:00:00", " {not json ")
    other = ("order", 1, 7, "2024-03-05 10:00:00", "same offset, other partition")
    again = ("order", 0, 9, "2024-03-06 10:00:00", " {not json ")
    late = ("event", 0, 7, "2024-03-05 09:00:00", "late, another topic")
    for delivered in ([first, first, other], [again, first], [late, other]):
        source = _deliver(spark, f"{scratch}/landing", delivered)
        broker.start_record_store(source, f"{scratch}/store", f"{scratch}/cp", ONCE).awaitTermination()
    got = [(r.topic, r.partition, r.offset, r.value) for r in broker.read_record_store(spark, f"{scratch}/store").collect()]
    assert sorted(got) == sorted((t, p, o, v) for t, p, o, _, v in (first, other, again, late))


def test_positions_tell_partitions_and_large_offsets_apart(spark):
    rows = [("t", p, o, ts("2024-03-05 10:00:00"), "") for p in (0, 1, 16_383) for o in (0, 1, 2**48)]
    seqs = [r.log_seq for r in topics.as_logs(spark.createDataFrame(rows, RECORDS)).collect()]
    assert len(set(seqs)) == 9 and min(seqs) == 0 and max(seqs) == 2**62 + 16_383


def test_a_batch_reads_only_the_days_it_holds(spark, scratch):
    def batch(*rows):
        return spark.createDataFrame(rows, "seq bigint, day string")

    for i, rows in enumerate([((1, "2024-03-01"), (2, "2024-03-02")), ((3, "2024-03-03"),)]):
        sinks.write_batch(batch(*rows), i, f"{scratch}/table", "day")
    # Files of other days are not even looked at: these could not be read.
    os.makedirs(f"{scratch}/table/day=2024-03-09/batch_id=0")
    with open(f"{scratch}/table/day=2024-03-09/batch_id=0/x.parquet", "w") as f:
        f.write("no table")
    late = batch((1, "2024-03-01"), (4, "2024-03-01"), (3, "2024-03-03"), (9, "2024-04-01"), (9, "2024-04-01"))
    new = sinks.unwritten_rows(late, 5, f"{scratch}/table", ["seq"], "day")
    assert sorted(r.seq for r in new.collect()) == [4, 9]
    assert all("2024-03-09" not in f and "2024-03-02" not in f for f in new.inputFiles())
