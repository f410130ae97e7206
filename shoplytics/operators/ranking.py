"""Positions, pages and per-group top-k without funnelling rows through one task.

``Window.orderBy`` with no partition moves every row into a single task. For a listing
that can be as large as a day's devices, ``with_global_position`` instead range-partitions
and sorts the rows, counts each partition (one small row per partition), and adds the
counts of earlier partitions to the position inside each partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.session import materialize

FIRST_ROWS = 10_000  # pages that end by here are found without numbering all rows
_LOCAL_BITS = 33  # monotonically_increasing_id keeps the in-partition index in the low 33 bits


def with_global_position(
    df: DataFrame,
    order: list[Column],
    name: str = "pos",
    start: int = 1,
) -> DataFrame:
    """Add ``name``: the row's position in ``order`` over the whole DataFrame.

    Rows are range-partitioned on the sort keys and sorted within partitions, so
    partition ``i`` holds only rows that sort before those of partition ``i + 1``. The
    sorted rows are checkpointed once (positions must be computed from one fixed
    materialisation), the per-partition counts are prefix-summed over a table with one
    row per partition, and that small table is broadcast back.
    """
    sorted_rows = df.repartitionByRange(*order).sortWithinPartitions(*order)
    tagged = sorted_rows.withColumn("_mid", F.monotonically_increasing_id())
    tagged = materialize(tagged)
    tagged = tagged.select(
        "*",
        F.shiftright(F.col("_mid"), _LOCAL_BITS).alias("_part"),
        (F.col("_mid") - F.shiftleft(F.shiftright(F.col("_mid"), _LOCAL_BITS), _LOCAL_BITS)).alias("_local"),
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset"),
    )
    # One row per partition: a bound fixed by the partition count, not by the data.
    positioned = tagged.join(F.broadcast(offsets), "_part")
    return positioned.withColumn(
        name, (F.col("_offset") + F.col("_local") + F.lit(start)).cast("bigint")
    ).drop("_mid", "_part", "_local", "_offset")


def page(df: DataFrame, order: list[Column], offset: int, size: int, name: str = "pos", start: int = 1) -> DataFrame:
    """Rows ``offset .. offset + size - 1`` in ``order``, with their position.

    Near the start, only the rows up to the page's end are merged from each task. Further on all
    rows are numbered where they are, so the last page costs what any does and no task gathers the
    rows before it.
    """
    if offset < 0 or size <= 0:
        raise ValueError("offset must be >= 0 and size > 0")
    if offset + size <= FIRST_ROWS:
        return top_rows(df, order, offset + size, name).where(F.col(name) > offset).withColumn(name, F.col(name) + (start - 1))
    numbered = with_global_position(df, order, name, start)
    return numbered.where(F.col(name).between(offset + start, offset + start + size - 1))


def top_rows(df: DataFrame, order: list[Column], n: int, name: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order``, ranked from 1; only ``n`` rows of each task are merged."""
    first = df.orderBy(*order).limit(n)
    return first.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, ranked 1..k.

    ``row_number() <= k`` over a partitioned window lets Spark insert a partial
    ``WindowGroupLimit`` before the shuffle, so each map task sends at most ``k`` rows
    per group.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("int")).where(F.col(name) <= F.lit(k))
