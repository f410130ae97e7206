"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

In each round every node joins its neighbour that comes first in a fresh random order, and the nodes
that joined become one. The order keeps the chains of joins short, so each round leaves a fraction of
the nodes, and the rounds together cost little more than the first. At the end the joins are followed
back from the few last nodes to all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplytics.session import materialize

MAX_ROUNDS = 200
# Rows of one node are dealt to so many tasks, as a large group names its first node in all of its rows.
SPREAD = 16


def _look_up(rows: DataFrame, column: str, table: DataFrame) -> DataFrame:
    """``rows`` with ``column`` replaced by the ``value`` that ``table(node, value)`` has for it, if any."""
    salt = F.pmod(F.xxhash64(*rows.columns), F.lit(SPREAD)).cast("int")
    copies = table.select(F.col("node").alias(column), F.col("value").alias("found"), F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("salt"))
    joined = rows.withColumn("salt", salt).join(copies, [column, "salt"], "left")
    return joined.select(*(F.coalesce("found", c).alias(c) if c == column else c for c in rows.columns))


def _undirected(links: DataFrame) -> DataFrame:
    return links.where("u <> v").select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` of every node in ``links(u, v)``, named by the component's smallest node.

    Repeated links, links of a node to itself and links with a null end change nothing; nodes that
    have no other links are left out. No component is ever gathered in one task.
    """
    links = materialize(_undirected(links))
    rounds: list[DataFrame] = []
    while not links.isEmpty():
        if len(rounds) == MAX_ROUNDS:
            raise RuntimeError(f"components are still growing after {MAX_ROUNDS} rounds")

        def ranked(node: Column, turn: int = len(rounds)) -> Column:
            return F.struct(F.xxhash64(F.lit(turn), node).alias("rank"), node.alias("node"))

        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        first = both.groupBy("u").agg(F.min(ranked(F.col("v"))).alias("neighbour"))
        joins = materialize(first.select(F.col("u").alias("node"), F.least(ranked(F.col("u")), "neighbour")["node"].alias("value")))
        rounds.append(joins)
        links = materialize(_undirected(_look_up(_look_up(links, "u", joins), "v", joins)))
    if not rounds:
        return links.select(F.col("u").alias("node"), F.col("v").alias("component"))
    # Who joined whom in the last round is final; each round before leads to the one after it.
    final = rounds.pop()
    while rounds:
        final = materialize(_look_up(rounds.pop(), "value", final))
    smallest = final.groupBy("value").agg(F.min("node").alias("least")).select(F.col("value").alias("node"), F.col("least").alias("value"))
    return _look_up(final, "value", smallest).select("node", F.col("value").alias("component"))
