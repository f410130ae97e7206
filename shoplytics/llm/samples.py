"""Bounded samples of labelled documents, from which models are fitted on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_texts(
    docs: DataFrame, labels: DataFrame, column: str, decisive: int, sample_docs: int, max_chars: int
) -> list[tuple[str | None, int]]:
    """About ``sample_docs`` whole texts with each value of the label ``column``, chosen by a hash of their id.

    ``labels(doc_id, <column>)`` may repeat rows; of differing labels ``decisive`` (0 or 1) counts,
    and rows without an id or with a label other than 0 and 1 do not. Texts of over ``max_chars``
    characters are left out, so both numbers together bound what reaches the driver.
    """
    known = labels.select("doc_id", F.col(column).alias("label")).where("doc_id is not null and label in (0, 1)")
    known = known.groupBy("doc_id").agg((F.max if decisive else F.min)("label").alias("label"))
    sizes = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    share = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1e6
    wanted = F.lit(False)
    for label, n in sizes.items():
        wanted = wanted | ((F.col("label") == label) & (share < sample_docs / n))
    # The sample is bounded by its parameter, so it goes to the texts and not they to it.
    chosen = known.where(wanted).limit(4 * sample_docs)
    short = docs.select("doc_id", "text").where(F.coalesce(F.char_length("text"), F.lit(0)) <= max_chars)
    texts = short.join(F.broadcast(chosen), "doc_id").limit(4 * sample_docs)
    return [(r["text"], r["label"]) for r in sorted(texts.collect(), key=lambda r: (r["doc_id"], r["text"] or ""))]
