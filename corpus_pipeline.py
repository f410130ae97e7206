"""From raw documents to packed training sequences, stage by stage.

Toxic documents go, repeated lines go, one document of each group of near copies stays, and
documents that repeat benchmark items go; the rest is packed. Each stage's result is written
to the shared checkpoint folder and read back, so a lost executor costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.llm import decontamination, jobs, line_dedup, packing, simhash, toxicity
from shoplytics.session import scratch_path
from shoplytics.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the toxicity model rejects."""
    model = jobs.toxicity_model(docs, read_table(spark, data_dir, "labels"))
    return docs.where(toxicity.scorer(model)(F.col("text")) < toxicity.THRESHOLD)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines that stand earlier in the corpus, and documents of which nothing is left."""
    rest = line_dedup.deduplicate(docs).where("dropped_lines = 0 or text rlike '[^ \\\\t-\\\\r]'")
    return rest.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies.

    Of rows that repeat a ``doc_id`` and its text one stays. Rows without a ``doc_id`` cannot be
    told apart by it and all stay.
    """
    first = simhash.near_duplicates(docs).where("doc_id = component_id").select("doc_id")
    kept = docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.select(docs.columns).unionByName(docs.where("doc_id is null"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that repeat benchmark items."""
    found = decontamination.contamination(docs, read_table(spark, data_dir, "benchmark"))
    return docs.join(found.where("contaminated").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the remaining documents in training sequences."""
    return packing.pack(docs, packing.read_vocabulary(os.environ["TOKENIZER_DIR"]))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_copies", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
