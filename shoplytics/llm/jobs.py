"""The corpus operators applied to the tables of a data folder, with production parameters."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.llm import (
    decontamination,
    infilling,
    language,
    licences,
    line_dedup,
    packing,
    passage_quality,
    pseudonyms,
    quality,
    simhash,
    source_audit,
    toxicity,
    url_filter,
)
from shoplytics.sources.tables import read_table


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place every document in training sequences of 1024 tokens."""
    vocabulary = packing.read_vocabulary(os.environ["TOKENIZER_DIR"])
    return packing.pack(read_table(spark, data_dir, "documents"), vocabulary)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents that are near copies of each other."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the documents that repeat benchmark items, also with up to two words moved or put in."""
    return decontamination.contamination(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), slack=2
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the lines that an earlier document or line already has."""
    return line_dedup.deduplicate(read_table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document by rules whose cutoffs the quality labels prove safe."""
    return quality.judge(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def held_out() -> Column:
    """One document in three is held out: no label or language of it is learned from."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1, F.lit(False))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.Model:
    """The toxicity model fitted on the labels that are not held out."""
    return toxicity.train(docs, labels.where(~held_out()))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity, learning from the labels that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    model = toxicity_model(docs, read_table(spark, data_dir, "labels"))
    rated = toxicity.with_toxicity(docs.select("doc_id", "text"), model)
    return rated.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document and of its words, learned from documents that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    labelled = language.with_language(docs.select("doc_id", "text"), language.train(docs.where(~held_out())))
    return labelled.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "runs")


def pseudonymised_documents(spark: SparkSession, data_dir: str, key: bytes | None = None) -> DataFrame:
    """All documents with personal numbers, dates and addresses replaced by pseudonyms.

    Without a ``key`` a new one is drawn, so that nobody can undo the result; pseudonyms then
    link documents of this run only.
    """
    docs = read_table(spark, data_dir, "documents")
    return pseudonyms.pseudonymise(docs, key or secrets.token_bytes(32))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its address and its aliases."""
    return url_filter.judge(read_table(spark, data_dir, "pages"))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence that each document is or names."""
    return licences.find_licences(read_table(spark, data_dir, "documents"), licences.known_digests(spark))


def source_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each source's words differ from other sources' of its language, and by which words."""
    return source_audit.divergence(read_table(spark, data_dir, "documents"))


def infilling_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document rearranged to train infilling, by digests that prove it can be restored."""
    made = infilling.transform(read_table(spark, data_dir, "documents"))
    digests = made.withColumn("output_sha256", F.sha2(F.col("text").cast("binary"), 256))
    back = infilling.restored(digests)
    return back.withColumn("restored_sha256", F.sha2(F.col("text").cast("binary"), 256)).drop("text")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, learning from the labels that are not held out."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    model = passage_quality.train(docs, labels.where(~held_out()))
    rated = passage_quality.with_quality(docs.select("doc_id", "text"), model)
    return rated.select("doc_id", held_out().alias("held_out"), "score", "predicted")
