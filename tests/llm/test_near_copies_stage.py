"""The near-copies stage with missing and repeated ids."""

from __future__ import annotations


def test_rows_without_id_stay_and_repeated_rows_go(spark):
    import corpus_pipeline  # needs a running session

    rows = [(None, "a text without id"), (1, "one two three four"), (1, "one two three four"), (2, "one two three four"), (3, "something else here")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_copies(spark, docs, "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([rows[0], rows[1], rows[4]], key=str)
