"""Benchmark items that repeat rows, texts and ids, or lack an id; all texts are made up."""

from __future__ import annotations

from shoplytics.llm import decontamination


def _found(spark, docs, items, **more):
    table = spark.createDataFrame(items, "item_id long, text string")
    rows = decontamination.contamination(docs, table, **more).collect()
    return {r.doc_id: (r.n_hit, r.n_items, r.items_sha256, r.near_items) for r in rows}


def test_repeated_items_change_nothing(spark):
    docs = spark.createDataFrame([(1, "see the red fox here"), (2, "nothing"), (3, None)], "doc_id long, text string")
    once = _found(spark, docs, [(7, "Red fox here"), (8, "see the")])
    assert once[1][:2] == (5, 2) and once[2][:2] == once[3][:2] == (0, 0)
    assert _found(spark, docs, [(7, "Red fox here"), (7, "red fox, here!"), (7, "other words"), (8, "see the"), (8, "see the")]) == once


def test_items_without_id_hit_but_are_not_listed(spark):
    docs = spark.createDataFrame([(1, "see the red fox here")], "doc_id long, text string")
    assert _found(spark, docs, [(None, "red fox here"), (None, "red fox here")])[1][:2] == (3, 0)


def test_near_items_are_those_with_displaced_words_only(spark):
    docs = spark.createDataFrame([(1, "x a b q c d e y"), (2, "a b c d e")], "doc_id long, text string")
    found = _found(spark, docs, [(7, "a b c d e"), (8, "z z z")], window=5, slack=1)
    assert (found[1][0], found[1][1], found[1][3]) == (0, 0, ["7"]) and found[2][:2] == (5, 1) and found[2][3] == []
