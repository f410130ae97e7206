"""The passage classifier on texts made up for the test, good ones with bad passages somewhere."""

from __future__ import annotations

import random

import numpy as np

from shoplytics.llm import passage_quality

WORDS = [a + b for a in ("ka", "lo", "mi", "tu", "re") for b in ("na", "sol", "vik", "den", "ra")]


def _text(seed: int, bad: bool) -> str:
    """Ten passages of words; a bad text has three of junk in a row at any place."""
    pick = random.Random(seed)
    parts = [" ".join(pick.choices(WORDS, k=100)) for _ in range(10)]
    if bad:
        at = pick.randrange(8)
        parts[at : at + 3] = [" ".join(f"{w.upper()}$$" for w in part.split()) for part in parts[at : at + 3]]
    return "\n".join(parts)


def test_unseen_documents_are_told_by_their_worst_passages():
    model = passage_quality.fit([_text(i, i % 2 == 0) for i in range(200)], [i % 2 for i in range(200)])
    scores = np.array([passage_quality.score(_text(i, i % 2 == 0), model) for i in range(1000, 1100)])
    assert ((scores >= 0.5) == np.arange(100) % 2).mean() >= 0.97


def test_long_texts_are_read_to_their_end():
    text = "made up words " * 200_000 + "x!" * 300
    blocks = list(passage_quality.passages(text))
    assert len(blocks) == 3 and sum(map(len, blocks)) == -(-(len(text) - 2) // passage_quality.PASSAGE_BYTES)
    assert not np.allclose(blocks[-1][-1], blocks[0][0])


def test_odd_documents_and_labels(spark):
    rows = [(i, _text(i, i % 2 == 0), 5.0) for i in range(60)]
    rows += [(None, "no id", 5.0), (100, None, 5.0), (101, "", 5.0), (1, rows[1][1], 5.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)] + [(None, 1), (5, None), (7, 3), (9, 1)], "doc_id long, quality int")
    model = passage_quality.train(docs, labels)
    got = passage_quality.with_quality(docs, model).collect()
    assert len(got) == len(rows) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in got)
    assert np.mean([r.predicted == r.doc_id % 2 for r in got if r.doc_id is not None and r.doc_id < 60]) > 0.95
    assert passage_quality.with_quality(docs.where("doc_id < 0"), model).count() == 0
    for few in (labels.where("quality = 1"), labels.where("doc_id < 0")):  # nothing to tell apart
        assert {r.predicted for r in passage_quality.with_quality(docs, passage_quality.train(docs, few)).collect()} == {1}
