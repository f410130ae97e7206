"""Fill-in-the-middle documents against plain slicing, and back again; all texts are made up."""

from __future__ import annotations

import hashlib
import random

from shoplytics.llm import infilling


def _expected(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    a, b = sorted((h[0] % (len(text) + 1), h[1] % (len(text) + 1)))
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(text), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(text), "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return len(text), "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def test_documents_match_slices_and_are_restored(spark):
    pick = random.Random(0)
    texts = ["".join(pick.choices("ab<>PSM é漢😀\n", k=pick.randrange(60))) for _ in range(400)]
    texts += [None, "", "x", "has <M> inside", "<P", "<<S", "é" * 3, "漢字" * 700_000, "plain words " * 200_000]
    rows = [*enumerate(texts), (None, "no id"), (3, "same id, other text"), (2**60 + 1, "large id")]
    docs = spark.createDataFrame([(i, t, "x", 5) for i, t in rows], "doc_id long, text string, form string, n int").repartition(3)
    made = infilling.transform(docs)
    got = sorted((str(r.doc_id), r.n, r.form, r.prefix_chars, r.middle_chars, r.text) for r in made.collect())
    assert got == sorted((str(i), *_expected(i, t)) for i, t in rows)
    assert {r[2] for r in got} == {"plain", "psm", "spm"}
    back = sorted((str(r.doc_id), r.text) for r in infilling.restored(made).collect())
    assert back == sorted((str(i), t or "") for i, t in rows)
    assert infilling.restored(infilling.transform(docs.where("n < 0"))).count() == 0


def test_blocks_longer_than_a_step_are_exchanged():
    data = bytearray(random.Random(1).randbytes(5 << 20))
    want = data[:7] + data[3_000_001:-5] + data[7:3_000_001] + data[-5:]
    infilling._exchange(data, 7, 3_000_001, len(data) - 5)
    assert data == want
