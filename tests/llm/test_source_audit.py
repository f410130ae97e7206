"""Differences between sources against sums over all terms in plain Python; all texts are made up."""

from __future__ import annotations

import collections
import random
import re

import numpy as np

from shoplytics.llm import source_audit


def f(p, q):
    return (p - q) ** 2 // (p + q)


def _expected(rows, min_docs):
    counts, langs = collections.defaultdict(collections.Counter), collections.defaultdict(set)
    docs = collections.defaultdict(collections.Counter)
    for text, lang, source in ((t or "", la or "", s or "") for t, la, s in rows):
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text))
        counts[lang, source].update(terms)
        docs[lang].update(set(terms))
        langs[lang].add(source)
    out = []
    for lang, sources in langs.items():
        kept = {t for t, n in docs[lang].items() if n >= min_docs}

        def shares(count, kept=kept):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 2) // (total + 2 * len(kept)) for t in kept}

        of = {s: shares(counts[lang, s]) for s in sources}
        whole = shares(sum((counts[lang, s] for s in sources), collections.Counter()))
        for s in sources:
            pairs = [(-sum(f(of[s][t], of[o][t]) for t in kept), o) for o in sources if o != s]
            terms = [(-f(of[s][t], whole[t]), t) for t in kept if counts[lang, s][t] and of[s][t] > whole[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms, key=lambda x: (x[0], x[1].encode()))[:10])):
                out += [(lang, s, part, item, -value, i) for i, (value, item) in enumerate(found, 1)]
    return sorted(out)


def test_divergence_matches_sums_over_all_terms(spark, monkeypatch):
    monkeypatch.setattr(source_audit, "BLOCK_POSTINGS", (10, 15))  # several blocks and stripes
    monkeypatch.setattr(source_audit, "STRIPE_SOURCES", 3)
    monkeypatch.setattr(source_audit, "HELD_TERMS", 20)
    pick = random.Random(2)
    words = ["Red", "fox", "Été", "漢字", "a1b", "x_y", "don't", "ÉTÉ", "zz", "the", "THE", "of", "and", "or"]
    rows = [
        (" ".join(pick.choices(words, k=pick.randrange(30))), pick.choice(["en", "en", "en", "fr"]), f"s{pick.choice([0, 0, 0, 1, 2, 3, 4])}")
        for _ in range(150)
    ]
    rows += [(None, None, None), ("lone words here", "de", "s1"), ("none", "de", "s2"), ("", "en", "empty"), ("rare", "en", None)]
    rows += rows[:20]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "text string, lang string, source string, term string, n int").repartition(4)
    got = sorted(tuple(r) for r in source_audit.divergence(docs, min_docs=5).collect())
    assert got == _expected(rows, 5)
    assert source_audit.divergence(docs.where("n < 0")).count() == 0


def test_shares_are_exact_for_huge_counts(spark):
    n, total, terms = 3 * 10**15 + 1, 7 * 10**16 + 5, 12345
    frame = spark.createDataFrame([(n, total, terms)], "n long, total long, terms long")
    share = frame.select(source_audit._share(frame.n, frame.total, frame.terms)).first()[0]
    assert share == 1 + 10**9 * (n + 2) // (total + 2 * terms)


def test_sources_without_terms_are_compared_by_their_baselines():
    none = np.zeros(0, np.int64)
    (row,) = source_audit.add_up(np.array([5, 9]), none, none, none, [0])
    assert row.tolist() == [0, 0]  # no term, no difference
