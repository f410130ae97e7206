"""Very common keys, long statements and clashing column names; all texts are made up."""

from __future__ import annotations

import itertools
import random

from shoplytics.llm import licences, line_dedup, simhash


def test_a_common_key_is_parted_without_losing_links(spark, monkeypatch):
    pick = random.Random(3)
    # Fingerprints that share most bits: many keys are common, few pairs are close.
    prints = sorted({sum(1 << b for b in pick.sample(range(40, 64), 6)) for _ in range(400)})
    table = spark.createDataFrame([(i, p - (1 << 64) if p >> 63 else p) for i, p in enumerate(prints)], "doc_id long, fingerprint long")
    monkeypatch.setattr(simhash, "fingerprints", lambda docs, _: docs)
    monkeypatch.setattr(simhash, "LARGEST_KEY", 20)
    group = {i: i for i in range(len(prints))}
    close = [(a, b) for a, b in itertools.combinations(group, 2) if (prints[a] ^ prints[b]).bit_count() <= 3]
    while any(group[a] != group[b] for a, b in close):
        for a, b in close:
            group[a] = group[b] = min(group[a], group[b])
    assert close and len(set(group.values())) > 20
    assert {r.doc_id: r.component_id for r in simhash.near_duplicates(table.repartition(3)).collect()} == group


def test_line_dedup_keeps_columns_of_any_name(spark):
    rows = [(1, "one line of text\nx", 7, "a", 1.5), (2, "one line of text\ny", 8, "b", 2.5), (None, None, 9, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, dropped_lines int, _kept string, lines double")
    got = line_dedup.deduplicate(docs)
    assert sorted(got.columns) == sorted(docs.columns)
    found = {(r.doc_id, r.text, r.dropped_lines, r._kept, r.lines) for r in got.collect()}
    assert found == {(1, "one line of text\nx", 0, "a", 1.5), (2, "y", 1, "b", 2.5), (None, None, 0, None, None)}


def test_a_long_list_of_holders_hides_no_licence(spark):
    mit = dict(licences.KNOWN[:1])["MIT"]
    holders = "Copyright (c) 2020 " + ", ".join(f"Holder {i} of Somewhere" for i in range(200))
    docs = spark.createDataFrame([(1, f"{holders}\n\n{mit}")], "doc_id long, text string")
    assert licences.find_licences(docs, licences.known_digests(spark)).first().text_licence == "MIT"
