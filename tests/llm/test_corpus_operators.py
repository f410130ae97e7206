"""Corpus operators against plain Python solutions on small made-up texts.

All texts, names and numbers here are invented for the tests.
"""

from __future__ import annotations

import collections
import hashlib
import itertools
import os
import random
import re
import zlib

import numpy as np
import pytest
import xxhash

from shoplytics.llm import (
    decontamination,
    language,
    licences,
    line_dedup,
    packing,
    pseudonyms,
    quality,
    simhash,
    toxicity,
    url_filter,
)

WORDS = [a + b for a in ("ka", "lo", "mi", "tu", "re") for b in ("na", "sol", "vik", "den", "ra")]


def _prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    base = _prose(1, 80)
    near = base.replace(" ", " odd ", 1)
    rows = [base, base, near, _prose(2, 300), None, "", " \n ", "one", "one two", "ÉTÉ ÉTÉ", _prose(3, 2500)]
    rows += [f"{_prose(4, 20)}\n{base}", f"{_prose(4, 19)} changed\nshort line\n\nshort line", "Short line\n" + _prose(5, 40)]
    return dict(enumerate(rows))


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts, with extra columns whose names the operators use themselves."""
    rows = [(i, t, "x", i, "en") for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, line string, word int, lang string").repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("doc_id < 0")


def test_packing_places_every_token_once(docs, empty, texts):
    tokenizers = pytest.importorskip("tokenizers")
    folder = os.environ["TOKENIZER_DIR"]
    vocabulary = packing.read_vocabulary(folder)
    encoder = tokenizers.Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    ids = {i: [*encoder.encode(t or "", add_special_tokens=False).ids, 2] for i, t in texts.items()}
    rows = packing.pack(docs, vocabulary).collect()
    found, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for r in sorted(rows, key=lambda r: r.piece):
        piece = ids[r.doc_id][r.start : r.start + r.length]
        assert r.ids_crc32 == zlib.crc32(np.array(piece, "<u4").tobytes())
        assert r.piece == 0 or r.length == packing.CAPACITY
        found[r.doc_id] += piece
        sequences[r.sequence_id].append((r.offset, r.length))
    assert found == ids
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == [0, *itertools.accumulate(n for _, n in places)][:-1]
        assert sum(n for _, n in places) <= packing.CAPACITY
    assert packing.pack(empty, vocabulary).count() == 0


def test_bins_are_filled_by_the_best_combination():
    assert packing.fullest_bin({6: 1, 5: 2, 3: 1, 1: 1}, 10) == {6: 1, 3: 1, 1: 1}
    counts = {n: 7 + n % 5 for n in range(1, 101)}
    runs = packing.plan_bins(counts, 100)
    tokens = sum(n * c for n, c in counts.items())
    assert runs["first_bin"].max() < tokens / 100 * 1.03


def test_near_duplicates_match_all_pairs(docs, empty, texts):
    def mark(text):
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    marks = {i: mark(t) for i, t in texts.items()}
    group = {i: i for i in marks}
    for _ in marks:
        for a, b in itertools.permutations(marks, 2):
            if (marks[a] ^ marks[b]).bit_count() <= 3:
                group[a] = min(group[a], group[b])
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == {i: (f"{marks[i]:016x}", group[i]) for i in marks}
    assert simhash.near_duplicates(empty).count() == 0


def test_chain_masks_miss_no_close_pair():
    pick = random.Random(0)
    for max_bits in (1, 2, 3, 5):
        masks = simhash.chain_masks(max_bits)
        for _ in range(2000):
            difference = sum(1 << b for b in pick.sample(range(64), max_bits))
            assert any(difference & m == 0 for m in masks)


def test_a_hot_group_of_near_copies_gives_few_links():
    pick = random.Random(0)
    prints = np.unique(np.array([sum(1 << b for b in pick.sample(range(20), 3)) for _ in range(3000)], np.int64))
    assert len(simhash.spanning_links(prints, 3)) < len(prints)


def _one_word_apart(a: list[str], b: list[str]) -> bool:
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) <= 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1 :] == b for i in range(len(a)))


def test_line_dedup_matches_edit_distance(spark, empty):
    base = _prose(7, 33).split()
    edits = [base, base[:5] + ["new"] + base[6:], base[:-1], [*base, "more"], base[:20] + ["in"] + base[20:], base[::-1]]
    edits += [_prose(8, 16).split(), _prose(8, 15).split(), base[:5] + ["newer"] + base[6:], base[1:] + base[:1]]
    order = random.Random(1).sample(edits * 2, len(edits) * 2)
    rows = {i: "\n".join(map(" ".join, order[i * 4 : i * 4 + 4])) + "\n\n" for i in range(5)} | {5: None, 6: ""}
    earlier, want = [], {}
    for i, text in rows.items():
        keep = []
        for line in (text or "").split("\n"):
            words = line.split()
            near = [w for w in earlier if w == words or min(len(w), len(words)) >= 4 and _one_word_apart(w, words)]
            if not words or not near:
                keep.append(line)
            if words:
                earlier.append(words)
        want[i] = None if text is None else "\n".join(keep)
    docs = spark.createDataFrame(list(rows.items()), "doc_id long, text string").repartition(3)
    assert {r.doc_id: r.text for r in line_dedup.deduplicate(docs).collect()} == want
    assert line_dedup.deduplicate(empty).count() == 0


def test_short_lines_one_word_apart_go_too(spark):
    lines = ["read our terms here", "read our rules here", "read our terms right here", "our terms here", "their terms here", "see all of it"]
    docs = spark.createDataFrame([(1, "\n".join(lines))], "doc_id long, text string")
    assert line_dedup.deduplicate(docs).first().text.split("\n") == [lines[0], *lines[3:]]


def test_contamination_matches_window_search(spark, docs, empty, texts):
    def lower(text):  # ASCII letters only
        return (text or "").encode().lower().decode()

    words = {i: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t)) for i, t in texts.items()}
    items = {1: " ".join(words[3][50:80]).upper(), 2: " ".join(words[0][:14]), 3: "one", 4: None, 5: "?!", 11: _prose(99, 30)}
    windows = collections.defaultdict(set)
    for item, text in items.items():
        found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        size = min(13, len(found))
        for a in range(len(found) - size + 1 if size else 0):
            windows[tuple(found[a : a + size])].add(item)
    want = {}
    for i, ws in words.items():
        hit, ids = set(), set()
        for size in {len(w) for w in windows}:
            for a in range(len(ws) - size + 1):
                if matched := windows.get(tuple(ws[a : a + size])):
                    hit.update(range(a, a + size))
                    ids |= matched
        digest = hashlib.sha256(",".join(sorted(map(str, ids))).encode()).hexdigest()
        want[i] = (len(ws), len(hit), len(ids), digest, bool(hit) and 20 * len(hit) >= len(ws))
    table = spark.createDataFrame(list(items.items()), "item_id long, text string")
    assert {r[0]: tuple(r)[1:6] for r in decontamination.contamination(docs, table).collect()} == want
    assert decontamination.contamination(empty, table).count() == 0
    assert {r.n_hit for r in decontamination.contamination(docs, table.where("item_id < 0")).collect()} == {0}


def test_proximity_finds_displaced_words(spark):
    docs = spark.createDataFrame([(1, "x a c b d e y z"), (2, "a q q q q q b c d e")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "a b c d e")], "item_id long, text string")
    near = decontamination.item_matches(docs, items, window=5, slack=1).collect()
    assert {r.doc_id for r in near} == {1} and all(not r.phrases for r in near)


def test_toxicity_generalises_to_misspellings():
    pick = random.Random(3)
    insults = ["grumblefart", "snotwaffle"]  # made-up insults
    clean = [_prose(i, 40) for i in range(120)]
    toxic = [f"{_prose(i, 20)} {pick.choice(insults)} {_prose(i + 1, 20)}" for i in range(200, 280)]
    model = toxicity.fit(clean + toxic, [0] * len(clean) + [1] * len(toxic))
    unseen = [_prose(i, 40) for i in range(500, 540)]
    assert (toxicity.score(unseen, model) < 0.7).all()
    assert (toxicity.score([f"{t} grumblefarts" for t in unseen], model) >= 0.7).all()
    assert (toxicity.score([f"{t} snotwafle" for t in unseen], model) >= 0.7).mean() > 0.9
    assert toxicity.score([None, "", "12 !"], model).tolist() == [0, 0, 0]


def test_language_labels_switched_text_word_by_word():
    other = [w[::-1] + "o" for w in WORDS]
    pick = random.Random(5)
    texts = {"aa": [_prose(i, 50) for i in range(40)], "bb": [" ".join(pick.choices(other, k=50)) for _ in range(40)]}
    model = language.fit(texts["aa"] + texts["bb"], ["aa"] * 40 + ["bb"] * 40)
    mixed = f"{_prose(77, 30)} {' '.join(pick.choices(other, k=12))}"
    got = language.label_texts([mixed, None, "123 ?", ""], model)
    assert got["lang_pred"].tolist() == ["aa", "und", "und", "und"]
    assert got["runs"][0] == [{"lang": "aa", "first_word": 0, "words": 30}, {"lang": "bb", "first_word": 30, "words": 12}]


def test_marginals_match_enumeration():
    random_state = np.random.default_rng(0)
    scores, start, moves = (random_state.normal(size=s) for s in ((5, 3), 3, (3, 3)))
    want = np.zeros((5, 3))
    for path in itertools.product(range(3), repeat=5):
        weight = np.exp(start[path[0]] + scores[range(5), path].sum() + sum(moves[a, b] for a, b in itertools.pairwise(path)))
        want[range(5), path] += weight
    first = np.array([True, False, False, False, False])
    assert np.allclose(language.marginals(scores, start, moves, first), want / want.sum(1, keepdims=True))


def test_quality_counts_and_safe_cutoffs(spark, empty):
    good = {i: _prose(i, 30) for i in range(600)}
    bad = {i: " ".join(f"{w}###" for w in _prose(i, 30).split()) for i in range(600, 700)}
    odd = {900: None, 901: "", 902: f"{_prose(1, 10)} {_prose(1, 10)} end", 903: "a\n a\na\nb | c"}
    docs = spark.createDataFrame([(i, t, "en") for i, t in (good | bad | odd).items()], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i < 600)) for i in good | bad] + [(None, 1), (5, None)], "doc_id long, quality int")
    rows = {r.doc_id: r for r in quality.judge(docs, labels).collect()}
    assert all(rows[i].kept for i in good) and not any(rows[i].kept for i in bad)
    assert (rows[902].n_words, rows[902].n_repeat_words, rows[902].base_failed) == (21, 20, True)
    assert (rows[903].n_dup_lines, rows[903].n_symbols, rows[903].word_chars) == (1, 1, 6)
    assert rows[900].n_words == rows[901].n_words == 0 and not rows[900].kept
    # Too few labels prove nothing, so no rule is used.
    few = quality.judge(docs, labels.where("doc_id % 20 = 0")).where("not base_failed and not kept")
    assert few.count() == 0 and quality.judge(empty, labels).count() == 0


def test_url_verdicts_follow_aliases(spark):
    canonical = '<link href="https://a.net/x" rel="canonical">'
    refresh = "<META http-equiv=refresh content=\"0; url='http://www.example.net/en/1'\">"
    pages = [
        (1, "https://A.net/x?q#f", None), (2, "http://other.com/1", canonical), (3, "http://other.com/2", canonical + refresh),
        (4, "http://free.com", ""), (5, None, canonical), (6, "no scheme", None), (7, "http://x.example.net/en/a", None),
        (8, "http://net", None), (9, "http://lone.com/1", canonical.replace("a.net/x", "b.net/y")),
    ]
    rows = {r.page_id: r for r in url_filter.judge(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert (rows[1].host, rows[1].path, rows[1].rule, rows[1].verdict) == ("a.net", "/x", "net/", "block")
    assert rows[2].verdict == rows[3].verdict == "allow" and rows[2].decided_by == "alias"  # an allowed alias wins
    assert (rows[9].verdict, rows[9].decided_by) == ("block", "alias")
    assert (rows[5].host, rows[6].path, rows[4].decided_by, rows[8].rule) == ("", "", "default", None)
    assert rows[7].rule == "example.net/en/"


def test_licences_match_in_any_dress(spark, empty):
    known = licences.known_digests(spark)
    mit = dict(licences.KNOWN[:1])["MIT"]
    texts = [f"Copyright (c) 2020 Some Body\n\n{mit.upper()}", mit.replace("\n", " ").replace("sublicense", "sub-licence"), "prose\nreleased under the MIT licence", None, "", "?"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: (r.text_licence, r.notices) for r in licences.find_licences(docs, known).collect()}
    assert rows[0][0] == rows[1][0] == "MIT" and rows[2] == (None, ["MIT"])
    assert rows[3] == rows[4] == rows[5] == (None, [])
    assert licences.find_licences(empty, known).count() == 0


def test_pseudonyms_keep_form_and_links(spark, empty):
    key = b"test key"
    # Invented values that pass their formats' checks; the last card number does not.
    text = (
        "Card 4111 1111 1111 1111 or 4111111111111111, born 1984-02-29 or 3.4.1985, IBAN DE89 3704 0044 0532 0130 00, "
        "call +1 (988) 555-2485, mail Jo.Doe42@mail.example.com from 10.0.0.1, not 4111111111111112 or 2023-02-30"
    )
    new, places = pseudonyms.rewrite_text(text, key)
    values = [new[p["start"] : p["start"] + p["length"]] for p in places]
    assert [p["kind"] for p in places] == ["card", "card", "date", "date", "iban", "phone", "email", "ip_address"]
    assert values[0].replace(" ", "") == values[1] and not any(v in text for v in values)
    assert new.endswith("not 4111111111111112 or 2023-02-30")
    assert pseudonyms.rewrite_text(new, key, undo=True)[0] == text
    docs = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    assert [r.text for r in pseudonyms.pseudonymise(docs, key).orderBy("doc_id").collect()] == [new, None, ""]
    assert pseudonyms.pseudonymise(empty, key).count() == 0
    assert sorted(pseudonyms.permute(i, 50, key, "x") for i in range(50)) == list(range(50))


def test_large_ids_stay_exact_beside_nulls(spark):
    docs = spark.createDataFrame([(None, "a b"), (2**60 + 1, "c d"), (None, None)], "doc_id long, text string").coalesce(1)
    vocabulary = packing.read_vocabulary(os.environ["TOKENIZER_DIR"])
    for result in (packing.pack(docs, vocabulary), simhash.near_duplicates(docs)):
        assert {r.doc_id for r in result.collect()} == {None, 2**60 + 1}


def test_fingerprints_that_differ_in_the_top_bit_are_linked():
    prints = np.array([0, -(2**63) + 1, -1, -4], np.int64)  # the top bit and one more; the two lowest bits
    assert simhash.spanning_links(prints, 3) == [(0, -(2**63) + 1), (-1, -4)]
