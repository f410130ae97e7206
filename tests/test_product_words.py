"""Words learned from product names against a plain search over all strings; the names are made up."""

from __future__ import annotations

import collections
import random
import re

from shoplytics.operators import words
from tests.builders import sales


def _is_han(c: str) -> bool:
    return "一" <= c <= "鿿"


def _vocabulary(names: set[str]) -> set[str]:
    n = collections.Counter()
    for name in names:
        n.update({name[i : i + k] for i in range(len(name)) for k in range(1, 6) if len(name[i : i + k]) == k and all(map(_is_han, name[i : i + k]))})

    def is_word(w: str) -> bool:
        around = max((m for s, m in n.items() if len(s) == len(w) + 1 and (s[1:] == w or s[:-1] == w)), default=0)
        lifts = all(n[w] * len(names) >= 3 * n[w[:i]] * n[w[i:]] for i in range(1, len(w)))
        return n[w] >= 5 and lifts and 2 * around <= n[w]

    return {w for w in n if 2 <= len(w) <= 4 and is_word(w)}


def _words(name: str, vocabulary: set[str]) -> set[str]:
    covered, found = set(), set()
    for i in range(len(name)):
        for k in (2, 3, 4):
            if name[i : i + k] in vocabulary and len(name[i : i + k]) == k:
                found.add(name[i : i + k])
                covered.update(range(i, i + k))
    found |= {c for i, c in enumerate(name) if _is_han(c) and i not in covered}
    return found | set(re.findall(r"[a-z0-9é]+", name.lower()))


def test_words_match_a_search_over_all_strings(spark):
    pick = random.Random(1)
    parts = ["手机", "手机壳", "红色", "笔记本", "电脑", "机", "色", "大", "小", "好", "Red ", " x5 ", "É", "-", "的", "水", "火"]
    names = ["".join(pick.choices(parts, k=pick.randrange(1, 6))) for _ in range(400)]
    rows = [{"sku_id": f"s{i % 150}", "sku_name": n} for i, n in enumerate(names)]
    table = sales(spark, rows + rows[:9] + [{"sku_id": "none", "sku_name": None}, {"sku_id": "s1", "sku_name": ""}])
    vocabulary = _vocabulary({*names, ""})
    learned = words.chinese_words(table.selectExpr("sku_name name"))
    assert {r.word for r in learned.collect()} == vocabulary and len(vocabulary) >= 3
    want = {(f"s{i % 150}", w) for i, n in enumerate(names) for w in _words(n, vocabulary)}
    got = [tuple(r) for r in words.product_words(table).collect()]
    assert set(got) == want and len(got) == len(want)
    for keyword in ("手机", "red 电脑", "机", "", "?"):
        asked = _words(keyword, vocabulary)
        hits = words.search_by_words(table, "2024-03-05", keyword, learned).collect()
        every = [r["sku_name"] for r in rows + rows[:9] if asked and asked <= _words(r["sku_name"], vocabulary)]
        assert sorted(r.sku_name for r in hits) == sorted(every)
