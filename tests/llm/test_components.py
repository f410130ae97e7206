"""Connected components against a plain search."""

from __future__ import annotations

import random

from shoplytics.llm.components import connected_components


def _search(links):
    group = {n: n for link in links for n in link if None not in link and link[0] != link[1]}
    known = [(a, b) for a, b in links if a in group and b in group]
    changed = True
    while changed:
        changed = False
        for a, b in known:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group


def test_components_match_a_search(spark):
    pick = random.Random(5)
    chain = [(i, i + 1) for i in range(1000, 1200)]
    star = [(5000, i) for i in range(5001, 5400)]
    some = [(pick.randrange(300), pick.randrange(300)) for _ in range(220)]
    links = [*chain, *star, *some, *some[:9], (7, 7), (9999, 9999), (None, 3), (3, None)]
    table = spark.createDataFrame(links, "u long, v long").repartition(4)
    got = connected_components(table).collect()
    want = _search(links)
    assert {r.node: r.component for r in got} == want and len(got) == len(want)


def test_names_and_no_links_at_all(spark):
    table = spark.createDataFrame([("b", "a"), ("c", "b"), ("x", "x")], "u string, v string")
    assert {tuple(r) for r in connected_components(table).collect()} == {("a", "a"), ("b", "a"), ("c", "a")}
    assert connected_components(table.where("u = 'x'")).count() == 0
