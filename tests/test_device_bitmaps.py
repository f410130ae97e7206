"""Devices of any range of days from stored bitmaps against counting launches."""

from __future__ import annotations

import os
import random

from shoplytics.operators import device_bitmaps


def _launches(spark, pairs):
    return spark.createDataFrame(pairs, "mid string, log_date string")


def test_ranges_match_sets_also_after_late_and_repeated_launches(spark, scratch):
    pick = random.Random(4)
    days = [f"2024-02-{d}" for d in (27, 28, 29)] + ["2024-03-02"]
    pairs = [(f"m{pick.randrange(40_000)}", pick.choice(days)) for _ in range(60_000)] + [("M1", days[0]), (" m1", days[0])]
    untouched = f"{scratch}/days/log_date={days[1]}"
    for i, part in enumerate((pairs[:50_000], [p for p in pairs[50_000:] if p[1] != days[1]], pairs[:100])):
        if i == 1:
            before = sorted(os.listdir(untouched))
        device_bitmaps.add_launches(_launches(spark, part), scratch)
        if i == 1:
            assert sorted(os.listdir(untouched)) == before  # a load leaves other days alone
    held = pairs[:50_000] + [p for p in pairs[50_000:] if p[1] != days[1]]
    of = {d: {m for m, day in held if day == d} for d in days}
    want = {(a, b): len(set().union(*(of[d] for d in days if a <= d <= b))) for a in days for b in days if a <= b}
    got = device_bitmaps.active_devices_by_range(spark, scratch).collect()
    assert {(r.from_date, r.to_date): r.devices for r in got} == want and len(got) == len(want)
    one = device_bitmaps.active_devices(spark, scratch, "2024-02-28", "2024-03-01").first()
    assert one.devices == want["2024-02-28", "2024-02-29"]
