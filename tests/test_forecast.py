"""Demand forecasts: what they rest on, their rows and how well they do."""

from __future__ import annotations

import datetime as dt

from shoplytics.operators.sales import sku_demand_forecast
from tests.builders import sales
from tests.conftest import data_dir


def test_forecasts_beat_the_day_before_and_cover_all_products(spark):
    table = spark.read.parquet(f"{data_dir('sf0.01')}/sale_daycount.parquet")
    units, first = {}, {}
    for r in table.collect():
        units[r.sku_id, r.dt] = units.get((r.sku_id, r.dt), 0) + (r.sku_num or 0)
        first[r.sku_id] = min(first.get(r.sku_id, r.dt), r.dt)
    last = dt.date.fromisoformat(max(d for _, d in units))
    days = [str(last + dt.timedelta(days=k)) for k in range(-6, 2)]
    rows = {(r.sku_id, r.dt): r for r in sku_demand_forecast(table).collect()}
    assert set(rows) == {(s, d) for s in first for d in days if first[s] < d}
    ours = naive = 0.0
    for (sku, day), r in rows.items():
        assert r.forecast >= 0 and r.units == (None if day == days[-1] else units.get((sku, day), 0))
        if r.units is not None:
            before = str(dt.date.fromisoformat(day) - dt.timedelta(days=1))
            ours += (r.forecast - r.units) ** 2
            naive += (units.get((sku, before), 0) - r.units) ** 2
    assert ours <= 0.75 * naive


def test_a_forecast_rests_on_earlier_days_only(spark):
    rows = [{"dt": f"2024-03-0{d}", "sku_num": n} for d, n in ((1, 4), (3, None), (3, 2), (5, 7))] + [{"dt": "2024-03-05", "sku_id": "new"}]
    got = {(r.sku_id, r.dt): r.forecast for r in sku_demand_forecast(sales(spark, rows)).collect()}
    changed = [r | {"sku_num": 1000} if r["dt"] == "2024-03-05" else r for r in rows]
    again = {(r.sku_id, r.dt): r.forecast for r in sku_demand_forecast(sales(spark, changed)).collect()}
    assert {k for k in got if got[k] != again[k]} == {("s", "2024-03-06"), ("new", "2024-03-06")}
    assert abs(got["s", "2024-03-04"] - (4 * 0.81 + 2) / 2.71) < 1e-9
    assert sku_demand_forecast(sales(spark, rows).limit(0)).count() == 0
