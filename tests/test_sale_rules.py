"""Keyword search, shares, paging, ranking and export on small sale tables built by the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shoplytics.functions.text import tokens
from shoplytics.operators import sales
from shoplytics.plans import loads
from shoplytics.sources import sinks
from tests.builders import sales as sale_rows

DAY = "2024-03-05"


def test_tokens(spark):
    df = spark.createDataFrame([("小米Play 手机 4GB+64GB",), ("Café  RED",), (None,)], "t string")
    got = [r.k for r in df.select(tokens(F.col("t")).alias("k")).collect()]
    assert got == [["小", "米", "play", "手", "机", "4gb", "64gb"], ["café", "red"], []]


def test_token_match_not_substring(spark):
    rows = sale_rows(spark, [{"sku_name": "Red Widget"}])
    for keyword, hits in [("widget red", 1), ("red bolt", 0), ("wid", 0), ("", 0), ("  ", 0), ("RED", 1)]:
        assert sales.sale_hit_count(rows, DAY, keyword).first().hits == hits, keyword


def test_composed_and_decomposed_accents_differ(spark):
    composed, decomposed = "café", "café"
    rows = sale_rows(spark, [{"sku_name": f"{composed} latte"}, {"sku_name": f"{decomposed} latte"}])
    assert sales.sale_hit_count(rows, DAY, composed).first().hits == 1


def test_gender_and_age_shares(spark):
    genders = sale_rows(spark, [{"sku_name": "x", "user_gender": g} for g in ["M", "M", "F", None]])
    assert {r.option: r.share for r in sales.sale_gender_share(genders, DAY, "x").collect()} == {"male": 50.0, "female": 25.0}
    ages = sale_rows(spark, [{"sku_name": "x", "user_age": a} for a in ["19", " 20 ", "30", "31", None]])
    got = {r.option: r.share for r in sales.sale_age_share(ages, DAY, "x").collect()}
    assert got == {"under_20": 20.0, "20_to_30": 40.0, "over_30": 20.0}
    empty = {r.option: r.share for r in sales.sale_age_share(ages, DAY, "nothing").collect()}
    assert empty == {"under_20": 0.0, "20_to_30": 0.0, "over_30": 0.0}
    matrix = {(r.gender, r.band): r.hits for r in sales.sale_age_gender_matrix(ages, DAY, "x").collect()}
    assert sum(matrix.values()) == 5 and matrix[("unknown", "unknown")] == 1


def test_pages_are_disjoint_and_cover_all_hits(spark):
    rows = sale_rows(spark, [{"sku_name": "x", "user_id": f"u{i}"} for i in range(5)])
    sizes = [sales.sale_page(rows, DAY, "x", p, 2).count() for p in (1, 2, 3, 4)]
    assert sizes == [2, 2, 1, 0]
    seen = [r.user_id for p in (1, 2, 3) for r in sales.sale_page(rows, DAY, "x", p, 2).orderBy("pos").collect()]
    assert seen == [f"u{i}" for i in range(5)]
    with pytest.raises(ValueError):
        sales.sale_page(rows, DAY, "x", 0, 2)


def test_shorter_name_ranks_first(spark):
    rows = sale_rows(spark, [{"sku_name": "red bolt large pack", "user_id": "a"}, {"sku_name": "red bolt", "user_id": "b"}])
    ranked = sales.sale_search_ranked(rows, DAY, "red").orderBy("rank").collect()
    assert [r.user_id for r in ranked] == ["b", "a"]
    assert ranked[0].score > ranked[1].score


def test_report_with_no_hits(spark):
    rows = sale_rows(spark, [{"sku_name": "x"}])
    report = sales.sale_report_detail(rows, DAY, "nothing", 1, 10).first()
    assert report.total == 0 and report.detail == []
    assert [o.value for s in report.stat for o in s.options] == [0.0] * 5


def test_lookup_window_is_zero_based(spark):
    rows = sale_rows(spark, [{"sku_tm_id": "b1", "user_id": f"u{i}"} for i in range(4)] + [{"sku_tm_id": "B1"}])
    got = sales.term_lookup(rows, "sku_tm_id", "b1", 1, 2).orderBy("pos").collect()
    assert [(r.pos, r.user_id) for r in got] == [(1, "u1"), (2, "u2")]


def test_rollup_levels_and_topn(spark):
    rows = sale_rows(
        spark,
        [
            {"sku_category1_id": "1", "sku_category2_id": "10", "sku_category3_id": None, "order_amount": "1.00", "sku_tm_id": "t1"},
            {"sku_category1_id": "1", "sku_category2_id": "11", "sku_category3_id": "x", "order_amount": "2.00", "sku_tm_id": "t2"},
            {"sku_category1_id": None, "order_amount": "bad", "sku_tm_id": "t2"},
        ],
    )
    roll = sales.category_sales_rollup(rows).collect()
    levels = {(r.level, r.category1_id, r.category2_id, r.category3_id, str(r.amount)) for r in roll}
    assert (0, None, None, None, "3.00") in levels
    assert (3, "1", "10", None, "1.00") in levels
    assert (1, None, None, None, "None") in levels
    top = sales.brand_topn(rows, 1).collect()
    assert [(r.rank, r.sku_tm_id) for r in top] == [(1, "t2")]


def test_export_replaces_only_its_day(spark, scratch):
    table = f"{scratch}/sales"
    rows = sale_rows(spark, [{"sku_name": "a b", "dt": "2024-03-05"}, {"sku_name": "c", "dt": "2024-03-06"}])
    loads.export_sale_day(rows, "2024-03-06", table)
    loads.export_sale_day(rows, "2024-03-05", table)
    loads.export_sale_day(rows, "2024-03-05", table)
    back = sinks.read_serving(spark, table, "sales")
    assert sorted((r.dt, r.sku_name) for r in back.collect()) == [("2024-03-05", "a b"), ("2024-03-06", "c")]
    with pytest.raises(ValueError):
        loads.export_sale_day(rows, "2024-3-5", table)
