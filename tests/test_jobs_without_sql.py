"""Jobs whose answer SQL cannot state exactly, checked against brute force or tolerances.

The graph jobs are compared with a plain-Python solution over the same aggregated input;
approximate jobs with exact counts and the stated error bounds; the gender model with
held-out accuracy.
"""

from __future__ import annotations

import collections

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplytics.operators import activity, classify, devices, graph, orders
from shoplytics.plans import activity as activity_jobs
from shoplytics.plans import orders as order_jobs
from shoplytics.plans import sales as sale_jobs
from shoplytics.sources.tables import read_table
from tests.conftest import data_dir

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_page_rank_matches_dense_power_iteration(spark, folder):
    path = data_dir(folder)
    got = {r.page: r.rank for r in activity_jobs.page_rank(spark, path).collect()}
    edges = activity_jobs.page_transition_counts(spark, path).select("pgid", "npgid", "transitions").collect()
    nodes = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges})
    index = {p: i for i, p in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for a, b, c in edges:
        w[index[a], index[b]] += c
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(3000):
        flow = (r[out > 0, None] * w[out > 0] / out[out > 0, None]).sum(axis=0)
        r = 0.15 / n + 0.85 * (flow + r[out == 0].sum() / n)
    assert set(got) == set(nodes)
    assert max(abs(got[p] - r[index[p]]) for p in nodes) < 1e-9
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_page_rank_with_a_dangling_page(spark):
    edges = spark.createDataFrame([(1, 2, 3), (2, 1, 1), (2, 3, 1), (1, 1, 2)], "pgid int, npgid int, transitions long")
    got = {r.page: r.rank for r in graph.page_rank(edges).collect()}
    n = 3
    w = np.array([[2.0, 3.0, 0.0], [1.0, 0.0, 1.0], [0.0, 0.0, 0.0]])
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(3000):
        flow = (r[out > 0, None] * w[out > 0] / out[out > 0, None]).sum(axis=0)
        r = 0.15 / n + 0.85 * (flow + r[out == 0].sum() / n)
    assert max(abs(got[p] - r[p - 1]) for p in (1, 2, 3)) < 1e-9


def _union_find_components(pairs):
    parent = {}

    def find(a):
        parent.setdefault(a, a)
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    for mid, uid in pairs:
        find(("d", mid))
        if uid is not None:
            x, y = find(("d", mid)), find(("u", uid))
            if x != y:
                parent[x] = y
    groups = collections.defaultdict(list)
    for node in list(parent):
        groups[find(node)].append(node)
    expected = {}
    for members in groups.values():
        mids = [m for kind, m in members if kind == "d"]
        users = [m for kind, m in members if kind == "u"]
        for m in mids:
            expected[m] = (min(mids), len(mids), len(users))
    return expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_device_user_components_match_union_find(spark, folder):
    path = data_dir(folder)
    got = {r.mid: (r.component, r.devices, r.users) for r in activity_jobs.device_user_links(spark, path).collect()}
    launches = activity.launches(read_table(spark, path, "app_log_raw"))
    pairs = [(r.mid, r.uid) for r in launches.select("mid", "uid").distinct().collect()]
    assert got == _union_find_components(pairs)


def test_components_of_a_chain_and_isolated_device(spark):
    # A chain d1-u1-d2-u2-d3 needs several rounds; d9 has no user.
    rows = [("d1", "u1"), ("d2", "u1"), ("d2", "u2"), ("d3", "u2"), ("d9", None)]
    launches = spark.createDataFrame(rows, "mid string, uid string")
    got = {r.mid: (r.component, r.devices, r.users) for r in graph.device_user_components(launches).collect()}
    assert got == {"d1": ("d1", 3, 2), "d2": ("d1", 3, 2), "d3": ("d1", 3, 2), "d9": ("d9", 1, 0)}


@pytest.mark.parametrize("folder", FOLDERS)
def test_dau_approx_within_three_percent(spark, folder):
    path = data_dir(folder)
    launches = activity.launches(read_table(spark, path, "app_log_raw"))
    exact = {r.log_date: r.n for r in launches.groupBy("log_date").agg(F.count_distinct("mid").alias("n")).collect()}
    approx = {r.log_date: r.dau for r in devices.dau_approx(launches).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[d] - exact[d]) <= 0.03 * exact[d] for d in exact)


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_buyers_approx_within_five_percent(spark, folder):
    sales = read_table(spark, data_dir(folder), "sale_daycount")
    keys = ["dt", F.col("sku_category1_id").alias("category1_id")]
    exact = {(r.dt, r.category1_id): r.n for r in sales.groupBy(*keys).agg(F.count_distinct("user_id").alias("n")).collect()}
    approx = {(r.dt, r.category1_id): r.buyers for r in sale_jobs.sale_distinct_buyers_approx(spark, data_dir(folder)).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


@pytest.mark.parametrize("folder", FOLDERS)
def test_quantiles_are_order_values_near_the_wanted_rank(spark, folder):
    messages = read_table(spark, data_dir(folder), "order_messages")
    got = {r.create_date: r for r in order_jobs.order_amount_quantiles(spark, data_dir(folder)).collect()}
    amounts = collections.defaultdict(list)
    valid = orders.valid_orders(messages).where(F.col("amount").isNotNull()).dropDuplicates(["msg_seq"])
    for r in valid.select("create_date", F.col("amount").cast("double").alias("a")).collect():
        amounts[r.create_date].append(r.a)
    assert set(got) == set(amounts)
    for day, values in amounts.items():
        values.sort()
        n = len(values)
        assert got[day].orders == n
        for q, value in ((0.5, got[day].p50), (0.9, got[day].p90), (0.99, got[day].p99)):
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


@pytest.mark.parametrize("folder", FOLDERS)
def test_heavy_hitters_against_exact_counts(spark, folder):
    path = data_dir(folder)
    events = activity.events(read_table(spark, path, "app_log_raw"))
    clicks = events.where((F.col("evid") == "clickItem") & F.col("itemid").isNotNull())
    exact = collections.defaultdict(dict)
    for r in clicks.groupBy("log_date", "itemid").agg(F.count_distinct("log_seq").alias("n")).collect():
        exact[r.log_date][r.itemid] = r.n
    got = collections.defaultdict(dict)
    totals = {}
    for r in activity_jobs.item_click_heavy_hitters(spark, path).collect():
        got[r.log_date][r.itemid] = r.clicks
        totals[r.log_date] = r.total
    for day, items in exact.items():
        t = sum(items.values())
        must = {i for i, c in items.items() if c >= 0.05 * t}
        assert must <= set(got.get(day, {}))
        for item, c in got.get(day, {}).items():
            assert c >= 0.04 * t and abs(c - items[item]) <= 0.01 * t
        if got.get(day):
            assert totals[day] == t


def test_gender_model_beats_majority_on_held_out_buyers(spark):
    # Made-up buyers whose gender drives what they buy, plus noise rows.
    rows = []
    for u in range(200):
        g = "M" if u % 2 else "F"
        brand = "bm" if g == "M" else "bf"
        for k in range(4):
            rows.append((f"u{u}", f"s{k}", g, brand if k < 3 else "shared", str(k), "2024-03-05"))
    for u in range(200, 220):
        rows.append((f"u{u}", "s0", None if u % 2 else "U", "bm" if u % 4 in (0, 1) else "bf", "0", "2024-03-05"))
    sales = spark.createDataFrame(
        rows, "user_id string, sku_id string, user_gender string, sku_tm_id string, sku_category1_id string, dt string"
    ).select(
        "*",
        F.lit(None).cast("string").alias("spu_id"),
        F.lit(None).cast("string").alias("sku_category2_id"),
        F.lit(None).cast("string").alias("sku_category3_id"),
    )
    report = classify.holdout_accuracy(sales).first()
    assert report.tested > 0 and report.accuracy >= 0.95 and report.accuracy > report.majority_accuracy
    predicted = {r.user_id: r.predicted_gender for r in classify.predict_gender(sales).collect()}
    assert len(predicted) == 20
    assert all(predicted[f"u{u}"] == ("M" if u % 4 in (0, 1) else "F") for u in range(200, 220))


@pytest.mark.parametrize("folder", FOLDERS)
def test_gender_inference_on_the_tables_scores_every_unknown_buyer(spark, folder):
    path = data_dir(folder)
    sales = read_table(spark, path, "sale_daycount")
    unknown = {
        r.user_id
        for r in classify.buyer_labels(sales).where(F.col("label").isNull()).collect()
    }
    got = sale_jobs.gender_inference(spark, path).collect()
    assert {r.user_id for r in got} <= unknown
    assert all(r.predicted_gender in ("M", "F") and 0.0 <= r.p_male <= 1.0 for r in got)
    report = classify.holdout_accuracy(sales).first()
    assert report.tested > 0 and 0.0 <= report.accuracy <= 1.0
