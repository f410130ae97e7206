"""Load and stream jobs over the test tables, checked against batch results of their own.

These jobs have open details (which launch represents a device-day in a stream) or
produce tables, so they are checked by invariants: the same keys as the batch job, one
row per key, rows taken from a real launch, and loaded row counts.
"""

from __future__ import annotations

import glob

import pytest
from pyspark.sql import functions as F

from shoplytics.operators import activity, classify, devices
from shoplytics.operators import orders as order_ops
from shoplytics.operators import sales as sale_ops
from shoplytics.plans import activity as activity_jobs
from shoplytics.plans import loads
from shoplytics.plans import orders as order_jobs
from shoplytics.plans import sales as sale_jobs
from shoplytics.sources import sinks
from shoplytics.sources.tables import read_table
from tests.builders import launch, logs, messages, sales
from tests.conftest import data_dir, normalise

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_dau_stream_has_one_real_launch_per_device_day(spark, folder, scratch):
    path = data_dir(folder)
    streamed = loads.dau_stream(spark, path, out_dir=scratch)
    batch = activity_jobs.dau_backfill_rows(spark, path)
    keys = streamed.select("log_date", "mid")
    assert keys.count() == keys.distinct().count()
    assert sorted(keys.collect()) == sorted(batch.select("log_date", "mid").collect())
    launches = activity.launches(read_table(spark, path, "app_log_raw")).select("log_seq", "log_date", "mid", "uid")
    unmatched = streamed.join(launches, ["log_seq", "log_date", "mid", "uid"], "left_anti")
    assert unmatched.count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_new_devices_stream_emits_each_device_once(spark, folder, scratch):
    path = data_dir(folder)
    got = loads.new_devices_stream(spark, path, out_dir=scratch)
    launches = activity.launches(read_table(spark, path, "app_log_raw"))
    assert got.count() == got.select("mid").distinct().count() == launches.select("mid").distinct().count()
    real = launches.select("mid", F.col("log_date").alias("first_seen_date"), "log_seq")
    assert got.join(real, ["mid", "first_seen_date", "log_seq"], "left_anti").count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_late_rows_are_those_the_dau_stream_drops(spark, folder, scratch):
    late = loads.stream_late_rows(spark, data_dir(folder), out_dir=f"{scratch}/late").agg(F.sum("late_rows")).first()[0]
    dropped = loads.stream_dedup_audit(spark, data_dir(folder), out_dir=f"{scratch}/dau").agg(F.sum("launches_late")).first()[0]
    assert late == dropped > 0


def test_serving_tables_hold_what_the_loads_produce(spark, scratch):
    path = data_dir("sf0.01")
    report = {r.table: (r.partition_column, r.partitions, r.rows) for r in loads.serving_tables_create(spark, path, out_dir=scratch).collect()}
    dau = activity_jobs.dau_backfill_rows(spark, path)
    orders = order_jobs.order_table(spark, path)
    sold = sale_jobs.sale_project(spark, path)
    assert report["dau"] == ("log_date", dau.select("log_date").distinct().count(), dau.count())
    assert report["orders"] == ("create_date", orders.select("create_date").distinct().count(), orders.count())
    assert report["sales"] == ("dt", sold.select("dt").distinct().count(), sold.count())
    again = loads.serving_tables_create(spark, path, out_dir=scratch).collect()
    assert {r.table: (r.partition_column, r.partitions, r.rows) for r in again} == report


def test_a_damaged_table_stops_the_loads(spark, scratch):
    path = data_dir("sf0.001")
    launches = activity_jobs.launch_rows(spark, path)
    changes = read_table(spark, path, "order_change_log")
    loads.load_dau_increment(spark, launches, f"{scratch}/dau")
    loads.merge_order_state_table(spark, changes, f"{scratch}/state")
    for table, load in (("dau", lambda t: loads.load_dau_increment(spark, launches, t)), ("state", lambda t: loads.merge_order_state_table(spark, changes, t))):
        files = sorted(glob.glob(f"{scratch}/{table}/**/*.parquet", recursive=True))
        for file in files:
            with open(file, "wb") as f:
                f.write(b"damaged for the test")
        with pytest.raises(Exception, match="(?i)parquet"):
            load(f"{scratch}/{table}")
        assert sorted(glob.glob(f"{scratch}/{table}/**/*.parquet", recursive=True)) == files


@pytest.mark.parametrize("folder", FOLDERS)
def test_sale_detail_report_agrees_with_its_parts(spark, folder):
    path = data_dir(folder)
    report = sale_jobs.sale_detail_report(spark, path).first()
    assert report.total == sale_jobs.sale_hit_count(spark, path).first().hits
    shares = {o.name: o.value for s in report.stat for o in s.options}
    for r in sale_jobs.sale_gender_share(spark, path).collect() + sale_jobs.sale_age_share(spark, path).collect():
        assert shares[r.option] == r.share
    page = sorted(sale_jobs.sale_page(spark, path).collect(), key=lambda r: r.pos)
    assert [r.pos for r in report.detail] == [r.pos for r in page]
    assert [r.user_id for r in report.detail] == [r.user_id for r in page]


def test_day_reports_run_on_the_dau_table_with_partition_pruning(spark, scratch):
    path = data_dir("sf0.01")
    launches = activity.launches(read_table(spark, path, "app_log_raw"))
    table = f"{scratch}/dau"
    loads.load_dau_backfill(launches, table)
    dau = sinks.read_serving(spark, table, "dau")
    day = "2024-03-05"
    for report in (devices.dau_hourly, devices.dau_by_minute, devices.dau_day_over_day, devices.dau_total, devices.new_devices):
        assert sorted(report(dau, day).collect()) == sorted(report(launches, day).collect()), report.__name__
    from_table = devices.dau_by_time(dau, day).collect()
    assert sorted(from_table) == sorted(devices.dau_by_time(launches, day).collect())
    plan = devices.dau_hourly(dau, day)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(log_date" in plan and "2024-03-05" in plan


def test_revenue_reports_run_on_the_order_table_with_partition_pruning(spark, scratch):
    path = data_dir("sf0.01")
    messages = read_table(spark, path, "order_messages")
    table = f"{scratch}/orders"
    sinks.replace_partitions(order_ops.order_table_rows(messages), table, "create_date")
    stored = sinks.read_serving(spark, table, "orders")
    day = "2024-03-05"
    for report in (order_ops.order_amount_total, order_ops.order_amount_hourly, order_ops.order_amount_day_over_day):
        assert sorted(report(stored, day).collect()) == sorted(report(messages, day).collect()), report.__name__
    for report in (order_ops.order_daily_summary, order_ops.payment_way_share, order_ops.hourly_revenue):
        assert sorted(report(stored).collect()) == sorted(report(messages).collect()), report.__name__
    plan = order_ops.order_amount_hourly(stored, day)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(create_date" in plan


@pytest.mark.parametrize("folder", FOLDERS)
def test_searches_on_the_exported_table_match_the_warehouse(spark, folder, scratch):
    raw = read_table(spark, data_dir(folder), "sale_daycount")
    day, keyword = "2024-03-05", "Red 手机"
    table = f"{scratch}/sales"
    loads.export_sale_day(raw, day, table)
    served = sinks.read_serving(spark, table, "sales")
    for report in (sale_ops.sale_search, sale_ops.sale_hit_count, sale_ops.sale_gender_share, sale_ops.sale_age_share,
                   sale_ops.sale_age_gender_matrix):
        assert normalise(report(served, day, keyword).collect()) == normalise(report(raw, day, keyword).collect()), report.__name__
    assert normalise(sale_ops.sale_facet(served, day, keyword, "sku_tm_id").collect()) == normalise(
        sale_ops.sale_facet(raw, day, keyword, "sku_tm_id").collect()
    )
    # The ranked list returns order_amount as each table stores it (decimal vs text).
    ranked = [(r.score, r.user_id, r.sku_id, str(r.order_amount)) for r in sale_ops.sale_search_ranked(served, day, keyword).collect()]
    expected = [(r.score, r.user_id, r.sku_id, r.order_amount) for r in sale_ops.sale_search_ranked(raw, day, keyword).collect()]
    assert normalise(ranked) == normalise(expected)
    assert sale_ops.sale_page(served, day, keyword, 1, 5).collect() == sale_ops.sale_page(raw, day, keyword, 1, 5).collect()
    plan = sale_ops.sale_hit_count(served, day, keyword)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(dt" in plan


def test_incremental_load_rerun_appends_nothing(spark, scratch):
    path = data_dir("sf0.01")
    launches = activity.launches(read_table(spark, path, "app_log_raw"))
    received = F.unix_micros("received_at")
    cut = 1_709_856_000_000_000  # 2024-03-08 00:00:00 UTC in epoch microseconds
    table = f"{scratch}/dau"
    loads.load_dau_increment(spark, launches.where(received < cut), table)
    first = loads.load_dau_increment(spark, launches.where(received >= cut), table).count()
    again = loads.load_dau_increment(spark, launches.where(received >= cut), table).count()
    stored = sinks.read_serving(spark, table, "dau")
    assert first > 0 and again == 0
    assert stored.count() == stored.select("log_date", "mid").distinct().count()
    assert stored.count() == activity_jobs.dau_backfill_rows(spark, path).count()


def test_reloads_replace_only_the_days_they_cover(spark, scratch):
    path = data_dir("sf0.01")
    launches = activity.launches(read_table(spark, path, "app_log_raw"))
    dau = f"{scratch}/dau"
    loads.load_dau_backfill(launches, dau)
    before = {r.log_date: r.n for r in sinks.read_serving(spark, dau, "dau").groupBy("log_date").agg(F.count("*").alias("n")).collect()}
    one_day = launches.where(F.col("log_date") == "2024-03-05").where(F.col("mid") != "mid_7")
    loads.load_dau_backfill(one_day, dau)
    after = {r.log_date: r.n for r in sinks.read_serving(spark, dau, "dau").groupBy("log_date").agg(F.count("*").alias("n")).collect()}
    assert after["2024-03-05"] == before["2024-03-05"] - 1
    assert {d: n for d, n in after.items() if d != "2024-03-05"} == {d: n for d, n in before.items() if d != "2024-03-05"}

    messages = read_table(spark, path, "order_messages")
    table = f"{scratch}/orders"
    sinks.replace_partitions(order_ops.order_table_rows(messages), table, "create_date")
    full = sinks.read_serving(spark, table, "orders").count()
    sinks.replace_partitions(order_ops.order_table_rows(messages), table, "create_date")
    assert sinks.read_serving(spark, table, "orders").count() == full


def test_day_filter_and_columns_reach_the_warehouse_scan(spark):
    raw = read_table(spark, data_dir("sf0.01"), "sale_daycount")
    plan = sale_ops.sale_hit_count(raw, "2024-03-05", "Red 手机")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(dt), EqualTo(dt,2024-03-05)" in plan
    assert "ReadSchema: struct<sku_name:string,dt:string>" in plan


def test_hourly_chart_of_hand_written_rows(spark, scratch):
    bodies = [(1, "2024-03-05 09:10:00", launch("a", "2024-03-05 09:10:00")), (2, "2024-03-05 11:00:00", launch("a", "2024-03-05 11:00:00"))]
    order = '{"Id":"1","CreateTime":"2024-03-04 23:10:00","TotalAmount":"2.50"}'
    logs(spark, bodies).write.parquet(f"{scratch}/app_log_raw.parquet")
    messages(spark, [(1, "2024-03-05 02:00:00", order)] * 2).write.parquet(f"{scratch}/order_messages.parquet")
    chart = {r.id: (r.today, r.yesterday) for r in order_jobs.hourly_chart(spark, scratch, day="2024-03-05").collect()}
    assert chart == {"dau": ({"09": 1.0}, {}), "totalAmount": ({}, {"23": 2.5})}


def test_pages_and_buyers_without_shared_facts_are_kept(spark, scratch):
    event = '{"type":"event","mid":"a","evid":"addCart","pgid":%s}'
    rows = [(1, "2024-03-05 09:00:00", event % '1,"npgid":2'), (2, "2024-03-05 09:00:00", event % "9")]
    logs(spark, rows).write.parquet(f"{scratch}/app_log_raw.parquet")
    assert {r.page for r in activity_jobs.page_rank(spark, scratch).collect()} == {1, 2, 9}
    known = {"user_id": "u1", "user_gender": "M", "sku_tm_id": "1"}
    bought = sales(spark, [known, {"user_id": "u2", "user_gender": None, "sku_tm_id": "unseen"}])
    assert [r.user_id for r in classify.predict_gender(bought).collect()] == ["u2"]
