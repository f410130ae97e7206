"""Jobs that keep tables over several runs: replays, stops and second loads change nothing."""

from __future__ import annotations

import glob
import json
import pathlib

from pyspark.sql import functions as F

from shoplytics.operators import activity, cdc, sales
from shoplytics.plans import loads
from shoplytics.session import materialize_in_tasks
from shoplytics.sources import topics
from tests.builders import body, changes, entry, image, launch, logs, ms
from tests.builders import sales as sale_rows
from tests.conftest import data_dir, normalise


def test_order_history_ends_versions_and_ignores_replays(spark, scratch):
    def order(status: str) -> list:
        return image(id="a", order_status=status)

    first = changes(
        spark,
        [
            (1, "2024-03-05 10:00:00", entry("INSERT", [([], order("new"))], execute_time=1000)),
            (2, "2024-03-05 10:00:00", entry("DELETE", [(order("new"), [])], execute_time=3000)),
        ],
    )
    late = changes(spark, [(3, "2024-03-05 10:00:00", entry("UPDATE", [(order("new"), order("paid"))], execute_time=2000))])
    back = changes(spark, [(4, "2024-03-05 10:00:00", entry("INSERT", [([], order("again"))], execute_time=9000))])
    for log in (first, late, back, first):
        history = loads.merge_order_history(spark, log, scratch)
    rows = history.selectExpr(
        "version", "order_status", "unix_seconds(valid_from)", "unix_seconds(valid_to)", "is_current"
    ).orderBy("version")
    assert [tuple(r) for r in rows.collect()] == [
        (1, "new", 1, 2, False), (2, "paid", 2, 3, False), (3, "again", 9, None, True),
    ]


def test_also_bought_is_the_same_however_baskets_are_split(spark):
    bought = {"u1": "abcdef", "u2": "ab", "u3": "ac", "u4": "z"}
    rows = sale_rows(spark, [{"user_id": u, "sku_id": s} for u, skus in bought.items() for s in skus + skus[0]])
    whole = normalise(sales.also_bought(rows, 2).collect())
    assert whole == normalise(sales.also_bought(rows, 2, block=2).collect())
    assert [r[:4] for r in whole if r[0] in "abz"] == [("a", 1, "b", 2), ("a", 2, "c", 2), ("b", 1, "a", 2), ("b", 2, "c", 1)]


def test_also_bought_counts_pairs_in_more_tasks_as_they_grow(spark, monkeypatch):
    tasks = []
    monkeypatch.setattr(sales, "PAIRS_PER_TASK", 10)
    monkeypatch.setattr(sales, "materialize_in_tasks", lambda df, n: tasks.append(n) or materialize_in_tasks(df, n))
    bought = [("u1", s) for s in ("10", "9", "b", "é", None, "9")] + [("u2", "9"), ("u2", "b"), (None, "10"), (None, "b")]
    rows = spark.createDataFrame(bought, "user_id string, sku_id string")
    found = sorted(tuple(r) for r in sales.also_bought(rows, 2).collect())
    assert found == [
        ("10", 1, "9", 1, 0.5), ("10", 2, "b", 1, 0.5), ("9", 1, "b", 2, 1.0), ("9", 2, "10", 1, 0.5),
        ("b", 1, "9", 2, 2 / 3), ("b", 2, "10", 1, 1 / 3), ("é", 1, "10", 1, 1.0), ("é", 2, "9", 1, 1.0),
    ]
    assert sales.also_bought(rows.limit(0)).collect() == []
    assert tasks == [2, 1]  # 5, 2 and 2 products make 33 ordered pairs, half of which are counted


def test_tasks_of_a_step_can_be_set_for_that_step_only(spark):
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    assert materialize_in_tasks(spark.range(100).groupBy(F.col("id") % 50).count(), 5).rdd.getNumPartitions() == 5
    assert spark.conf.get(name) == before


def test_a_second_warehouse_load_replaces_only_its_days(spark, scratch):
    stored = sale_rows(spark, [{"dt": "2024-03-01", "sku_name": " Ä "}] * 2 + [{"dt": "2024-03-02"}])
    for part in (stored, stored.where("dt = '2024-03-01'")):
        loads.load_sale_warehouse(part, "warehouse_sales_of_a_test", f"{scratch}/sales")
    kept = spark.table("warehouse_sales_of_a_test")
    assert kept.schema == stored.schema
    assert normalise(kept.collect()) == normalise(stored.collect())
    exported = loads.sale_export(spark, "unused", "2024-03-02", f"{scratch}/out", "warehouse_sales_of_a_test")
    assert exported.count() == 1


def test_records_carry_the_clients_members_and_the_time_of_receipt(spark):
    sent = {"type": "event", "n": 1.5, "text": "1", "none": None, "list": [1, {"a": True}], "createTime": "old"}
    raw = logs(
        spark,
        [
            (1, "2024-03-05 10:00:00", json.dumps(sent)),
            (2, "2024-03-05 10:00:00", launch("d", "2024-03-05 10:00:00")),
            (3, "2024-03-05 10:00:00", "[1]"),
        ],
    )
    records = topics.log_records(raw).orderBy("source_seq").collect()
    assert [(r.topic, r.source_seq, r.row_no, r.key) for r in records] == [("event", 1, 0, None), ("startup", 2, 0, None)]
    assert json.loads(records[0].value) == {**sent, "createTime": ms("2024-03-05 10:00:00")}


def test_a_body_is_parsed_for_its_route_and_its_members_only(spark):
    plan = topics.log_records(logs(spark, [(1, "2024-03-05 10:00:00", "{}")]))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(") == 2


def test_copies_of_a_bad_body_are_quarantined_once(spark, scratch):
    at = "2024-03-05 10:00:00"
    raw = logs(spark, [(1, at, "{broken"), (1, at, "{broken"), (2, at, body(n=1)), (2, at, body(n=1)), (3, at, "[1]")])
    raw.write.parquet(f"{scratch}/data/app_log_raw.parquet")
    changes(spark, [(1, at, "{cut off")]).write.parquet(f"{scratch}/data/order_change_log.parquet")
    records = loads.topic_publish(spark, f"{scratch}/data", f"{scratch}/out").collect()
    assert [(r.topic, r.source_seq, json.loads(r.value)) for r in records] == [("event", 2, {"n": 1, "createTime": ms(at)})]
    bad = spark.read.parquet(f"{scratch}/out/log_rejects").collect()
    assert sorted((r.log_seq, r.raw) for r in bad) == [(1, "{broken"), (3, "[1]")]
    assert [r.raw for r in spark.read.parquet(f"{scratch}/out/change_rejects").collect()] == ["{cut off"]


def test_every_body_and_new_order_is_published(spark, scratch):
    folder = data_dir("odd")
    records = loads.topic_publish(spark, folder, scratch)
    counts = {r.topic: r["count"] for r in records.groupBy("topic").count().collect()}
    routes = activity.decode_logs(spark.read.parquet(f"{folder}/app_log_raw.parquet").dropDuplicates(["log_seq"]))
    launches = routes.where("is_object and log_type = 'startup'").count()
    assert counts["startup"] == launches and counts["event"] == routes.where("is_object").count() - launches
    assert counts["order"] > 0 and records.select("topic", "source_seq", "row_no").distinct().count() == records.count()


def test_the_audit_adds_up_to_the_stream_it_describes(spark, scratch):
    folder = data_dir("odd")
    audit = loads.stream_dedup_audit(spark, folder, scratch).orderBy("batch_id").collect()
    launches = activity.launches(spark.read.parquet(f"{folder}/app_log_raw.parquet"))
    assert len(audit) > 1 and sum(r.launches_read for r in audit) == launches.count()
    assert sum(r.rows_written for r in audit) == spark.read.parquet(f"{scratch}/dau").count()
    assert activity.device_days(launches).count() - sum(r.rows_written for r in audit) <= sum(r.launches_late for r in audit)
    assert all(a.last_seq < b.first_seq for a, b in zip(audit, audit[1:]))


def test_order_state_is_the_same_however_often_it_is_written_whole(spark, scratch, monkeypatch):
    monkeypatch.setattr(loads, "FULL_EVERY", 2)

    def event(seq: int, kind: str, order_id: str, status: str):
        row = image(id=order_id, order_status=status)
        rows = [(row, [])] if kind == "DELETE" else [([], row)]
        return changes(spark, [(seq, "2024-03-05 10:00:00", entry(kind, rows, execute_time=seq))])

    def live() -> dict[str, str]:
        return {r.id: r.order_status for r in cdc.live_orders(state).collect()}

    first = event(1, "INSERT", "a", "new")
    for log, want in (
        (first, {"a": "new"}),
        (event(2, "INSERT", "b", "new"), {"a": "new", "b": "new"}),
        (event(3, "UPDATE", "a", "paid"), {"a": "paid", "b": "new"}),
        (first, {"a": "paid", "b": "new"}),
        (event(4, "DELETE", "b", "new"), {"a": "paid"}),
        (event(2, "INSERT", "b", "new"), {"a": "paid"}),
    ):
        state = loads.merge_order_state_table(spark, log, f"{scratch}/state")
        assert live() == want
    sizes = {r.v: r["count"] for r in spark.read.parquet(f"{scratch}/state").groupBy("v").count().collect()}
    assert sizes == {0: 1, 1: 1, 2: 1, 3: 2, 4: 1, 5: 1}


def test_an_empty_change_log_gives_empty_tables(spark, scratch):
    log = changes(spark, [])
    for _ in range(2):
        assert loads.merge_order_state_table(spark, log, f"{scratch}/state").count() == 0
        assert loads.merge_order_history(spark, log, f"{scratch}/history").count() == 0
