"""Order decoding, masking and change-feed rules on small tables built by the tests.

Phone numbers, names and order ids are made up for the tests.
"""

from __future__ import annotations

import decimal

from pyspark.sql import functions as F

from shoplytics.functions.time import previous_day
from shoplytics.functions.values import mask_phone, share_percent
from shoplytics.operators import cdc, orders
from tests.builders import changes, entry, image, messages


def test_amount_keys_in_any_style_and_quoted(spark):
    msgs = messages(
        spark,
        [
            (1, "2024-03-05 01:00:00", '{"Id":"1","CreateTime":"2024-03-05 08:05:09","TotalAmount":"12.50"}'),
            (2, "2024-03-05 01:00:00", '{"id":"2","createTime":"2024-03-05 08:05:09","totalAmount":12.5}'),
            (3, "2024-03-05 01:00:00", '{"id":"3","create_time":"2024-03-05 08:05:09","total_amount":"12.5"}'),
            (4, "2024-03-05 01:00:00", '{"Id":"4","CreateTime":"2024-03-05 08:05:09","TotalAmount":"12.5","totalAmount":12.5}'),
        ],
    )
    rows = orders.valid_orders(msgs).collect()
    assert {r.amount for r in rows} == {decimal.Decimal("12.50")}
    assert {(r.create_date, r.create_hour, r.create_hour_minute) for r in rows} == {("2024-03-05", "08", "08:05")}


def test_rejects_bad_json_missing_id_and_date_without_time(spark):
    msgs = messages(
        spark,
        [
            (1, "2024-03-05 01:00:00", "{bad"),
            (2, "2024-03-05 01:00:00", '{"CreateTime":"2024-03-05 08:05:09"}'),
            (3, "2024-03-05 01:00:00", '{"Id":"3","CreateTime":"2024-03-05"}'),
            (4, "2024-03-05 01:00:00", '{"Id":"4","CreateTime":"2024-03-05 08:05:09"}'),
        ],
    )
    reasons = {r.msg_seq: r.reject_reason for r in orders.order_rejects(msgs).collect()}
    assert reasons == {1: "not_json", 2: "no_id", 3: "no_create_time"}
    assert [r.raw for r in orders.order_rejects(msgs).where("msg_seq = 1").collect()] == ["{bad"]


def test_phone_mask(spark):
    df = spark.createDataFrame([("13900000000",), ("12",), ("",), (None,)], "tel string")
    assert [r.m for r in df.select(mask_phone(F.col("tel")).alias("m")).collect()] == [
        "1390********",
        "12********",
        "********",
        None,
    ]


def test_share_percent_rounds_half_up_in_that_order(spark):
    df = spark.createDataFrame([(1, 3), (1, 16), (23, 80), (0, 0)], "n long, t long")
    got = [r.p for r in df.select(share_percent(F.col("n"), F.col("t")).alias("p")).collect()]
    assert got == [33.3, 6.3, 28.8, 0.0]


def test_previous_day():
    assert previous_day("2024-03-01") == "2024-02-29"
    assert previous_day("2024-01-01") == "2023-12-31"
    try:
        previous_day("2024-02-30")
    except ValueError:
        pass
    else:
        raise AssertionError("an impossible date must be rejected")


def test_revenue_counts_copies_once_and_resends_again(spark):
    v = '{"Id":"9","CreateTime":"2024-03-05 10:00:00","TotalAmount":"10.00"}'
    msgs = messages(spark, [(1, "2024-03-05 02:00:00", v), (1, "2024-03-05 02:00:00", v), (2, "2024-03-05 03:00:00", v)])
    assert orders.order_amount_total(msgs, "2024-03-05").first().total_amount == 20.0
    assert orders.order_amount_total(msgs, "2024-03-06").first().total_amount == 0.0
    assert orders.order_amount_hourly(msgs, "2024-03-06").count() == 0
    dup = orders.order_duplicate_ids(msgs).first()
    assert (dup.id, dup.messages, dup.first_seq, dup.last_seq) == ("9", 2, 1, 2)
    flags = {r.msg_seq: r.is_first for r in orders.first_order_flag(
        messages(spark, [(1, "2024-03-05 02:00:00", v.replace('"Id"', '"UserId":"7","Id"')),
                         (2, "2024-03-05 03:00:00", v.replace('"Id"', '"UserId":"7","Id"'))])).collect()}
    assert flags == {1: True, 2: False}


def _order(i: str, status: str = "1001", amount: str = "5.00") -> list:
    return image(id=i, order_status=status, total_amount=amount, create_time="2024-03-05 10:00:00")


def test_capture_keeps_only_order_inserts(spark):
    log = changes(
        spark,
        [
            (1, "2024-03-05 10:00:00", entry("INSERT", [([], _order("a")), ([], _order("b"))], execute_time=1)),
            (2, "2024-03-05 10:00:00", entry("UPDATE", [(_order("a"), _order("a", "1002"))], execute_time=2)),
            (3, "2024-03-05 10:00:00", entry("DELETE", [(_order("b"), [])], execute_time=3)),
            (4, "2024-03-05 10:00:00", entry("INSERT", [([], _order("c"))], table="user_info", execute_time=4)),
            (5, "2024-03-05 10:00:00", entry("INSERT", [([], _order("d"))], database="shop_archive", execute_time=5)),
            (6, "2024-03-05 10:00:00", entry("", [], entry_type="TRANSACTIONEND")),
            (7, "2024-03-05 10:00:00", '{"entry_type":"ROWDATA","rows":[{"after":'),
        ],
    )
    captured = cdc.captured_orders(log).collect()
    assert sorted((r.entry_seq, r.row_no, r.id) for r in captured) == [(1, 0, "a"), (1, 1, "b")]
    published = cdc.order_messages_of(cdc.captured_orders(log)).orderBy("row_no").first().value
    assert published.startswith('{"OrderStatus":"1001"') and '"Id":"a"' in published and "null" not in published
    assert [r.entry_seq for r in cdc.undecodable_entries(log).collect()] == [7]
    stats = {
        (r.entry_type, r.database_name, r.table_name, r.event_type): (r.entries, r.changed_rows)
        for r in cdc.entry_stats(log).collect()
    }
    assert stats[("undecodable",) * 4] == (1, 0)
    assert stats[("ROWDATA", "shop", "order_info", "INSERT")] == (1, 2)
    assert stats[("ROWDATA", "shop", "user_info", "INSERT")] == (1, 1)
    assert stats[("TRANSACTIONEND", "shop", "order_info", "")] == (1, 0)


def test_state_merge_applies_in_order_and_replay_changes_nothing(spark):
    log = changes(
        spark,
        [
            (1, "2024-03-05 10:00:00", entry("INSERT", [([], _order("a")), ([], _order("b"))], execute_time=1)),
            (2, "2024-03-05 10:00:00", entry("UPDATE", [(_order("a"), _order("a", "1002", "7.00"))], execute_time=2)),
            (3, "2024-03-05 10:00:00", entry("DELETE", [(_order("b"), [])], execute_time=3)),
            (4, "2024-03-05 10:00:00", entry("DELETE", [(_order("zzz"), [])], execute_time=4)),
            (5, "2024-03-05 10:00:00", entry("UPDATE", [(_order("q"), _order("q", "1004"))], execute_time=5)),
        ],
    )
    state = cdc.merge_order_state(cdc.order_change_events(log))
    live = {r.id: (r.order_status, r.last_entry_seq) for r in cdc.live_orders(state).collect()}
    assert live == {"a": ("1002", 2), "q": ("1004", 5)}
    replayed = cdc.merge_order_state(cdc.order_change_events(log), state)
    assert sorted(cdc.live_orders(replayed).collect()) == sorted(cdc.live_orders(state).collect())
    # A stale insert of a deleted order replayed later does not bring it back.
    stale = changes(spark, [(1, "2024-03-05 10:00:00", entry("INSERT", [([], _order("b"))], execute_time=1))])
    again = cdc.merge_order_state(cdc.order_change_events(stale), state)
    assert "b" not in {r.id for r in cdc.live_orders(again).collect()}
    breakdown = {r.order_status: (r.orders, r.total_amount) for r in cdc.order_status_breakdown(cdc.live_orders(state)).collect()}
    assert breakdown == {"1002": (1, 7.0), "1004": (1, 5.0)}


def test_day_over_day_needs_a_real_date(spark):
    msgs = messages(spark, [(1, "2024-03-05 02:00:00", '{"Id":"1","CreateTime":"2024-03-05 10:00:00","TotalAmount":"1"}')])
    try:
        orders.order_amount_day_over_day(msgs, "2024-02-30")
    except ValueError:
        return
    raise AssertionError("an invalid day must raise")


def test_status_changes_list_only_real_transitions(spark):
    log = changes(
        spark,
        [
            (1, "2024-03-05 10:00:00", entry("INSERT", [([], _order("a"))], execute_time=1_000)),
            (2, "2024-03-05 10:00:00", entry("UPDATE", [(_order("a"), _order("a", "1002"))], execute_time=2_000)),
            (3, "2024-03-05 10:00:00", entry("UPDATE", [(_order("a", "1002"), _order("a", "1002", "6.00"))], execute_time=3_000)),
            (4, "2024-03-05 10:00:00", entry("UPDATE", [(_order("b"), _order("b", "1004"))], table="order_detail")),
        ],
    )
    got = [(r.id, r.entry_seq, r.from_status, r.to_status) for r in cdc.order_status_changes(log).collect()]
    assert got == [("a", 2, "1001", "1002")]
