"""Decoding and device-activity rules on small tables built by the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from shoplytics.operators import activity, devices, journeys
from shoplytics.operators.dashboard import event_funnel_daily, hour_maps
from shoplytics.operators.orders import SHOP_ZONE
from tests.builders import body, launch, logs, messages, ms


def test_missing_or_quoted_ts_and_utc_parts(spark):
    raw = logs(
        spark,
        [
            (1, "2024-03-05 07:30:00", body(type="startup", mid="a")),
            (2, "2024-03-09 00:00:00", body(type="startup", mid="b", ts=str(1704124800000))),
            (3, "2024-03-09 00:00:00", body(type="startup", mid="c", ts=1704124800000)),
        ],
    )
    got = {r.mid: (r.log_date, r.log_hour, r.log_hour_minute) for r in activity.launches(raw).collect()}
    assert got == {"a": ("2024-03-05", "07", "07:30"), "b": ("2024-01-01", "16", "16:00"), "c": ("2024-01-01", "16", "16:00")}


def test_dates_in_a_chosen_zone(spark):
    raw = logs(spark, [(1, "2024-01-01 16:00:00", body(type="startup", mid="a", ts=1704124800000))])
    utc = activity.launches(raw).first()
    shanghai = activity.launches(raw, zone="Asia/Shanghai").first()
    assert (utc.log_date, utc.log_hour) == ("2024-01-01", "16")
    assert (shanghai.log_date, shanghai.log_hour, shanghai.log_hour_minute) == ("2024-01-02", "00", "00:00")
    assert shanghai.event_time == utc.event_time


def test_session_time_zone_does_not_move_dates(spark):
    raw = logs(spark, [(1, "2024-03-05 23:30:00", launch("a", "2024-03-05 23:30:00"))])
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
    try:
        row = activity.launches(raw).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert (row.log_date, row.log_hour) == ("2024-03-05", "23")


def test_first_launch_wins_and_days_split_at_midnight(spark):
    raw = logs(
        spark,
        [
            (1, "2024-03-05 09:10:00", launch("a", "2024-03-05 09:10:00")),
            (2, "2024-03-05 09:10:00", launch("a", "2024-03-05 08:50:00")),
            (3, "2024-03-05 23:59:59", launch("b", "2024-03-05 23:59:59")),
            (4, "2024-03-06 00:00:00", launch("b", "2024-03-06 00:00:00")),
            (4, "2024-03-06 00:00:00", launch("b", "2024-03-06 00:00:00")),
        ],
    )
    dau = {(r.log_date, r.mid): (r.log_hour, r.log_seq) for r in activity.first_launch_per_day(activity.launches(raw)).collect()}
    assert dau == {
        ("2024-03-05", "a"): ("08", 2),
        ("2024-03-05", "b"): ("23", 3),
        ("2024-03-06", "b"): ("00", 4),
    }


def test_dau_counts_devices_not_users(spark):
    raw = logs(
        spark,
        [
            (1, "2024-03-05 10:00:00", launch("d1", "2024-03-05 10:00:00", uid="u1")),
            (2, "2024-03-05 10:00:00", launch("d2", "2024-03-05 10:00:00", uid="u1")),
            (3, "2024-03-05 10:00:00", launch("d3", "2024-03-05 10:00:00", uid="u2")),
            (4, "2024-03-05 10:00:00", launch("d3", "2024-03-05 11:00:00", uid="u3")),
        ],
    )
    launches = activity.launches(raw)
    assert devices.dau_total(launches, "2024-03-05").first().dau == 3
    assert devices.dau_total(launches, "2024-03-07").first().dau == 0
    assert devices.dau_total_excluding(launches, "2024-03-05", "d3").first().dau == 2
    hours = {r.log_hour: r.devices for r in devices.dau_hourly(launches, "2024-03-05").collect()}
    assert hours == {"10": 3}
    every_hour = {(r.log_hour, r.devices) for r in devices.hourly_active_devices(launches).collect()}
    assert every_hour == {("10", 3), ("11", 1)}


def test_day_over_day_hours_and_nulls(spark):
    raw = logs(
        spark,
        [
            (1, "2024-03-05 10:00:00", launch("a", "2024-03-05 10:00:00")),
            (2, "2024-03-04 10:00:00", launch("a", "2024-03-04 10:00:00")),
            (3, "2024-03-04 12:00:00", launch("b", "2024-03-04 12:00:00")),
        ],
    )
    rows = {r.hour: (r.today, r.yesterday) for r in devices.dau_day_over_day(activity.launches(raw), "2024-03-05").collect()}
    assert rows == {"10": (1, 1), "12": (None, 1)}


def test_day_over_day_as_hour_maps(spark):
    raw = logs(
        spark,
        [
            (1, "2024-03-05 10:00:00", launch("a", "2024-03-05 10:00:00")),
            (2, "2024-03-04 10:00:00", launch("a", "2024-03-04 10:00:00")),
            (3, "2024-03-04 12:00:00", launch("b", "2024-03-04 12:00:00")),
        ],
    )
    row = hour_maps(devices.dau_day_over_day(activity.launches(raw), "2024-03-05")).first()
    assert row.json == '{"today":{"10":1},"yesterday":{"10":1,"12":1}}'


def test_new_devices_use_all_history_and_unseen_keeps_yesterdays_device(spark):
    raw = logs(
        spark,
        [
            (1, "2024-03-04 10:00:00", launch("old", "2024-03-04 10:00:00")),
            (2, "2024-03-05 10:00:00", launch("old", "2024-03-05 10:00:00")),
            (3, "2024-03-05 11:00:00", launch("new", "2024-03-05 11:00:00")),
        ],
    )
    launches = activity.launches(raw)
    assert devices.new_devices(launches, "2024-03-05").first().new_devices == 1
    earlier = launches.where(F.col("log_seq") == 1)
    later = launches.where(F.col("log_seq") > 1)
    kept = {r.mid for r in activity.unseen_device_days(later, earlier).collect()}
    assert kept == {"old", "new"}


def test_rejects_by_reason(spark):
    raw = logs(
        spark,
        [
            (1, "2024-03-05 10:00:00", "{bad"),
            (2, "2024-03-05 10:00:00", body(type="startup", mid="")),
            (3, "2024-03-05 10:00:00", body(type="startup")),
            (4, "2024-03-05 10:00:00", body(mid="m")),
            (5, "2024-03-05 10:00:00", body(type="event", mid="m")),
            (5, "2024-03-05 10:00:00", body(type="event", mid="m")),
        ],
    )
    got = {(r.reason, r.rejects) for r in devices.log_rejects(activity.decode_logs(raw)).collect()}
    assert got == {("bad_json", 1), ("no_device", 2), ("no_type", 1)}


def test_rolling_and_retention(spark):
    days = ["2024-03-01", "2024-03-02", "2024-03-08", "2024-03-09"]
    raw = logs(
        spark,
        [(i, f"{d} 10:00:00", launch(m, f"{d} 10:00:00")) for i, (d, m) in enumerate(
            [(days[0], "a"), (days[1], "a"), (days[2], "a"), (days[1], "b"), (days[3], "c")]
        )],
    )
    launches = activity.launches(raw)
    rolling = {r.log_date: (r.dau, r.devices_7d) for r in devices.rolling_active_devices(launches).collect()}
    assert rolling == {"2024-03-01": (1, 1), "2024-03-02": (2, 2), "2024-03-08": (1, 2), "2024-03-09": (1, 2)}
    retention = {(r.cohort_date, r.day_offset): (r.cohort_size, r.retained) for r in devices.device_retention(launches).collect()}
    assert retention[("2024-03-01", 1)] == (1, 1)
    assert retention[("2024-03-01", 7)] == (1, 1)
    assert retention[("2024-03-02", 1)] == (1, 0)
    assert retention[("2024-03-09", 7)] == (1, 0)


def test_dau_by_time_positions_cover_all_rows_across_partitions(spark):
    rows = [(i, "2024-03-05 10:00:00", launch(f"m{i:03d}", f"2024-03-05 {10 + i % 12:02d}:{i % 60:02d}:00")) for i in range(200)]
    launches = activity.launches(logs(spark, rows).repartition(7))
    got = devices.dau_by_time(launches, "2024-03-05").collect()
    assert sorted(r.pos for r in got) == list(range(1, 201))
    ordered = sorted(got, key=lambda r: r.pos)
    keys = [(r.event_time, r.mid) for r in ordered]
    assert keys == sorted(keys)


def test_funnel_steps_count_in_time_order_on_the_shops_clock(spark):
    def act(seq, uid, evid, at):
        return seq, at, body(type="event", mid=f"d-{uid}", uid=uid, evid=evid, ts=ms(at))

    raw = logs(
        spark,
        [
            (1, "2024-03-05 10:00:00", launch("d1", "2024-03-05 10:00:00", uid="in order")),
            (2, "2024-03-05 10:00:00", launch("d2", "2024-03-05 10:00:00", uid="cart first")),
            (3, "2024-03-05 17:00:00", launch("d3", "2024-03-05 17:00:00", uid="next day at the shop")),
            act(4, "in order", "clickItem", "2024-03-05 10:01:00"),
            act(5, "in order", "addCart", "2024-03-05 10:02:00"),
            act(6, "cart first", "addCart", "2024-03-05 10:01:00"),
            act(7, "cart first", "clickItem", "2024-03-05 10:02:00"),
            act(8, "never launched", "clickItem", "2024-03-05 10:02:00"),
        ],
    )
    order = '{"Id":"%d","UserId":"%s","CreateTime":"2024-03-05 %s","TotalAmount":"1"}'
    orders = messages(
        spark,
        [
            (1, "2024-03-05 11:00:00", order % (1, "in order", "18:30:00")),
            (2, "2024-03-05 11:00:00", order % (2, "cart first", "18:30:00")),
        ],
    )
    rows = event_funnel_daily(activity.decode_logs(raw, SHOP_ZONE), orders).orderBy("day").collect()
    assert [tuple(r) for r in rows] == [("2024-03-05", 2, 2, 1, 1), ("2024-03-06", 1, 0, 0, 0)]


def test_text_after_an_object_is_not_json(spark):
    good = launch("d1", "2024-03-05 10:00:00")
    raw = logs(spark, [(1, "2024-03-05 10:00:00", good + " \n"), (2, "2024-03-05 10:00:00", good + " xyz")])
    assert [r.is_object for r in activity.decode_logs(raw).orderBy("log_seq").collect()] == [True, False]


def test_sessions_split_only_after_more_than_the_idle_time(spark):
    raw = logs(
        spark,
        [
            (1, "2024-03-05 23:50:00", launch("d", "2024-03-05 23:50:00")),
            (1, "2024-03-05 23:50:00", launch("d", "2024-03-05 23:50:00")),  # a copy
            (2, "2024-03-06 00:20:00", body(type="event", mid="d", pgid=7, ts=ms("2024-03-06 00:20:00"))),
            (3, "2024-03-06 00:21:00", body(type="event", mid="d", pgid=7, ts=ms("2024-03-06 00:21:00"))),
            (4, "2024-03-06 00:51:01", launch("d", "2024-03-06 00:51:01", pgid=9)),
            (5, "2024-03-06 00:51:01", body(type="other", mid="d", ts=ms("2024-03-06 00:51:01"))),
        ],
    )
    rows = journeys.activity_sessions(activity.decode_logs(raw)).orderBy("session_start").collect()
    assert [(r.launches, r.events, r.pages) for r in rows] == [(1, 2, 1), (1, 0, 0)]
    assert (rows[0].session_end - rows[0].session_start).total_seconds() == 31 * 60
    assert rows[1].session_start == rows[1].session_end


def test_an_order_goes_to_the_last_launch_before_it(spark):
    raw = logs(
        spark,
        [
            (1, "2024-03-01 00:00:00", launch("old", "2024-03-01 00:00:00", uid="u", ch="web")),
            (2, "2024-03-05 02:00:00", launch("a", "2024-03-05 02:00:00", uid="u", ch="store")),
            (3, "2024-03-05 02:00:00", launch("b", "2024-03-05 02:00:00", uid="u", ch="ad")),
            (4, "2024-03-05 02:00:01", launch("c", "2024-03-05 02:00:01", uid="u", ch="late")),
        ],
    )
    order = '{"id":"%d","user_id":%s,"create_time":"%s","total_amount":"2.50"}'
    bought = messages(
        spark,
        [
            (1, "2024-03-05 02:00:00", order % (1, '"u"', "2024-03-05 10:00:00")),
            (2, "2024-03-05 02:00:00", order % (2, '"u"', "2024-03-05 09:59:59")),
            (3, "2024-03-05 02:00:00", order % (3, '"u"', "2024-03-01 07:59:59")),
            (4, "2024-03-05 02:00:00", order % (4, "null", "2024-03-05 10:00:00")),
        ],
    )
    found = journeys.order_channels(activity.launches(raw), bought)
    assert [(r.msg_seq, r.ch) for r in found.orderBy("msg_seq").collect()] == [(1, "ad"), (2, "web"), (3, None), (4, None)]
    revenue = journeys.channel_revenue(found).where("ch is null").orderBy("create_date").collect()
    assert [(r.create_date, r.orders) for r in revenue] == [("2024-03-01", 1), ("2024-03-05", 1)]


def test_hourly_devices_are_combined_without_sorting(spark, capsys):
    raw = logs(spark, [(1, "2024-03-05 10:00:00", launch("d", "2024-03-05 10:00:00"))])
    devices.dau_hourly(activity.launches(raw), "2024-03-05").explain()
    plan = capsys.readouterr().out
    assert "HashAggregate" in plan and "SortAggregate" not in plan
