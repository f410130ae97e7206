"""Alerts that late rows raise and withdraw; all launches are made up."""

from __future__ import annotations

from shoplytics.streaming import alerts
from tests.builders import body, launch, logs, ms


def test_late_rows_raise_and_withdraw_alerts_across_restarts(spark, scratch):
    def run(*rows: tuple[int, str]) -> list[str]:
        table = logs(spark, [(seq, "2024-03-06 10:00:00", text) for seq, text in rows])
        table.coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
        source = spark.readStream.schema(table.schema).parquet(f"{scratch}/landing")
        alerts.start_shared_device_alerts(source, f"{scratch}/alerts", f"{scratch}/cp", {"availableNow": True}).awaitTermination()
        standing = alerts.read_alerts(spark, f"{scratch}/alerts").selectExpr("date_format(window_end, 'HH:mm') at", "users", "launches")
        return sorted(f"{r.at} {r.users} {r.launches}" for r in standing.collect())

    first = (1, launch("d", "2024-03-05 10:58:10", uid="a"))
    assert run(first, (2, launch("d", "2024-03-05 11:00:59", uid="b")), (3, launch("e", "2024-03-05 11:00:00", uid="c"))) == []
    assert run((4, launch("d", "2024-03-05 11:02:00", uid="c")), first) == ["11:03 3 3"]
    # The same user again, then one who launches within more of the windows.
    assert run((5, launch("d", "2024-03-05 11:01:00", uid="c"))) == ["11:02 3 3", "11:03 3 4"]
    click = body(type="event", mid="d", evid="clickItem", ts=ms("2024-03-05 10:57:30"))
    assert run((6, click)) == ["11:03 3 4"]


def test_only_windows_with_a_new_row_are_judged_by_all_their_rows(spark):
    rows = [  # device, user, minute, launch, click, new
        ("d", "a", 0, True, False, False),
        ("d", None, 1, True, False, True),
        ("d", "a", 1, False, True, False),
        ("e", "a", 0, True, False, False),
        ("f", None, None, True, False, True),
    ]
    table = spark.createDataFrame(rows, "mid string, uid string, minute bigint, is_launch boolean, is_click boolean, is_new boolean")
    judged = alerts.judge_windows(table, 2).select("mid", "end", "users", "launches", "clicks")
    assert sorted(tuple(r) for r in judged.collect()) == [("d", 2, 1, 2, 1), ("d", 3, 0, 1, 1)]
