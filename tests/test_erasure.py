"""Erasing users: only theirs goes, the rest stays to the character; all rows here are made up."""

from __future__ import annotations

import json

from shoplytics.operators import activity
from shoplytics.plans import loads
from tests.builders import body, changes, entry, image, logs, messages, sales
from tests.conftest import data_dir

AT = "2024-03-05 10:00:00"


def _folder(spark, root: str) -> str:
    mine, other = image(user_id="7", id="1"), image(user_id="77", id="7")
    tables = {
        "app_log_raw": logs(spark, [(1, AT, '{"uid": 7}'), (2, AT, body(uid="7")), (3, AT, body(uid="77", mid="7")), (4, AT, '{"uid":"7"'), (5, AT, "[7]")]),
        "order_messages": messages(spark, [(1, AT, '{"UserId":"7"}'), (2, AT, '{"user_id":7}'), (3, AT, '{"userId":"8", "Id":"7"}'), (4, AT, "7")]),
        "order_change_log": changes(
            spark,
            [
                (1, AT, entry("INSERT", [([], mine), ([], other)])),
                (2, AT, entry("UPDATE", [(mine, other)])),
                (3, AT, entry("DELETE", [(other, [])], table="user_info")),
                (4, AT, " " + entry("INSERT", [([], other)])),
                (5, AT, '{"rows": null}'),
                (6, AT, "{"),
            ],
        ),
        "sale_daycount": sales(spark, [{"user_id": "7"}, {"user_id": "7 "}, {"user_id": "7"}]),
    }
    for name, table in tables.items():
        table.coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return root


def test_only_the_users_rows_go(spark, scratch):
    folder, clean = _folder(spark, f"{scratch}/raw"), f"{scratch}/clean"
    report = {r.table_name: tuple(r)[1:] for r in loads.user_erasure(spark, folder, ("7",), clean).collect()}
    assert report == {
        "app_log_raw": (5, 2, 0, 2, 3),
        "order_messages": (4, 2, 0, 1, 2),
        "order_change_log": (6, 2, 1, 1, 4),
        "sale_daycount": (3, 2, 0, 0, 1),
    }
    before = {r.entry_seq: r.entry for r in spark.read.parquet(f"{folder}/order_change_log.parquet").collect()}
    after = {r.entry_seq: r.entry for r in spark.read.parquet(f"{clean}/order_change_log.parquet").collect()}
    want = json.loads(before[1])
    want["rows"] = want["rows"][1:]
    assert json.loads(after.pop(1)) == want and after == {k: before[k] for k in (4, 5, 6)}
    assert [r.body for r in spark.read.parquet(f"{clean}/app_log_raw.parquet.unreadable").orderBy("log_seq").collect()] == ['{"uid":"7"', "[7]"]
    again = loads.user_erasure(spark, clean, ("7",), f"{scratch}/again").collect()
    assert all(r.rows_erased == r.rows_cut == 0 for r in again)


def test_no_row_of_the_user_is_left_in_real_tables(spark, scratch):
    folder = data_dir("odd")
    report = {r.table_name: r for r in loads.user_erasure(spark, folder, out_dir=scratch).collect()}
    assert all(r.rows_before == spark.read.parquet(f"{folder}/{name}.parquet").count() for name, r in report.items())
    assert all(r.rows_after == spark.read.parquet(f"{scratch}/{name}.parquet").count() for name, r in report.items())
    assert report["sale_daycount"].rows_erased > 0 and report["app_log_raw"].rows_unreadable > 0
    assert activity.decode_logs(spark.read.parquet(f"{scratch}/app_log_raw.parquet")).where("uid = '7'").count() == 0
