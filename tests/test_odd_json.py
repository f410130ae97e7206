"""Valid JSON in unusual dress, made up for the tests, is decoded and never stops a job."""

from __future__ import annotations

import json

import pytest

from tests.builders import body, changes, entry, image, launch, logs, ms
from shoplytics.functions.time import validate_day
from shoplytics.operators import activity, cdc, devices
from shoplytics.sources import topics

AT = "2024-03-05 01:00:00"


def test_quoted_execution_time_is_read(spark):
    text = json.loads(entry("INSERT", [([], image(id="5", order_status="1"))]))
    rows = [
        (1, AT, json.dumps(text | {"execute_time": "1709600000000"})),
        (2, AT, json.dumps(text | {"rows": "none"})),
        (3, AT, "[1]"),
        (4, AT, '{"entry_type": "ROWDATA"'),
        (5, AT, '{"entry_type": 5} more'),
    ]
    log = changes(spark, rows)
    assert {r.entry_seq: r.decodable for r in cdc.decode_entries(log).collect()} == {1: True, 2: True, 3: True, 4: False, 5: False}
    (event,) = cdc.order_change_events(log).collect()
    assert (event.id, event.execute_time) == ("5", 1709600000000)
    assert {r.entry_seq for r in cdc.undecodable_entries(log).collect()} == {4, 5}


def test_of_a_repeated_member_the_last_is_published(spark):
    raw = logs(spark, [(1, AT, '{"x":1,"createTime":7,"x":{"y":2}}'), (2, AT, body(type="startup", n=1.5))])
    got = {r.source_seq: json.loads(r.value) for r in topics.log_records(raw).collect()}
    assert got == {1: {"x": {"y": 2}, "createTime": ms(AT)}, 2: {"type": "startup", "n": 1.5, "createTime": ms(AT)}}


def test_a_client_time_beyond_all_calendars_counts_as_early(spark):
    raw = logs(spark, [(1, AT, body(type="event", ts=9_999_999_999_999_999)), (2, AT, launch("m", AT))])
    delays = devices.log_arrival_delay(activity.decode_logs(raw)).collect()
    assert {(r.bucket, r.logs) for r in delays} == {("early", 1), ("under_1m", 1)}


def test_only_json_numbers_are_page_numbers(spark):
    pages = ["12", 13, 13.5, None, {"a": 1}]
    raw = logs(spark, [(i, AT, body(type="event", mid="m", pgid=p, npgid=1)) for i, p in enumerate(pages)])
    assert {r.log_seq: r.pgid for r in activity.events(raw).collect()} == {0: None, 1: 13, 2: None, 3: None, 4: None}


@pytest.mark.parametrize("day", ["2024-W10-2", "2024-3-05", "20240305", "2024-02-30", "２０２４-03-05", None])
def test_days_must_be_real_dates_in_digits(day):
    with pytest.raises(ValueError):
        validate_day(day)
