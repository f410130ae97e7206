"""App activity: decoding collector bodies into launches and in-app events.

A body is the client's JSON object. It is decoded once with a fixed struct schema, so
unknown keys (such as a large ``ext`` blob) are skipped by the parser instead of being
copied. A body that is not a JSON object lands in the corrupt-record column.

Event time is the client ``ts`` (epoch ms, JSON number or digit string) and otherwise
the collector's receipt time. Date parts are UTC, computed arithmetically.

Rows that repeat a ``log_seq`` are whole copies. Rather than shuffling every raw row to
drop copies, the aggregations below are written to be insensitive to copies (distinct
counts, minimums), so copies are absorbed by map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplytics.functions.json import STRICT, is_int_text, parse_once, whole_object
from shoplytics.functions.time import local_micros, micros_to_date, micros_to_hour, micros_to_hour_minute

BODY_FIELDS = (
    "type", "mid", "uid", "os", "appid", "area", "ch", "vs", "evid", "pgid", "npgid", "itemid", "ts",
)
NUMBER_FIELDS = ("pgid", "npgid", "itemid")
_CORRUPT = "_corrupt_record"
# Numbers are read as variants, which tell a JSON number from a quoted one.
BODY_SCHEMA = ", ".join(f"`{f}` {'variant' if f in NUMBER_FIELDS else 'string'}" for f in BODY_FIELDS) + f", `{_CORRUPT}` string"

# Columns of the DAU table, in order.
DAU_COLUMNS = (
    "log_date", "mid", "uid", "os", "appid", "area", "ch", "vs",
    "event_time", "log_hour", "log_hour_minute", "log_seq",
)


def decode_body(body: Column) -> Column:
    """Struct of the body's known keys; null or with the raw text when it is not JSON."""
    return whole_object(body, F.from_json(body, BODY_SCHEMA, {"columnNameOfCorruptRecord": _CORRUPT, **STRICT}))


def _int_field(value: Column) -> Column:
    """A JSON number without a fraction; null for anything else and for text that looks like one."""
    return F.when(F.schema_of_variant(value) == "BIGINT", F.try_variant_get(value, "$", "int"))


def decode_logs(raw: DataFrame, zone: str = "UTC") -> DataFrame:
    """Decode every raw row of the collector table.

    Output columns: ``log_seq, received_at, is_object, log_type, mid, uid, os, appid,
    area, ch, vs, evid, pgid, npgid, itemid, has_ts, event_us, event_time, log_date,
    log_hour, log_hour_minute``. ``is_object`` is false for bodies that are not a JSON
    object; their fields are null. Date parts are wall-clock values in ``zone``.
    """
    b = F.col("_b")
    ts = b["ts"]
    ts_ms = F.when(is_int_text(ts), ts.try_cast("bigint"))
    received_us = F.unix_micros(F.col("received_at"))
    event_us = F.coalesce(F.try_multiply(ts_ms, F.lit(1000)), received_us)
    decoded = parse_once(raw, decode_body(F.col("body")), "_b", ["log_seq", "received_at"])
    return decoded.select(
        "log_seq",
        "received_at",
        (b.isNotNull() & b[_CORRUPT].isNull()).alias("is_object"),
        b["type"].alias("log_type"),
        b["mid"].alias("mid"),
        b["uid"].alias("uid"),
        b["os"].alias("os"),
        b["appid"].alias("appid"),
        b["area"].alias("area"),
        b["ch"].alias("ch"),
        b["vs"].alias("vs"),
        b["evid"].alias("evid"),
        _int_field(b["pgid"]).alias("pgid"),
        _int_field(b["npgid"]).alias("npgid"),
        _int_field(b["itemid"]).alias("itemid"),
        ts_ms.isNotNull().alias("has_ts"),
        ts_ms.alias("ts_ms"),
        event_us.alias("event_us"),
    ).select("*", local_micros(F.col("event_us"), zone).alias("_local_us")).select(
        *[c for c in _DECODED_COLUMNS],
        F.timestamp_micros(F.col("event_us")).alias("event_time"),
        micros_to_date(F.col("_local_us")).alias("log_date"),
        micros_to_hour(F.col("_local_us")).alias("log_hour"),
        micros_to_hour_minute(F.col("_local_us")).alias("log_hour_minute"),
    )


_DECODED_COLUMNS = (
    "log_seq", "received_at", "is_object", "log_type", "mid", "uid", "os", "appid", "area", "ch", "vs",
    "evid", "pgid", "npgid", "itemid", "has_ts", "ts_ms", "event_us",
)


def _has_device() -> Column:
    return F.col("mid").isNotNull() & (F.col("mid") != F.lit(""))


def may_hold(body: Column, word: str) -> Column:
    """Cheap test that a body can contain the JSON string ``word``.

    A JSON string equal to ``word`` (letters only) appears in the text either literally or
    spelled with ``\\u`` escapes, so bodies with neither cannot match and skip parsing.
    """
    return F.contains(body, F.lit(word)) | F.contains(body, F.lit("\\u"))


def launches(raw: DataFrame, zone: str = "UTC") -> DataFrame:
    """App launches: JSON objects whose type is exactly ``startup`` with a non-empty mid.

    Case and spaces count, so ``Startup`` and `` startup`` are not launches. Bodies that
    cannot contain the word are dropped before the JSON parser runs. Dates are in ``zone``.
    """
    logs = decode_logs(raw.where(may_hold(F.col("body"), "startup")), zone)
    return logs.where(F.col("is_object") & (F.col("log_type") == F.lit("startup")) & _has_device())


def events(raw: DataFrame, zone: str = "UTC") -> DataFrame:
    """In-app events: JSON objects whose type is exactly ``event`` with a non-empty mid."""
    logs = decode_logs(raw.where(may_hold(F.col("body"), "event")), zone)
    return logs.where(F.col("is_object") & (F.col("log_type") == F.lit("event")) & _has_device())


def earliest_per_key(rows: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """One row per key: the row with the smallest ``(event_time, log_seq)``.

    Written as ``min(struct(...))`` so the aggregation runs partially on the map side:
    a hot key (a test device sending a large share of rows) reaches the reducer as at
    most one row per input partition instead of all of its rows. Only ``event_time`` and
    ``log_seq`` are needed, so the rows may come from decoded logs or from the DAU table.
    """
    carried = [c for c in columns if c not in keys and c not in ("event_time", "log_seq")]
    first = F.min(F.struct("event_time", "log_seq", *carried)).alias("_first")
    return rows.groupBy(*keys).agg(first).select(
        *keys,
        *[F.col("_first")[c].alias(c) for c in ("event_time", "log_seq", *carried)],
    )


def first_launch_per_day(launch_rows: DataFrame) -> DataFrame:
    """The DAU table: one row per device-day, taken from the day's earliest launch.

    Ties on time go to the smallest ``log_seq``. Columns are ``DAU_COLUMNS``.
    """
    cols = ["uid", "os", "appid", "area", "ch", "vs", "event_time", "log_hour", "log_hour_minute"]
    first = earliest_per_key(launch_rows, ["log_date", "mid"], cols)
    return first.select(*DAU_COLUMNS)


def device_days(launch_rows: DataFrame) -> DataFrame:
    """Distinct ``(log_date, mid)`` pairs with a launch."""
    return launch_rows.select("log_date", "mid").distinct()


def first_dates(launch_rows: DataFrame) -> DataFrame:
    """Each device's earliest ``log_date`` over all history: ``(mid, first_date)``.

    Taken over the whole history and only then filtered by callers, so history before
    a reporting day counts.
    """
    return launch_rows.groupBy("mid").agg(F.min("log_date").alias("first_date"))


def unseen_device_days(new_launches: DataFrame, earlier_launches: DataFrame) -> DataFrame:
    """Launches of a new load whose device-day has no launch in earlier loads.

    A left anti join on ``(log_date, mid)``. No broadcast hint: the seen set grows with
    the number of daily devices, so the size-based planner (and AQE) chooses.
    """
    seen = device_days(earlier_launches)
    return new_launches.join(seen, ["log_date", "mid"], "left_anti")
