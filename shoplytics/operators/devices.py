"""Device-activity reports over decoded launches and events.

Inputs are the outputs of ``activity.launches`` / ``activity.events`` (or any DataFrame
with the same columns, such as a serving table). Counts use ``count_distinct`` on
``log_seq`` or ``mid``, so whole-row copies in the landing table never count twice and
no separate de-duplication shuffle is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.functions.time import micros_to_date, previous_day, validate_day
from shoplytics.operators.activity import device_days, earliest_per_key, first_dates, first_launch_per_day
from shoplytics.operators.ranking import top_k_per_group, with_global_position
from shoplytics.session import materialize


def _on_day(rows: DataFrame, day: str) -> DataFrame:
    return rows.where(F.col("log_date") == F.lit(validate_day(day)))


def dau_total(launches: DataFrame, day: str) -> DataFrame:
    """``(log_date, dau)``: distinct devices with a launch on ``day``; one row, 0 if none."""
    return _on_day(launches, day).agg(F.count_distinct("mid").alias("dau")).select(
        F.lit(day).alias("log_date"), F.col("dau").cast("bigint")
    )


def dau_total_excluding(launches: DataFrame, day: str, device: str) -> DataFrame:
    """Daily active devices of ``day`` leaving out ``device`` (exact match)."""
    kept = launches.where(~F.col("mid").eqNullSafe(F.lit(device)))
    return dau_total(kept, day)


def _first_minutes(launches: DataFrame) -> DataFrame:
    """``(log_date, mid, log_hour, log_hour_minute)`` of each device-day's first launch.

    The earliest launch of a day has its smallest minute. Kept as a number, that minimum is
    combined by hash, where rows carrying text would have to be sorted.
    """
    minute = F.substring("log_hour_minute", 1, 2).cast("int") * 60 + F.substring("log_hour_minute", 4, 2).cast("int")
    first = launches.groupBy("log_date", "mid").agg(F.min(minute).alias("_m"))
    hour = F.lpad(F.floor(F.col("_m") / 60).cast("string"), 2, "0")
    hour_minute = F.concat(hour, F.lit(":"), F.lpad((F.col("_m") % 60).cast("string"), 2, "0"))
    return first.select("log_date", "mid", hour.alias("log_hour"), hour_minute.alias("log_hour_minute"))


def dau_hourly(launches: DataFrame, day: str) -> DataFrame:
    """``(log_hour, devices)``: device-days of ``day`` by the hour of their first launch."""
    first = _first_minutes(_on_day(launches, day))
    return first.groupBy("log_hour").agg(F.count(F.lit(1)).alias("devices"))


def dau_by_minute(launches: DataFrame, day: str) -> DataFrame:
    """``(log_hour_minute, devices)``: device-days of ``day`` by minute of first launch."""
    first = _first_minutes(_on_day(launches, day))
    return first.groupBy("log_hour_minute").agg(F.count(F.lit(1)).alias("devices"))


def dau_day_over_day(launches: DataFrame, day: str) -> DataFrame:
    """``(hour, today, yesterday)`` first-launch hour counts for ``day`` and the day before.

    One scan covers both days; a conditional sum is null where a day lacks the hour.
    """
    yesterday = previous_day(day)
    both = launches.where(F.col("log_date").isin(day, yesterday))
    first = _first_minutes(both)
    is_today = F.col("log_date") == F.lit(day)
    return first.groupBy(F.col("log_hour").alias("hour")).agg(
        F.sum(F.when(is_today, F.lit(1))).cast("bigint").alias("today"),
        F.sum(F.when(~is_today, F.lit(1))).cast("bigint").alias("yesterday"),
    )


def dau_by_time(launches: DataFrame, day: str) -> DataFrame:
    """A day's DAU rows in order of first launch time, then mid, with a 1-based ``pos``."""
    first = first_launch_per_day(_on_day(launches, day)).select("mid", "uid", "event_time", "log_seq")
    ranked = with_global_position(first, [F.col("event_time"), F.col("mid")], "pos")
    return ranked.select("pos", "mid", "uid", "event_time", "log_seq")


def dau_by_area(launches: DataFrame) -> DataFrame:
    """``(log_date, area, devices)``; null area is its own group."""
    return launches.groupBy("log_date", "area").agg(F.count_distinct("mid").alias("devices"))


def version_adoption(launches: DataFrame) -> DataFrame:
    """``(log_date, vs, devices, share)``: devices per app version over the day's devices.

    One ``rollup(log_date, vs)`` computes both the per-version and the per-day distinct
    counts in a single pass; ``grouping_id`` separates the two levels.
    """
    counted = launches.rollup("log_date", "vs").agg(
        F.count_distinct("mid").alias("devices"), F.grouping_id().alias("_level")
    )
    # The window runs over aggregated rows (one per day and version), not over launches.
    day_devices = F.max(F.when(F.col("_level") == 1, F.col("devices"))).over(Window.partitionBy("log_date"))
    return (
        counted.where(F.col("_level") <= 1)
        .select("*", day_devices.alias("_day_devices"))
        .where(F.col("_level") == 0)
        .select("log_date", "vs", "devices", (F.col("devices") / F.col("_day_devices")).alias("share"))
    )


def channel_new_devices(launches: DataFrame) -> DataFrame:
    """``(first_date, ch, new_devices)``: devices by day and channel of their first launch."""
    first = earliest_per_key(launches, ["mid"], ["log_date", "ch"])
    return first.groupBy(F.col("log_date").alias("first_date"), "ch").agg(
        F.count(F.lit(1)).alias("new_devices")
    )


def device_tiles(launches: DataFrame, day: str) -> DataFrame:
    """One row ``(dau, new_devices)`` for ``day`` from a single aggregation per device."""
    day = validate_day(day)
    per_device = launches.groupBy("mid").agg(
        F.min("log_date").alias("_first"), F.max(F.col("log_date") == F.lit(day)).alias("_active")
    )
    return per_device.agg(
        F.count_if(F.col("_active")).alias("dau"), F.count_if(F.col("_first") == F.lit(day)).alias("new_devices")
    )


def new_devices(launches: DataFrame, day: str) -> DataFrame:
    """``(log_date, new_devices)``: devices whose earliest launch over all history is on ``day``."""
    firsts = first_dates(launches).where(F.col("first_date") == F.lit(validate_day(day)))
    return firsts.agg(F.count(F.lit(1)).alias("new_devices")).select(
        F.lit(day).alias("log_date"), F.col("new_devices").cast("bigint")
    )


def device_retention(launches: DataFrame, offsets: tuple[int, ...] = (1, 7)) -> DataFrame:
    """``(cohort_date, day_offset, cohort_size, retained)`` for each cohort of new devices.

    One scan: each distinct device-day learns its device's first day through a window
    partitioned by device (at most one row per calendar day per device), then one
    aggregation per cohort counts the cohort and the devices back ``k`` days later.
    """
    days = device_days(launches)
    cohort = F.min("log_date").over(Window.partitionBy("mid"))
    offset = F.date_diff(F.to_date("log_date"), F.to_date("cohort_date"))
    tagged = days.select("mid", "log_date", cohort.alias("cohort_date")).select("cohort_date", offset.alias("_k"))
    per_cohort = tagged.groupBy("cohort_date").agg(
        F.count_if(F.col("_k") == 0).alias("cohort_size"),
        F.array(*[F.struct(F.lit(k).alias("day_offset"), F.count_if(F.col("_k") == k).alias("retained")) for k in offsets]).alias("_r"),
    )
    return per_cohort.select("cohort_date", "cohort_size", F.inline("_r")).select(
        "cohort_date", F.col("day_offset").cast("int"), "cohort_size", F.col("retained").cast("bigint")
    )


def rolling_active_devices(launches: DataFrame, days: int = 7) -> DataFrame:
    """``(log_date, dau, devices_7d)``: devices active on the day or the six days before.

    Each device-day is spread to the ``days`` report days it counts for, then distinct
    devices are counted per report day; only days that have a launch are reported.
    """
    dd = device_days(launches)
    spread = dd.select(
        "mid",
        F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("_k"),
        F.to_date("log_date").alias("_d"),
    ).select("mid", "_k", F.date_add(F.col("_d"), F.col("_k")).cast("string").alias("log_date"))
    counts = spread.groupBy("log_date").agg(
        F.count_distinct(F.when(F.col("_k") == 0, F.col("mid"))).alias("dau"),
        F.count_distinct("mid").alias("devices_7d"),
    )
    return counts.where(F.col("dau") > 0).select("log_date", "dau", "devices_7d")


def hourly_active_devices(launches: DataFrame) -> DataFrame:
    """``(log_date, log_hour, devices)``: a device counts in every hour it launches."""
    return launches.groupBy("log_date", "log_hour").agg(F.count_distinct("mid").alias("devices"))


def launches_per_device(launches: DataFrame) -> DataFrame:
    """``(log_date, mid, launches, first_time, last_time)`` per device-day."""
    return launches.groupBy("log_date", "mid").agg(
        F.count_distinct("log_seq").alias("launches"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
    )


def user_device_counts(launches: DataFrame) -> DataFrame:
    """``(log_date, uid, devices, launches)`` for launches that carry a uid."""
    return (
        launches.where(F.col("uid").isNotNull())
        .groupBy("log_date", "uid")
        .agg(F.count_distinct("mid").alias("devices"), F.count_distinct("log_seq").alias("launches"))
    )


def dau_approx(launches: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """``(log_date, dau)`` from a HyperLogLog++ sketch per day (one pass, mergeable)."""
    return launches.groupBy("log_date").agg(
        F.approx_count_distinct("mid", relative_error).cast("bigint").alias("dau")
    )


def dedup_audit(launches: DataFrame, cut_us: int) -> DataFrame:
    """Audit of an incremental DAU load split at receipt time ``cut_us`` (epoch micros).

    ``launches_in`` counts the new load's launches per day, ``launches_unseen`` those whose
    device-day has no launch in the earlier load, ``rows_written`` their device-days.
    One pass: each device-day learns whether it had an earlier launch and how many new
    launches it has, then the day totals add those up; no self-join of the logs.
    """
    is_new = F.unix_micros(F.col("received_at")) >= F.lit(cut_us)
    per_device_day = launches.groupBy("log_date", "mid").agg(
        F.count_if(~is_new).alias("_old"),
        F.count_distinct(F.when(is_new, F.col("log_seq"))).alias("_new"),
    )
    unseen = F.col("_old") == 0
    return (
        per_device_day.where(F.col("_new") > 0)
        .groupBy("log_date")
        .agg(
            F.sum("_new").cast("bigint").alias("launches_in"),
            F.coalesce(F.sum(F.when(unseen, F.col("_new"))), F.lit(0)).cast("bigint").alias("launches_unseen"),
            F.count_if(unseen).alias("rows_written"),
        )
    )


def log_rejects(logs: DataFrame) -> DataFrame:
    """``(received_date, reason, rejects)`` over all decoded bodies (``activity.decode_logs``)."""
    reason = (
        F.when(~F.col("is_object"), F.lit("bad_json"))
        .when(F.col("mid").isNull() | (F.col("mid") == F.lit("")), F.lit("no_device"))
        .when(F.col("log_type").isNull(), F.lit("no_type"))
    )
    return (
        logs.select("log_seq", micros_to_date(F.unix_micros("received_at")).alias("received_date"), reason.alias("reason"))
        .where(F.col("reason").isNotNull())
        .groupBy("received_date", "reason")
        .agg(F.count_distinct("log_seq").alias("rejects"))
    )


def log_arrival_delay(logs: DataFrame) -> DataFrame:
    """``(received_date, bucket, logs)``: how late bodies with a client ``ts`` arrive."""
    # In milliseconds, as a client's time may be too large to be given in microseconds.
    delay_s = (F.unix_micros("received_at") / F.lit(1000.0) - F.col("ts_ms")) / F.lit(1000.0)
    bucket = (
        F.when(delay_s < 0, "early")
        .when(delay_s < 60, "under_1m")
        .when(delay_s < 3600, "1m_to_1h")
        .when(delay_s < 93600, "1h_to_26h")
        .otherwise("over_26h")
    )
    with_ts = logs.where(F.col("is_object") & F.col("has_ts"))
    return (
        with_ts.select("log_seq", micros_to_date(F.unix_micros("received_at")).alias("received_date"), bucket.alias("bucket"))
        .groupBy("received_date", "bucket")
        .agg(F.count_distinct("log_seq").alias("logs"))
    )


def event_counts_daily(event_rows: DataFrame) -> DataFrame:
    """``(log_date, evid, events, devices)`` per day and event kind."""
    return event_rows.groupBy("log_date", "evid").agg(
        F.count_distinct("log_seq").alias("events"), F.count_distinct("mid").alias("devices")
    )


def _item_clicks(event_rows: DataFrame) -> DataFrame:
    clicks = event_rows.where((F.col("evid") == F.lit("clickItem")) & F.col("itemid").isNotNull())
    return clicks.groupBy("log_date", "itemid").agg(
        F.count_distinct("log_seq").alias("clicks"), F.count_distinct("mid").alias("devices")
    )


def item_engagement_topn(event_rows: DataFrame, n: int = 5) -> DataFrame:
    """``(log_date, rank, itemid, clicks, devices)``: the ``n`` most clicked items per day."""
    per_item = _item_clicks(event_rows)
    top = top_k_per_group(per_item, ["log_date"], [F.desc("clicks"), F.asc("itemid")], n)
    return top.select("log_date", "rank", "itemid", "clicks", "devices")


def item_click_heavy_hitters(event_rows: DataFrame, support: float = 0.05) -> DataFrame:
    """``(log_date, itemid, clicks, total)``: items with at least ``support`` of a day's clicks.

    One pass of hash aggregation with map-side combining gives exact per-item counts,
    which are then compared with the day's total.
    """
    clicks = event_rows.where((F.col("evid") == F.lit("clickItem")) & F.col("itemid").isNotNull())
    # Per-item counts are written once, so the logs are scanned once; the day totals (one
    # row per day) are then joined back instead of windowing over all items of a day.
    per_item = materialize(clicks.groupBy("log_date", "itemid").agg(F.count_distinct("log_seq").alias("clicks")))
    totals = per_item.groupBy("log_date").agg(F.sum("clicks").alias("total"))
    return (
        per_item.join(totals, "log_date")
        .where(F.col("clicks") >= F.col("total") * F.lit(support))
        .select("log_date", "itemid", "clicks", F.col("total").cast("bigint"))
    )


def page_transition_counts(event_rows: DataFrame) -> DataFrame:
    """``(pgid, npgid, transitions, devices)`` over all events with both pages."""
    moves = event_rows.where(F.col("pgid").isNotNull() & F.col("npgid").isNotNull())
    return moves.groupBy("pgid", "npgid").agg(
        F.count_distinct("log_seq").alias("transitions"), F.count_distinct("mid").alias("devices")
    )
