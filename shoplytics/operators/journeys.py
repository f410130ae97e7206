"""What people do over time: sessions, launches that led to orders, abandoned carts, cohorts' revenue.

One device or user may send a large share of all rows. All operators first reduce rows to at
most a few per key and slice of time, with map-side combining, so what one task has to order
grows with the time covered and not with the number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.functions.time import MICROS_PER_DAY, cut_micros
from shoplytics.functions.values import MONEY_SUM
from shoplytics.operators import orders
from shoplytics.operators.activity import earliest_per_key
from shoplytics.session import materialize

_SECOND = 1_000_000


def activity_sessions(logs: DataFrame, idle_minutes: int = 30) -> DataFrame:
    """``(mid, session_start, session_end, launches, events, pages)`` per session of a device.

    ``logs`` are decoded collector bodies (``activity.decode_logs``). A session ends where more
    than ``idle_minutes`` pass without a launch or event; copies of a body count once. Rows less
    than the idle time apart always share a session, so each slice of that length is combined
    first, and only slices are put in order.
    """
    if idle_minutes <= 0:
        raise ValueError("idle_minutes must be positive")
    idle = idle_minutes * 60 * _SECOND
    is_event = F.col("log_type") == F.lit("event")
    rows = (
        logs.where(F.col("is_object") & F.col("log_type").isin("startup", "event") & (F.col("mid") != F.lit("")))
        .select("log_seq", "mid", "event_us", is_event.alias("_event"), F.when(is_event, F.col("pgid")).alias("pgid"))
        .distinct()
    )
    slices = rows.groupBy("mid", F.floor(F.col("event_us") / F.lit(idle)).alias("_slice"), "pgid").agg(
        F.min("event_us").alias("_first"),
        F.max("event_us").alias("_last"),
        F.count_if(~F.col("_event")).alias("_launches"),
        F.count_if(F.col("_event")).alias("_events"),
    )
    in_time = Window.partitionBy("mid").orderBy("_slice")
    before = in_time.rangeBetween(Window.unboundedPreceding, -1)
    same = in_time.rangeBetween(Window.currentRow, Window.currentRow)
    so_far = in_time.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    marked = slices.select("*", F.max("_last").over(before).alias("_previous"), F.min("_first").over(same).alias("_start"))
    starts = F.col("_previous").isNull() | (F.col("_start") - F.col("_previous") > F.lit(idle))
    sessions = marked.select("*", F.max(F.when(starts, F.col("_start"))).over(so_far).alias("_session"))
    return sessions.groupBy("mid", "_session").agg(
        F.max("_last").alias("_end"),
        F.sum("_launches").alias("launches"),
        F.sum("_events").alias("events"),
        F.count_distinct("pgid").alias("pages"),
    ).select(
        "mid",
        F.timestamp_micros("_session").alias("session_start"),
        F.timestamp_micros("_end").alias("session_end"),
        "launches",
        "events",
        "pages",
    )


def order_channels(launches: DataFrame, messages: DataFrame) -> DataFrame:
    """Each valid order with its buyer's last app launch at or before it, on any device.

    Returns ``(msg_seq, user_id, order_time, total_amount, launch_seq, launch_time, mid, ch)``,
    one row per ``msg_seq``; the launch columns are null for orders without an earlier launch.
    Launches at the same time are told apart by the largest ``log_seq``. Order times are whole
    seconds, so the last launch of each second is all that an order can refer to.
    """
    valid = orders.valid_orders(messages, ("id", "create_time", "user_id", "total_amount"))
    bought = materialize(
        valid.select("msg_seq", "user_id", orders.order_instant(F.col("create_time")).alias("order_time"), F.col("amount").alias("total_amount")).distinct()
    )
    with_second = bought.withColumn("_second", F.unix_seconds("order_time"))
    launch = F.struct("event_us", "log_seq", "mid", "ch")
    seen = (
        launches.where(F.col("uid").isNotNull())
        .groupBy(F.col("uid").alias("user_id"), F.ceil(F.col("event_us") / F.lit(_SECOND)).alias("_second"))
        .agg(F.max(launch).alias("_launch"))
    )
    asked = with_second.where(F.col("user_id").isNotNull() & F.col("_second").isNotNull()).select("user_id", "_second")
    in_time = Window.partitionBy("user_id").orderBy("_second").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    timeline = seen.unionByName(asked.distinct(), allowMissingColumns=True).select(
        "user_id", "_second", F.max("_launch").over(in_time).alias("_launch")
    )
    # A second with both a launch and an order stands twice in the timeline, with the same launch.
    answers = timeline.groupBy("user_id", "_second").agg(F.max("_launch").alias("_launch"))
    return with_second.join(answers, ["user_id", "_second"], "left").select(
        "msg_seq",
        "user_id",
        "order_time",
        "total_amount",
        F.col("_launch.log_seq").alias("launch_seq"),
        F.timestamp_micros("_launch.event_us").alias("launch_time"),
        F.col("_launch.mid").alias("mid"),
        F.col("_launch.ch").alias("ch"),
    )


def channel_revenue(attributed: DataFrame) -> DataFrame:
    """``(create_date, ch, orders, total_amount)`` of attributed orders, by the shop's day."""
    # Shifting the instant by the shop's offset gives its date whatever the session's time zone.
    shop_day = F.date_from_unix_date(F.floor((F.unix_seconds("order_time") + F.lit(8 * 3600)) / F.lit(86400)).cast("int"))
    return attributed.groupBy(shop_day.cast("string").alias("create_date"), "ch").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("total_amount")
    )


def _by_buyer_and_day(bought: DataFrame) -> DataFrame:
    return bought.groupBy("user_id", F.floor(F.col("at") / F.lit(MICROS_PER_DAY)).alias("_day"))


def abandoned_carts(logs: DataFrame, messages: DataFrame, now: str) -> DataFrame:
    """``(uid, itemid, adds, last_added)`` of items put in the cart after which nothing was ordered for a day.

    ``logs`` are decoded collector bodies. Only adds up to ``now`` (UTC) count, and only items last
    added at least 24 hours before it are listed. Orders don't name their items, so any valid order of the
    user from the last add to 24 hours later clears an item.
    """
    now_us = cut_micros(now)
    is_add = F.col("is_object") & (F.col("log_type") == F.lit("event")) & (F.col("evid") == F.lit("addCart"))
    added = logs.where(is_add & F.col("uid").isNotNull() & F.col("itemid").isNotNull() & (F.col("event_us") <= now_us))
    carts = added.groupBy("uid", "itemid").agg(F.count_distinct("log_seq").alias("adds"), F.max("event_us").alias("_last"))
    carts = carts.where(F.col("_last") <= now_us - MICROS_PER_DAY).withColumn("_day", F.floor(F.col("_last") / F.lit(MICROS_PER_DAY)))
    valid = orders.valid_orders(messages, ("id", "create_time", "user_id"))
    bought = valid.select("user_id", F.unix_micros(orders.order_instant(F.col("create_time"))).alias("at")).where("at is not null")
    # 24 hours end on the next day: an order clears the item if it is that day's last one and not before
    # the add, or the next day's first one and not too late. So one row per buyer and day is enough.
    spans = _by_buyer_and_day(bought).agg(F.min("at").alias("_first_order"), F.max("at").alias("_last_order"))
    same = spans.select(F.col("user_id").alias("uid"), "_day", "_last_order")
    following = spans.select(F.col("user_id").alias("uid"), (F.col("_day") - 1).alias("_day"), "_first_order")
    both = carts.join(same, ["uid", "_day"], "left").join(following, ["uid", "_day"], "left")
    same_day = F.coalesce(F.col("_last_order") >= F.col("_last"), F.lit(False))
    next_day = F.coalesce(F.col("_first_order") <= F.col("_last") + F.lit(MICROS_PER_DAY), F.lit(False))
    return both.where(~same_day & ~next_day).select(
        "uid", "itemid", "adds", F.timestamp_micros("_last").alias("last_added")
    )


def cohort_lifetime_value(launches: DataFrame, messages: DataFrame, days: int = 7) -> DataFrame:
    """Revenue that each cohort of new users has brought by each day after their first launch.

    A cohort are the users whose first launch falls on ``cohort_date`` (UTC) and came from channel
    ``ch``. Returns ``cohort_date, ch, day_offset, users, buyers, revenue, revenue_per_user`` for each
    ``day_offset`` from 0 to ``days``. An order id published again counts once, as first published.
    """
    users = earliest_per_key(launches.where(F.col("uid").isNotNull()), ["uid"], ["log_date", "ch"]).select("uid", "log_date", "ch")
    valid = orders.valid_orders(messages, ("id", "create_time", "user_id", "total_amount"))
    bought = F.struct("msg_seq", "user_id", F.unix_micros(orders.order_instant(F.col("create_time"))).alias("at"), "amount")
    once = valid.groupBy("id").agg(F.min(bought).alias("o")).select("o.*").where("at is not null")
    daily = _by_buyer_and_day(once).agg(F.coalesce(F.sum("amount"), F.lit(0)).alias("amount"))
    offset = F.col("_day") - F.unix_date(F.col("log_date").cast("date"))
    spent = users.join(daily, F.col("uid") == F.col("user_id")).withColumn("offset", offset).where(F.col("offset").between(0, days))
    offsets = range(days + 1)
    per_user = spent.groupBy("uid").agg(
        F.min("offset").alias("first"), *(F.sum(F.when(F.col("offset") <= k, F.col("amount"))).alias(f"by_{k}") for k in offsets)
    )
    by_day = F.array(
        *(
            F.struct(
                F.lit(k).alias("day_offset"),
                F.count_if(F.col("first") <= k).alias("buyers"),
                F.coalesce(F.sum(f"by_{k}"), F.lit(0)).cast(MONEY_SUM).alias("revenue"),
            )
            for k in offsets
        )
    )
    cohorts = users.join(per_user, "uid", "left").groupBy(F.col("log_date").alias("cohort_date"), "ch")
    sums = cohorts.agg(F.count("*").alias("users"), by_day.alias("_days")).select("cohort_date", "ch", "users", F.inline("_days"))
    return sums.select(
        *("cohort_date", "ch", "day_offset", "users", "buyers", "revenue"),
        (F.col("revenue").cast("double") / F.col("users")).alias("revenue_per_user"),
    )
