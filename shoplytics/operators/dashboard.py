"""Dashboard reports that combine device activity with orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.operators import devices, orders

# Tile ids and their display labels, as shown on the dashboard.
TILE_LABELS = {
    "dau": "新增日活",
    "newMid": "新增设备",
    "totalAmount": "总交易额",
}


def dashboard_totals(launches: DataFrame, messages: DataFrame, day: str) -> DataFrame:
    """Three tiles ``(id, name, value)``: active devices, new devices and revenue of ``day``."""
    # Both device tiles come from one aggregation per device, so the logs are scanned once.
    tiles = devices.device_tiles(launches, day).select(
        F.inline(
            F.array(
                F.struct(F.lit("dau").alias("id"), F.col("dau").cast("double").alias("value")),
                F.struct(F.lit("newMid").alias("id"), F.col("new_devices").cast("double").alias("value")),
            )
        )
    )
    revenue = orders.order_amount_total(messages, day).select(
        F.lit("totalAmount").alias("id"), F.col("total_amount").alias("value")
    )
    labels = F.create_map(*[x for k, v in TILE_LABELS.items() for x in (F.lit(k), F.lit(v))])
    return tiles.unionByName(revenue).select("id", labels[F.col("id")].alias("name"), "value")


def active_user_conversion(launches: DataFrame, messages: DataFrame) -> DataFrame:
    """``(day, active_users, buyers, converted, rate)``: app users who also ordered that day.

    Active users and buyers are reduced to distinct ``(day, user)`` pairs first; a full
    outer join on both keys then marks users present on both sides.
    """
    active = (
        launches.where(F.col("uid").isNotNull())
        .select(F.col("log_date").alias("day"), F.col("uid").alias("user"))
        .distinct()
        .withColumn("_a", F.lit(1))
    )
    buyers = orders.buyers_by_day(messages).select("day", F.col("user_id").alias("user")).withColumn("_b", F.lit(1))
    both = active.join(buyers, ["day", "user"], "full")
    per_day = both.groupBy("day").agg(
        F.count("_a").alias("active_users"),
        F.count("_b").alias("buyers"),
        F.count_if(F.col("_a").isNotNull() & F.col("_b").isNotNull()).alias("converted"),
    )
    return per_day.select(
        "day",
        "active_users",
        "buyers",
        "converted",
        F.when(F.col("active_users") > 0, F.col("converted") / F.col("active_users")).alias("rate"),
    )


FUNNEL_STAGES = ("launched", "clicked", "carted", "ordered")


def event_funnel_daily(logs: DataFrame, messages: DataFrame) -> DataFrame:
    """``(day, launched_users, clicked_users, carted_users, ordered_users)``: how many app users
    launched the app, then clicked an item, then added to the cart, then ordered, all in a day.

    ``logs`` are collector bodies decoded on the shop's clock (``activity.decode_logs`` with
    ``SHOP_ZONE``), the clock that order times are written in. A step counts from the first time
    it follows the step before; steps within one second count as in order, as order times have
    whole seconds. Repeated steps of a second are combined before any user's steps are sorted.
    """
    is_event = F.col("log_type") == F.lit("event")
    step = (
        F.when(F.col("log_type") == F.lit("startup"), F.lit(1))
        .when(is_event & (F.col("evid") == F.lit("clickItem")), F.lit(2))
        .when(is_event & (F.col("evid") == F.lit("addCart")), F.lit(3))
    )
    # Seconds count from any fixed instant: the shop's clock has one offset the whole year.
    from_logs = logs.where(F.col("is_object") & (F.col("mid") != F.lit("")) & F.col("uid").isNotNull()).select(
        F.col("log_date").alias("day"), F.col("uid").alias("user"), step.alias("step"),
        F.unix_seconds("event_time").alias("second"),
    ).where(F.col("step").isNotNull())
    bought = orders.valid_orders(messages, ("id", "create_time", "user_id")).where(F.col("user_id").isNotNull())
    from_orders = bought.select(
        F.col("create_date").alias("day"), F.col("user_id").alias("user"), F.lit(4).alias("step"),
        F.unix_seconds(orders.order_instant(F.col("create_time"))).alias("second"),
    )
    steps = from_logs.unionByName(from_orders).distinct()
    so_far = Window.partitionBy("day", "user").orderBy("second").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    reached = steps.withColumn("reached", (F.col("step") == F.lit(1)).cast("int"))
    for number in (2, 3, 4):
        follows = (F.col("step") == F.lit(number)) & (F.max("reached").over(so_far) == F.lit(number - 1))
        reached = reached.withColumn("reached", F.when(follows, F.lit(number)).otherwise(F.col("reached")))
    per_user = reached.groupBy("day", "user").agg(F.max("reached").alias("reached"))
    counts = [
        F.count_if(F.col("reached") >= F.lit(number)).alias(f"{name}_users")
        for number, name in enumerate(FUNNEL_STAGES, start=1)
    ]
    return per_user.groupBy("day").agg(*counts).where(F.col("launched_users") > 0)


def hour_maps(day_over_day: DataFrame) -> DataFrame:
    """One row ``(today, yesterday, json)`` from ``(hour, today, yesterday)`` rows: two
    hour-to-value maps (hours a day lacks are left out) and their JSON text, the shape a
    chart endpoint serves. The input has at most 24 rows, so one group holds them all.
    """
    def as_map(col: str):
        pairs = F.collect_list(F.when(F.col(col).isNotNull(), F.struct(F.col("hour"), F.col(col))))
        return F.map_from_entries(F.array_sort(pairs))

    maps = day_over_day.agg(as_map("today").alias("today"), as_map("yesterday").alias("yesterday"))
    return maps.select("today", "yesterday", F.to_json(F.struct("today", "yesterday")).alias("json"))
