"""Named order, change-feed and dashboard jobs reading raw tables from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.operators import activity, cdc, dashboard, devices, journeys, orders
from shoplytics.plans.common import DEFAULT_DAY, launch_rows, raw_logs
from shoplytics.sources.tables import read_table


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_messages")


def _changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_change_log")


def order_amount_total(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Total value of the orders created on ``day``."""
    return orders.order_amount_total(_messages(spark, data_dir), day)


def order_amount_hourly(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Order revenue of ``day`` by hour of creation."""
    return orders.order_amount_hourly(_messages(spark, data_dir), day)


def order_amount_day_over_day(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Hourly revenue of ``day`` beside the same hours of the previous day."""
    return orders.order_amount_day_over_day(_messages(spark, data_dir), day)


def order_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, distinct ids, buyers and revenue per creation day."""
    return orders.order_daily_summary(_messages(spark, data_dir))


def order_amount_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue and order count per delivery area."""
    return orders.order_amount_by_area(_messages(spark, data_dir))


def payment_way_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily order count, revenue and revenue share per payment way."""
    return orders.payment_way_share(_messages(spark, data_dir))


def first_order_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid order message with a flag for its buyer's first order."""
    return orders.first_order_flag(_messages(spark, data_dir))


def order_duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order ids published by two or more messages."""
    return orders.order_duplicate_ids(_messages(spark, data_dir))


def order_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order value per day."""
    return orders.order_amount_quantiles(_messages(spark, data_dir))


def order_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the order table (masked phones, typed amounts, date parts)."""
    return orders.order_table_rows(_messages(spark, data_dir))


def hourly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and revenue per creation day and hour over the whole topic."""
    return orders.hourly_revenue(_messages(spark, data_dir))


def dashboard_totals(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Dashboard tiles of ``day``: active devices, new devices and revenue."""
    return dashboard.dashboard_totals(launch_rows(spark, data_dir), _messages(spark, data_dir), day)


def hourly_chart(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Active devices (``dau``) and revenue (``totalAmount``) by hour, for ``day`` and the day before."""
    hourly = {
        "dau": devices.dau_day_over_day(launch_rows(spark, data_dir), day),
        "totalAmount": orders.order_amount_day_over_day(_messages(spark, data_dir), day),
    }
    charts = [
        dashboard.hour_maps(hours).select(
            F.lit(name).alias("id"), *(F.col(d).cast("map<string,double>").alias(d) for d in ("today", "yesterday"))
        )
        for name, hours in hourly.items()
    ]
    return charts[0].unionByName(charts[1])


def active_user_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, app users who also ordered that day."""
    return dashboard.active_user_conversion(launch_rows(spark, data_dir), _messages(spark, data_dir))


def cdc_entry_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily entry and row counts of the change feed, with undecodable entries."""
    return cdc.entry_stats(_changes(spark, data_dir))


def cdc_captured_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inserted order rows decoded from the change feed."""
    return cdc.captured_orders(_changes(spark, data_dir))


def order_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current state of every order after all inserts, updates and deletes."""
    state = cdc.merge_order_state(cdc.order_change_events(_changes(spark, data_dir)))
    return cdc.live_orders(state)


def order_status_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current orders and amount per status."""
    return cdc.order_status_breakdown(order_state(spark, data_dir))


def order_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order status transition recorded by the change feed."""
    return cdc.order_status_changes(_changes(spark, data_dir))


def event_funnel_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, app users who launched, clicked an item, added to cart and ordered."""
    logs = activity.decode_logs(read_table(spark, data_dir, "app_log_raw"), orders.SHOP_ZONE)
    return dashboard.event_funnel_daily(logs, _messages(spark, data_dir))


def abandoned_carts(spark: SparkSession, data_dir: str, now: str = "2024-03-14 00:00:00") -> DataFrame:
    """Items that users put in the cart without ordering anything within a day, as of ``now``."""
    logs = activity.decode_logs(raw_logs(spark, data_dir).where(activity.may_hold(F.col("body"), "addCart")))
    return journeys.abandoned_carts(logs, _messages(spark, data_dir), now)


def cohort_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per cohort of new users and install channel by each day after their first launch."""
    return journeys.cohort_lifetime_value(launch_rows(spark, data_dir), _messages(spark, data_dir))
