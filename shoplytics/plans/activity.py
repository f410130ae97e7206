"""Named device-activity jobs: each reads the collector table from a data folder.

Every job has the signature ``(spark, data_dir, **parameters) -> DataFrame``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.functions.time import cut_micros
from shoplytics.operators import activity, devices, graph, journeys
from shoplytics.plans.common import (
    DEFAULT_CUT,
    DEFAULT_DAY,
    DEFAULT_DEVICE,
    event_rows,
    launch_rows,
    raw_logs,
)
from shoplytics.streaming.activity import routed_bodies


def dau_total(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Distinct devices that launched the app on ``day``."""
    return devices.dau_total(launch_rows(spark, data_dir), day)


def dau_total_excluding(
    spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY, device: str = DEFAULT_DEVICE
) -> DataFrame:
    """Daily active devices of ``day`` without one device, such as a test device."""
    return devices.dau_total_excluding(launch_rows(spark, data_dir), day, device)


def dau_hourly(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Daily active devices of ``day`` by the hour of each device's first launch."""
    return devices.dau_hourly(launch_rows(spark, data_dir), day)


def dau_by_minute(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Daily active devices of ``day`` by the minute of each device's first launch."""
    return devices.dau_by_minute(launch_rows(spark, data_dir), day)


def dau_day_over_day(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Hourly DAU of ``day`` beside the same hours of the previous calendar day."""
    return devices.dau_day_over_day(launch_rows(spark, data_dir), day)


def dau_by_time(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """DAU rows of ``day`` listed in order of first launch time."""
    return devices.dau_by_time(launch_rows(spark, data_dir), day)


def dau_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily active devices per day and area."""
    return devices.dau_by_area(launch_rows(spark, data_dir))


def version_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily share of active devices per app version."""
    return devices.version_adoption(launch_rows(spark, data_dir))


def channel_new_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """New devices per day by the channel of their first launch."""
    return devices.channel_new_devices(launch_rows(spark, data_dir))


def new_devices(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Devices whose first-ever launch is on ``day``."""
    return devices.new_devices(launch_rows(spark, data_dir), day)


def device_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-1 and day-7 retention of each daily cohort of new devices."""
    return devices.device_retention(launch_rows(spark, data_dir))


def rolling_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-day active devices for each day with launches."""
    return devices.rolling_active_devices(launch_rows(spark, data_dir))


def hourly_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct devices launching in each hour (a device counts in every hour it launches)."""
    return devices.hourly_active_devices(launch_rows(spark, data_dir))


def launches_per_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Launch count and first/last launch time per device and day."""
    return devices.launches_per_device(launch_rows(spark, data_dir))


def user_device_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct devices and launches per user and day."""
    return devices.user_device_counts(launch_rows(spark, data_dir))


def dau_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate daily active devices for every day (HyperLogLog++)."""
    return devices.dau_approx(launch_rows(spark, data_dir))


def dedup_audit(spark: SparkSession, data_dir: str, cut: str = DEFAULT_CUT) -> DataFrame:
    """Per-day audit of an incremental DAU load that starts at receipt time ``cut``."""
    return devices.dedup_audit(launch_rows(spark, data_dir), cut_micros(cut))


def log_rejects_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily counts of collector bodies that cannot become activity rows, by reason."""
    return devices.log_rejects(activity.decode_logs(raw_logs(spark, data_dir)))


def log_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late client logs reach the collector, by receipt day and delay bucket."""
    return devices.log_arrival_delay(activity.decode_logs(raw_logs(spark, data_dir)))


def event_counts_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily in-app event counts and active devices per event kind."""
    return devices.event_counts_daily(event_rows(spark, data_dir))


def item_engagement_topn(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` most clicked items per day."""
    return devices.item_engagement_topn(event_rows(spark, data_dir), n)


def item_click_heavy_hitters(spark: SparkSession, data_dir: str, support: float = 0.05) -> DataFrame:
    """Items taking at least ``support`` of a day's clicks."""
    return devices.item_click_heavy_hitters(event_rows(spark, data_dir), support)


def page_transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of moves from each page to each next page."""
    return devices.page_transition_counts(event_rows(spark, data_dir))


def page_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of app pages over the weighted page-to-next-page graph."""
    events = event_rows(spark, data_dir)
    moves = devices.page_transition_counts(events).select("pgid", "npgid", "transitions")
    pages = events.select(F.explode(F.array("pgid", "npgid")).alias("page")).where("page is not null").distinct()
    return graph.page_rank(moves, pages)


def device_user_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected components of devices and users linked through launches."""
    return graph.device_user_components(launch_rows(spark, data_dir))


def dau_backfill_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch DAU table as a DataFrame: one row per device-day from its earliest launch."""
    return activity.first_launch_per_day(launch_rows(spark, data_dir))


def dau_unseen(spark: SparkSession, data_dir: str, cut: str = DEFAULT_CUT) -> DataFrame:
    """Launches received from ``cut`` on whose device-day has no launch received before it."""
    launches = launch_rows(spark, data_dir)
    received = F.unix_micros(F.col("received_at"))
    cut_us = cut_micros(cut)
    unseen = activity.unseen_device_days(
        launches.where(received >= F.lit(cut_us)), launches.where(received < F.lit(cut_us))
    )
    # Launch-level rows: copies of a body (same log_seq) are dropped after narrowing.
    return unseen.select("log_seq", "log_date", "mid", "uid", "event_time", "received_at").dropDuplicates(["log_seq"])


def log_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct collector body with its route: ``startup``, ``event`` or ``reject``."""
    return routed_bodies(raw_logs(spark, data_dir))


def activity_sessions(spark: SparkSession, data_dir: str, idle_minutes: int = 30) -> DataFrame:
    """Each device's launches and in-app events grouped into sessions."""
    return journeys.activity_sessions(activity.decode_logs(raw_logs(spark, data_dir)), idle_minutes)
