"""Named load jobs: batch loads into serving tables and stream runs over a landing table.

Each job writes under a fresh folder in the shared checkpoint location (or under an
explicit ``out_dir``), runs to completion, and returns the written table read back, so the
result reflects exactly what a reader of the table would see.
"""

from __future__ import annotations

import zlib
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.functions.time import cut_micros
from shoplytics.operators import activity, cdc, device_bitmaps, erasure, journeys, orders, sales
from shoplytics.plans.common import DEFAULT_CUT, launch_rows
from shoplytics.session import materialize, scratch_path
from shoplytics.sources import sinks, topics
from shoplytics.sources.tables import SALE_DAYCOUNT_SCHEMA, read_table, replay, stream_table, table_path
from shoplytics.streaming import activity as stream_activity
from shoplytics.streaming import alerts, archive, audit
from shoplytics.streaming import orders as stream_orders

AVAILABLE_NOW = {"availableNow": True}
EVENTS_SCHEMA = (
    "log_seq bigint, event_time timestamp, log_type string, mid string, uid string, evid string, "
    "pgid int, npgid int, itemid int, log_date string"
)


def _await(queries) -> None:
    for q in queries:
        q.awaitTermination()


def _out(spark: SparkSession, name: str, out_dir: str | None) -> str:
    return out_dir.rstrip("/") if out_dir else scratch_path(spark, name)


# ---- batch loads -------------------------------------------------------------------


def load_dau_backfill(launches: DataFrame, table: str) -> None:
    """Rebuild the DAU rows of every day present in ``launches``; other days are kept."""
    sinks.replace_partitions(activity.first_launch_per_day(launches), table, "log_date")


def dau_backfill(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Batch DAU table from the archived logs: one row per device-day, earliest launch."""
    table = f"{_out(spark, 'dau_backfill', out_dir)}/dau"
    load_dau_backfill(launch_rows(spark, data_dir), table)
    return sinks.read_serving(spark, table, "dau").select(*activity.DAU_COLUMNS)


def load_dau_increment(spark: SparkSession, new_launches: DataFrame, table: str) -> DataFrame:
    """Append to the DAU table the device-days of ``new_launches`` it does not hold yet.

    Returns the appended rows. The anti-join reads only the table's ``(log_date, mid)``
    columns; because ``log_date`` is the partition column, dynamic partition pruning
    limits the read to the days present in the new load. A rerun appends nothing.
    """
    existing = sinks.read_if_written(spark, table, sinks.DAU_TABLE_SCHEMA)
    candidates = activity.first_launch_per_day(new_launches)
    if existing is not None:
        seen = existing.select("log_date", "mid")
        candidates = candidates.join(seen, ["log_date", "mid"], "left_anti")
    # Stage the new rows first: the anti-join reads the table that is appended to.
    staged = scratch_path(spark, "dau_increment")
    candidates.write.parquet(staged)
    appended = spark.read.parquet(staged)
    sinks.append_rows(appended, table, "log_date")
    return appended


def dau_incremental_load(
    spark: SparkSession, data_dir: str, cut: str = DEFAULT_CUT, out_dir: str | None = None
) -> DataFrame:
    """Load launches received before ``cut`` as the earlier load, then append the new
    load's unseen device-days; returns the rows the new load appended."""
    table = f"{_out(spark, 'dau_incremental', out_dir)}/dau"
    launches = launch_rows(spark, data_dir)
    received = F.unix_micros(F.col("received_at"))
    cut_us = cut_micros(cut)
    load_dau_increment(spark, launches.where(received < F.lit(cut_us)), table)
    appended = load_dau_increment(spark, launches.where(received >= F.lit(cut_us)), table)
    return appended.select(*activity.DAU_COLUMNS)


def order_batch_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Reload the order table from the whole topic, replacing the days it covers, and
    write rejects with their raw text."""
    root = _out(spark, "order_batch_load", out_dir)
    messages = read_table(spark, data_dir, "order_messages")
    decoded = orders.decode_messages(messages).persist()  # decoded once for both tables
    try:
        valid = orders.accepted(decoded).dropDuplicates(["msg_seq"])
        sinks.replace_partitions(valid, f"{root}/orders", "create_date")
        orders.rejected(decoded).dropDuplicates(["msg_seq"]).write.mode("overwrite").parquet(f"{root}/rejects")
    finally:
        decoded.unpersist()
    return sinks.read_serving(spark, f"{root}/orders", "orders").select(*orders.ORDER_TABLE_COLUMNS)


def export_sale_day(sale_table: DataFrame, day: str, table: str, chunk_rows: int | None = None) -> None:
    """Replace partition ``dt = day`` of the serving sale table with typed, tokenised rows."""
    _export_sales(sales.day_rows(sale_table, day), table, chunk_rows)


def _export_sales(sale_rows: DataFrame, table: str, chunk_rows: int | None = None) -> None:
    """Replace the days of ``sale_rows`` in the serving sale table, each stored in page order."""
    rows = sales.with_tokens(sales.typed_sales(sales.in_page_order(sale_rows)))
    sinks.replace_partitions(rows, table, "dt", chunk_rows, sinks.SALE_LOOKUPS)


def sale_export(
    spark: SparkSession, data_dir: str, day: str, out_dir: str | None = None, warehouse_table: str | None = None
) -> DataFrame:
    """Export one day of warehouse sales to the serving sale table, replacing that day.

    The sales come from the catalog table ``warehouse_table`` if named, else from the data folder."""
    table = f"{_out(spark, 'sale_export', out_dir)}/sales"
    stored = spark.table(warehouse_table) if warehouse_table else read_table(spark, data_dir, "sale_daycount")
    export_sale_day(stored, day, table)
    cols = [*sales.SALE_COLUMNS, "name_tokens", "category_tokens"]
    return sinks.read_serving(spark, table, "sales").where(F.col("dt") == F.lit(day)).select(*cols)


def _day_digests(rows: DataFrame) -> DataFrame:
    """``(dt, digest)``: each day's number of rows and two sums of row hashes, whatever the rows' order.

    A null is hashed as one, so that it does not stand for the value beside it."""
    columns = [c for c in sales.SALE_COLUMNS if c != "dt"]
    nulls = F.concat(*(F.isnull(c).cast("int").cast("string") for c in columns))
    sums = (F.sum(F.xxhash64(F.lit(seed), nulls, *columns).cast("decimal(20,0)")) for seed in (1, 2))
    return rows.groupBy("dt").agg(F.struct(F.count("*").alias("rows"), *(s.alias(f"hash{i}") for i, s in enumerate(sums))).alias("digest"))


def sync_sale_export(sale_table: DataFrame, table: str) -> DataFrame:
    """Make the exported sale table equal the warehouse's sales again, day by day.

    Returns ``(dt, status, rows_before, rows_after)`` for each day in either, with status ``new``,
    ``gone``, ``changed`` or ``same``. Only days that differ are written, so a second run writes none.
    """
    spark = sale_table.sparkSession
    typed = sales.typed_sales(sale_table)
    exported = sinks.read_if_written(spark, table, sinks.SALE_TABLE_SCHEMA)
    exported = typed.limit(0) if exported is None else exported
    before = _day_digests(exported).withColumnRenamed("digest", "before")
    both = before.join(_day_digests(typed).withColumnRenamed("digest", "after"), "dt", "full")
    status = (
        F.when(F.isnull("before"), "new").when(F.isnull("after"), "gone").when(F.col("before") == F.col("after"), "same").otherwise("changed")
    )
    n_rows = (F.coalesce(f"{c}.rows", F.lit(0)).alias(f"rows_{c}") for c in ("before", "after"))
    report = materialize(both.select("dt", status.alias("status"), *n_rows))
    days = {r.dt: r.status for r in report.where("status <> 'same'").collect()}
    if outdated := [day for day, s in days.items() if s != "gone"]:
        _export_sales(sale_table.where(F.col("dt").isin(outdated)), table)
    for day in (day for day, s in days.items() if s == "gone"):
        empty = sales.with_tokens(typed).drop("dt").limit(0)
        empty.write.mode("overwrite").parquet(sinks.day_folder(table, "dt", day))
    return report


def load_sale_warehouse(sale_rows: DataFrame, name: str, location: str) -> None:
    """Load sale rows as they are into catalog table ``name``, replacing only the days they hold.

    The table is created at ``location`` if it does not exist."""
    spark = sale_rows.sparkSession
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({SALE_DAYCOUNT_SCHEMA}) USING parquet PARTITIONED BY (dt) LOCATION '{location}'"
    )
    # Overwriting through the catalog would follow the session's setting and might clear all days.
    location = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").first().data_type
    sinks.replace_partitions(sale_rows.select(*sales.SALE_COLUMNS), location, "dt")
    spark.sql(f"MSCK REPAIR TABLE {name}")
    spark.catalog.refreshTable(name)


def sale_warehouse_load(
    spark: SparkSession, data_dir: str, table: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """Load all daily sales into a catalog table partitioned by day and read it back by name.

    Without a name, each data folder has a table of its own."""
    table = table or f"sale_daycount_{zlib.crc32(data_dir.encode()):08x}"
    load_sale_warehouse(read_table(spark, data_dir, "sale_daycount"), table, _out(spark, "sale_warehouse", out_dir))
    return spark.table(table)


def active_devices_by_range(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store each day's devices as a bitmap and count the devices of every range of days from them."""
    root = _out(spark, "device_bitmaps", out_dir)
    device_bitmaps.add_launches(launch_rows(spark, data_dir), root)
    return device_bitmaps.active_devices_by_range(spark, root)


def user_erasure(
    spark: SparkSession, data_dir: str, users: tuple[str, ...] = ("7",), out_dir: str | None = None, serving: str | None = None
) -> DataFrame:
    """Write the four raw tables without ``users`` and report what was removed from each.

    Unreadable rows are listed beside each table. With ``serving``, the folder of the DAU, order, sale
    and event tables, the users are erased from those in place."""
    root = _out(spark, "user_erasure", out_dir)
    report = [erasure.erase(read_table(spark, data_dir, name), name, users, table_path(root, name)) for name in erasure.MARKS]
    if serving:
        tables = {name: (*table, "user_id") for name, table in sinks.SERVING_TABLES.items()}
        tables["dau"] = (*sinks.SERVING_TABLES["dau"], "uid")
        tables["events"] = (EVENTS_SCHEMA, "log_date", "uid")
        for name, (schema, day, user) in tables.items():
            erasure.erase_stored(spark, f"{serving}/{name}", schema, day, user, users)
    return spark.createDataFrame(report, erasure.REPORT_SCHEMA)


def order_channel_attribution(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each order with its buyer's last launch before it; also writes revenue per day and channel."""
    root = _out(spark, "order_channels", out_dir)
    attributed = journeys.order_channels(launch_rows(spark, data_dir), read_table(spark, data_dir, "order_messages"))
    attributed.write.mode("overwrite").parquet(f"{root}/orders")
    attributed = spark.read.parquet(f"{root}/orders")
    journeys.channel_revenue(attributed).write.mode("overwrite").parquet(f"{root}/channel_revenue")
    return attributed


def serving_tables_create(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Declare the DAU, order and sale tables, load them from the raw tables, and report
    ``(table, partition_column, partitions, rows)`` for each."""
    root = _out(spark, "serving", out_dir)
    # One database per folder, so that a second run finds the tables of the first.
    database = f"serving_{zlib.crc32(root.encode()):08x}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{root}/catalog'")
    locations = sinks.create_serving_tables(spark, root, database)
    load_dau_backfill(launch_rows(spark, data_dir), locations["dau"])
    messages = read_table(spark, data_dir, "order_messages")
    sinks.replace_partitions(orders.order_table_rows(messages), locations["orders"], "create_date")
    _export_sales(read_table(spark, data_dir, "sale_daycount"), locations["sales"])
    reports = []
    for name, (_, part) in sinks.SERVING_TABLES.items():
        spark.sql(f"MSCK REPAIR TABLE {database}.{name}")
        t = spark.table(f"{database}.{name}")
        reports.append(
            t.agg(F.count_distinct(part).alias("partitions"), F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("table"), F.lit(part).alias("partition_column"), "partitions", "rows"
            )
        )
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


# ---- streams run to completion -----------------------------------------------------


def collector_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Route collector bodies as a stream: archive, two topics and quarantine.

    Returns the archive (one row per distinct ``log_seq`` with its route)."""
    root = _out(spark, "collector", out_dir)
    source = stream_table(spark, data_dir, "app_log_raw")
    _await([stream_activity.start_collector(source, f"{root}/out", f"{root}/checkpoints", AVAILABLE_NOW)])
    return archive.read_archive(spark, f"{root}/out").drop("batch_id")


def archive_compact(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Let the collector store its backlog over many batches, merge their files, read the archive."""
    root = _out(spark, "archive_compact", out_dir)
    stored = archive.LogArchive(spark, f"{root}/out")

    def collect(source: DataFrame) -> None:
        _await([stream_activity.start_collector(source, f"{root}/out", f"{root}/checkpoints", AVAILABLE_NOW, stored)])

    replay(read_table(spark, data_dir, "app_log_raw"), "log_seq", f"{root}/landing", collect)
    stored.compact()
    stored.remove_replaced()  # nobody has read them
    return archive.read_archive(spark, f"{root}/out").select("log_seq", "received_at", "received_date", "body")


def topic_publish(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, servers: str | None = None
) -> DataFrame:
    """Publish collector bodies and new orders as records on three topics; returns the records.

    They are kept by topic, sent to the broker at ``servers`` if given, and what cannot be decoded
    is quarantined with its raw text."""
    root = _out(spark, "topics", out_dir)
    raw, changes = read_table(spark, data_dir, "app_log_raw"), read_table(spark, data_dir, "order_change_log")
    made = topics.log_records(raw).unionByName(topics.order_records(changes))
    made.write.mode("overwrite").partitionBy("topic").parquet(f"{root}/records")
    # Copies are dropped last, so that only the few bad bodies are shuffled.
    rejects = stream_activity.undecodable(stream_activity.with_routes(raw)).dropDuplicates(["log_seq"])
    rejects.write.mode("overwrite").parquet(f"{root}/log_rejects")
    cdc.undecodable_entries(changes).write.mode("overwrite").parquet(f"{root}/change_rejects")
    records = spark.read.schema(topics.RECORD_SCHEMA).parquet(f"{root}/records")
    if servers:
        topics.send(records, servers)
    return records.select("topic", "source_seq", "row_no", "key", "value")


def dau_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Streaming DAU: each device at most once per day across batches; returns the table."""
    root = _out(spark, "dau_stream", out_dir)
    source = stream_table(spark, data_dir, "app_log_raw")
    _await(stream_activity.start_dau(source, f"{root}/dau", f"{root}/checkpoints", f"{root}/rejects", AVAILABLE_NOW))
    return sinks.read_serving(spark, f"{root}/dau", "dau").select(*activity.DAU_COLUMNS)


def stream_dedup_audit(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the DAU stream over the backlog in several batches and return its audit per batch."""
    root = _out(spark, "dau_audit", out_dir)

    def count_devices(source: DataFrame) -> None:
        audit.catch_up(spark, f"{root}/checkpoints/dau", f"{root}/dau", f"{root}/audit")
        (query,) = stream_activity.start_dau(source, f"{root}/dau", f"{root}/checkpoints", trigger=AVAILABLE_NOW)
        query.awaitTermination()
        audit.store(spark, query.recentProgress, f"{root}/audit")

    replay(read_table(spark, data_dir, "app_log_raw"), "log_seq", f"{root}/landing", count_devices)
    return audit.read(spark, f"{root}/audit")


def shared_device_alerts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Devices launched under several accounts within minutes without a click; returns the alerts that stand."""
    root = _out(spark, "device_alerts", out_dir)

    def watch(source: DataFrame) -> None:
        _await([alerts.start_shared_device_alerts(source, f"{root}/alerts", f"{root}/checkpoint", AVAILABLE_NOW)])

    replay(read_table(spark, data_dir, "app_log_raw"), "log_seq", f"{root}/landing", watch)
    return alerts.read_alerts(spark, f"{root}/alerts")


def new_devices_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Streaming first-seen devices; returns the device table."""
    root = _out(spark, "new_devices_stream", out_dir)
    source = stream_table(spark, data_dir, "app_log_raw")
    _await([stream_activity.start_new_devices(source, f"{root}/devices", f"{root}/checkpoint", AVAILABLE_NOW)])
    return spark.read.schema("mid string, first_seen_date string, log_seq bigint").parquet(f"{root}/devices")


def event_stream_store(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Streaming typed event table by day; returns the table."""
    root = _out(spark, "event_store", out_dir)
    source = stream_table(spark, data_dir, "app_log_raw")
    _await([stream_activity.start_event_store(source, f"{root}/events", f"{root}/checkpoint", AVAILABLE_NOW)])
    return spark.read.schema(EVENTS_SCHEMA).parquet(f"{root}/events").select(*stream_activity.EVENT_COLUMNS)


def stream_late_rows(spark: SparkSession, data_dir: str, out_dir: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Per batch and day, launches older than the DAU stream's 26-hour allowance.

    The backlog is replayed in several batches, as for ``stream_dedup_audit``, or read by
    ``files_per_batch`` if given."""
    root = _out(spark, "late_rows", out_dir)

    def count_late(source: DataFrame, behind: int = 0) -> None:
        _await([stream_activity.start_late_launch_audit(source, f"{root}/audit", f"{root}/checkpoint", AVAILABLE_NOW, behind)])

    if files_per_batch:
        count_late(stream_table(spark, data_dir, "app_log_raw", files_per_batch), behind=1)
    else:
        replay(read_table(spark, data_dir, "app_log_raw"), "log_seq", f"{root}/landing", count_late)
    schema = "log_date string, late_rows bigint, batch_id bigint"
    counts = sinks.read_if_written(spark, f"{root}/audit/late", schema)
    if counts is None:  # no batch had a late launch
        counts = spark.createDataFrame([], schema)
    return counts.select("batch_id", "log_date", "late_rows")


def order_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Streaming order ingestion; returns the order table."""
    root = _out(spark, "order_stream", out_dir)
    source = stream_table(spark, data_dir, "order_messages")
    _await(stream_orders.start_order_stream(source, f"{root}/orders", f"{root}/rejects", f"{root}/checkpoints", AVAILABLE_NOW))
    return sinks.read_serving(spark, f"{root}/orders", "orders").select(*orders.ORDER_TABLE_COLUMNS)


def order_amount_hourly_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Running hourly revenue from the order stream; returns the current result."""
    root = _out(spark, "hourly_revenue", out_dir)
    source = stream_table(spark, data_dir, "order_messages")
    _await([stream_orders.start_hourly_revenue(source, f"{root}/hourly", f"{root}/checkpoint", AVAILABLE_NOW)])
    return stream_orders.read_hourly_revenue(spark, f"{root}/hourly")


def cdc_order_capture(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Capture inserted orders from the change feed onto the order topic; returns the
    published messages decoded back into flat columns."""
    root = _out(spark, "order_capture", out_dir)
    source = stream_table(spark, data_dir, "order_change_log")
    _await(stream_orders.start_order_capture(source, f"{root}/topic", f"{root}/rejects", f"{root}/checkpoints", AVAILABLE_NOW))
    topic = spark.read.schema("entry_seq bigint, row_no int, value string").parquet(f"{root}/topic")
    return stream_orders.decode_published_orders(topic)


HISTORY_PARTS = 256


def merge_order_history(spark: SparkSession, changes: DataFrame, root: str) -> DataFrame:
    """Add the change feed's order events to those stored below ``root`` and bring the history up to date.

    Orders are dealt to ``HISTORY_PARTS`` parts by their id, and only parts with an event in ``changes`` are
    written again. Every event is kept once, so entries processed before change nothing."""
    part = F.pmod(F.xxhash64("id"), F.lit(HISTORY_PARTS)).cast("int")
    new = materialize(cdc.flat_order_events(cdc.order_change_events(changes)).withColumn("part", part))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in new.schema)
    parts = [r.part for r in new.select("part").distinct().collect()]
    stored = sinks.read_if_written(spark, f"{root}/events", schema)
    fresh = new
    if stored is not None:
        fresh = new.join(stored.where(F.col("part").isin(parts)).select("part", "entry_seq", "row_no"), ["part", "entry_seq", "row_no"], "left_anti")
    fresh.select(*new.columns).hint("rebalance", "part").write.mode("append").partitionBy("part").parquet(f"{root}/events")
    events = spark.read.schema(schema).parquet(f"{root}/events").where(F.col("part").isin(parts))
    versions = cdc.order_versions(events).withColumn("part", part)
    sinks.replace_partitions(versions.hint("rebalance", "part"), f"{root}/history", "part")
    return spark.read.schema(versions.schema).parquet(f"{root}/history").drop("part")


def order_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every version of each order with its period of validity."""
    return merge_order_history(spark, read_table(spark, data_dir, "order_change_log"), _out(spark, "order_history", out_dir))


FULL_EVERY = 20


def merge_order_state_table(spark: SparkSession, changes: DataFrame, state_dir: str) -> DataFrame:
    """Merge change events into the order-state table at ``state_dir``; returns the new state.

    The state keeps, per id, its latest event (deletes as tombstones), so merging the same
    entries again yields the same state. A merge adds a version ``v`` with the changed orders only, and
    readers take an order's latest event of all versions. Every ``FULL_EVERY`` merges one version holds
    all orders, from which readers then start.
    """
    events = cdc.order_change_events(changes)
    written = sinks.read_if_written(spark, state_dir, "v int, is_full boolean")
    versions = sorted((r.v, r.is_full) for r in written.distinct().collect()) if written else []
    start = max((v for v, is_full in versions if is_full), default=None)
    version = versions[-1][0] + 1 if versions else 0
    due = start is None or version - start > FULL_EVERY
    new = cdc.merge_order_state(events)
    table = spark.read.schema(new.withColumns({"v": F.lit(version), "is_full": F.lit(due)}).schema)
    if due and start is not None:
        new = cdc.merge_order_state(events, table.parquet(state_dir).where(F.col("v") >= start))
    new.withColumns({"v": F.lit(version), "is_full": F.lit(due)}).write.mode("append").partitionBy("v", "is_full").parquet(state_dir)
    since = table.parquet(state_dir).where(F.col("v") >= (version if due else start))
    return since.groupBy("id").agg(F.max("_ev").alias("_ev"))


def order_state_merge(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Upsert every order's current state from the change feed; returns the live orders."""
    state_dir = f"{_out(spark, 'order_state', out_dir)}/state"
    changes = read_table(spark, data_dir, "order_change_log")
    return cdc.live_orders(merge_order_state_table(spark, changes, state_dir))
