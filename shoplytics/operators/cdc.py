"""Row-change feed of the shop database: decoding, capture of inserts, state merge.

An entry is a JSON envelope with the table, the operation and a list of rows, each a
``before`` and ``after`` image given as ``{name, value}`` lists. Entries are decoded with
a declared struct schema; a corrupt-record column separates undecodable text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.functions.json import STRICT, is_int_text, is_json, parse_once, whole_object
from shoplytics.functions.time import micros_to_date
from shoplytics.operators.orders import ORDER_FIELDS

_IMAGE = "array<struct<name:string,value:string>>"
ENTRY_SCHEMA = (
    "entry_type string, database_name string, table_name string, event_type string, "
    f"execute_time string, rows array<struct<before:{_IMAGE},after:{_IMAGE}>>, _corrupt_record string"
)
# Order columns in change images, snake_case as stored.
CAPTURE_COLUMNS = tuple(f for f in ORDER_FIELDS if f != "total_amount") + ("total_amount",)


def decode_entries(log: DataFrame) -> DataFrame:
    """Decode every entry: ``entry_seq, received_at, decodable`` and the envelope fields.

    Any valid JSON is decodable; a field of another type than declared is null. The execution
    time may be a number or digits in quotes.
    """
    e = F.from_json(F.col("entry"), ENTRY_SCHEMA, {"columnNameOfCorruptRecord": "_corrupt_record", **STRICT})
    decoded = parse_once(log, whole_object(F.col("entry"), e), "_e", ["entry_seq", "received_at", "entry"])
    as_declared = F.col("_e").isNotNull() & F.col("_e._corrupt_record").isNull()
    # Only entries that did not fit the schema are read again, to tell odd ones from broken ones.
    ok = as_declared | F.when(~as_declared, is_json(F.col("entry")))
    time = F.col("_e.execute_time")
    return decoded.select(
        "entry_seq",
        "received_at",
        "entry",
        ok.alias("decodable"),
        *[F.col(f"_e.{c}").alias(c) for c in ("entry_type", "database_name", "table_name", "event_type", "rows")],
        F.when(is_int_text(time), time.try_cast("bigint")).alias("execute_time"),
    )


def image_value(image: Column, name: str) -> Column:
    """Value of column ``name`` in a change image; null when absent or null."""
    return F.try_element_at(F.filter(image, lambda c: c["name"] == F.lit(name)), F.lit(1))["value"]


def entry_stats(log: DataFrame) -> DataFrame:
    """Daily entry and changed-row counts per database, table and operation.

    Undecodable entries are reported under ``undecodable`` with zero rows.
    """
    d = decode_entries(log)
    bad = F.lit("undecodable")
    ok = F.col("decodable")
    return (
        d.select(
            micros_to_date(F.unix_micros("received_at")).alias("day"),
            F.when(ok, F.col("entry_type")).otherwise(bad).alias("entry_type"),
            F.when(ok, F.col("database_name")).otherwise(bad).alias("database_name"),
            F.when(ok, F.col("table_name")).otherwise(bad).alias("table_name"),
            F.when(ok, F.col("event_type")).otherwise(bad).alias("event_type"),
            F.when(ok, F.coalesce(F.size("rows"), F.lit(0))).otherwise(F.lit(0)).alias("n_rows"),
        )
        .groupBy("day", "entry_type", "database_name", "table_name", "event_type")
        .agg(F.count(F.lit(1)).alias("entries"), F.sum("n_rows").cast("bigint").alias("changed_rows"))
    )


def _order_entries(d: DataFrame, database: str, table: str) -> DataFrame:
    return d.where(
        F.col("decodable")
        & (F.col("entry_type") == F.lit("ROWDATA"))
        & (F.col("database_name") == F.lit(database))
        & (F.col("table_name") == F.lit(table))
    )


def captured_orders(log: DataFrame, database: str = "shop", table: str = "order_info") -> DataFrame:
    """Inserted order rows: ``(entry_seq, row_no, <order columns as text>)``.

    Only row-data ``INSERT`` entries of the subscribed table are kept; updates, deletes,
    other tables and transaction markers are dropped.
    """
    d = _order_entries(decode_entries(log), database, table).where(F.col("event_type") == F.lit("INSERT"))
    rows = d.select("entry_seq", F.posexplode("rows").alias("row_no", "_r"))
    return rows.select(
        "entry_seq",
        F.col("row_no").cast("int"),
        *[image_value(F.col("_r.after"), c).alias(c) for c in CAPTURE_COLUMNS],
    )


def undecodable_entries(log: DataFrame) -> DataFrame:
    """Entries that are not valid JSON, with their raw text, for quarantine."""
    d = decode_entries(log)
    return d.where(~F.col("decodable")).select("entry_seq", "received_at", F.col("entry").alias("raw"))


def upper_camel(name: str) -> str:
    """``sku_category3_id`` to ``SkuCategory3Id``."""
    return "".join(part[:1].upper() + part[1:] for part in name.split("_"))


def order_messages_of(captured: DataFrame) -> DataFrame:
    """One JSON message per captured row, UpperCamel keys, string values, nulls omitted."""
    body = F.to_json(F.struct(*[F.col(c).alias(upper_camel(c)) for c in CAPTURE_COLUMNS]))
    return captured.select("entry_seq", "row_no", body.alias("value"))


def order_change_events(log: DataFrame, database: str = "shop", table: str = "order_info") -> DataFrame:
    """Order events in apply order: ``(id, op, execute_time, entry_seq, row_no, image)``.

    Inserts and updates carry their after image; a delete is keyed by its before image.
    """
    d = _order_entries(decode_entries(log), database, table).where(
        F.col("event_type").isin("INSERT", "UPDATE", "DELETE")
    )
    rows = d.select(
        "entry_seq", "execute_time", "event_type", F.posexplode("rows").alias("row_no", "_r")
    )
    is_delete = F.col("event_type") == F.lit("DELETE")
    image = F.when(is_delete, F.col("_r.before")).otherwise(F.col("_r.after"))
    return rows.select(
        image_value(image, "id").alias("id"),
        F.col("event_type").alias("op"),
        "execute_time",
        "entry_seq",
        F.col("row_no").cast("int").alias("row_no"),
        F.col("_r.after").alias("image"),
    ).where(F.col("id").isNotNull())


STATE_COLUMNS = ("id",) + tuple(c for c in CAPTURE_COLUMNS if c != "id")


def merge_order_state(events: DataFrame, state: DataFrame | None = None) -> DataFrame:
    """Apply order events to an order-state table, keeping tombstones for deleted ids.

    The state holds, per id, the latest event by ``(execute_time, entry_seq, row_no)``
    and whether it was a delete. Merging takes the latest of the stored and new events
    per id, so replaying processed entries changes nothing. The latest event is found
    with ``max(struct(...))`` per id, which pre-aggregates on the map side.
    """
    order_key = ("execute_time", "entry_seq", "row_no")
    latest = events.select(
        "id",
        F.struct(*order_key, F.col("op"), F.col("image")).alias("_ev"),
    )
    if state is not None:
        latest = latest.union(state.select("id", "_ev"))
    return latest.groupBy("id").agg(F.max("_ev").alias("_ev"))


def live_orders(state: DataFrame) -> DataFrame:
    """Current orders from a merged state: one row per id not deleted, with its last image."""
    live = state.where(F.col("_ev.op") != F.lit("DELETE"))
    image = F.col("_ev.image")
    return live.select(
        "id",
        *[image_value(image, c).alias(c) for c in STATE_COLUMNS if c != "id"],
        F.col("_ev.entry_seq").alias("last_entry_seq"),
    )


def flat_order_events(events: DataFrame) -> DataFrame:
    """Order events with their columns beside each other, each event once."""
    columns = [image_value(F.col("image"), c).alias(c) for c in ORDER_FIELDS if c != "id"]
    return events.select("id", "op", "execute_time", "entry_seq", "row_no", *columns).dropDuplicates(["entry_seq", "row_no"])


def order_versions(events: DataFrame) -> DataFrame:
    """Every version of each order with the period it was valid, from merged order events.

    Each insert or update is a version, valid until the order's next event of any kind; a
    delete only ends the version before it.
    """
    in_turn = Window.partitionBy("id").orderBy("execute_time", "entry_seq", "row_no")
    is_version = F.col("op") != F.lit("DELETE")
    following = F.lead(F.struct("execute_time")).over(in_turn)
    numbered = events.select("*", F.count_if(is_version).over(in_turn).alias("version"), following.alias("_next"))
    return numbered.where(is_version).select(
        "id",
        "version",
        F.timestamp_millis("execute_time").alias("valid_from"),
        F.timestamp_millis("_next.execute_time").alias("valid_to"),
        F.col("_next").isNull().alias("is_current"),
        "entry_seq",
        *[c for c in ORDER_FIELDS if c != "id"],
    )


def order_status_changes(log: DataFrame, database: str = "shop", table: str = "order_info") -> DataFrame:
    """Every status transition of an order recorded by the change feed.

    One row per updated order row whose ``order_status`` differs between its before and
    after images: ``(id, entry_seq, row_no, changed_at, from_status, to_status)``, with
    ``changed_at`` the entry's execution time. Ordering a single id's rows by
    ``(changed_at, entry_seq, row_no)`` gives its status history.
    """
    d = _order_entries(decode_entries(log), database, table).where(F.col("event_type") == F.lit("UPDATE"))
    rows = d.select("entry_seq", "execute_time", F.posexplode("rows").alias("row_no", "_r"))
    before = image_value(F.col("_r.before"), "order_status")
    after = image_value(F.col("_r.after"), "order_status")
    return rows.where(~before.eqNullSafe(after)).select(
        image_value(F.col("_r.after"), "id").alias("id"),
        "entry_seq",
        F.col("row_no").cast("int").alias("row_no"),
        F.timestamp_millis(F.col("execute_time")).alias("changed_at"),
        before.alias("from_status"),
        after.alias("to_status"),
    )


def order_status_breakdown(current: DataFrame) -> DataFrame:
    """``(order_status, orders, total_amount)`` over current orders."""
    return current.groupBy("order_status").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(F.trim(F.col("total_amount")).try_cast("decimal(18,2)")).cast("double").alias("total_amount"),
    )
