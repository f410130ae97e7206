"""Order messages: decoding, validation, masking and revenue reports.

Messages come from producers that disagree on key style (``TotalAmount``,
``totalAmount``, ``total_amount``) and on whether numbers are quoted. Each message is
decoded once to ``map<string,string>``, its keys are normalised once (lower case, no
underscores), and every order field is looked up in the normalised entries. A valid order is a JSON object with a non-empty id and a full
``yyyy-MM-dd HH:mm:ss`` create time; date parts are read from that text as written.

Copies of a message share ``msg_seq``. Reports that sum money de-duplicate on
``msg_seq`` after projecting to the few columns they need, so the shuffle carries narrow
rows; a resent order with a new ``msg_seq`` still counts, as the producer published it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.functions.json import entry_value, normalised_entries, parse_object_map, parse_once
from shoplytics.functions.time import previous_day, validate_day
from shoplytics.functions.values import MONEY, mask_phone
from shoplytics.session import materialize

ORDER_FIELDS = (
    "area", "consignee", "order_comment", "consignee_tel", "operate_time", "order_status",
    "payment_way", "user_id", "img_url", "total_amount", "expire_time", "delivery_address",
    "create_time", "tracking_no", "parent_order_id", "out_trade_no", "id", "trade_body",
)
# Columns of the order table, in order.
ORDER_TABLE_COLUMNS = (
    "msg_seq", "area", "consignee", "order_comment", "consignee_tel", "operate_time",
    "order_status", "payment_way", "user_id", "img_url", "expire_time", "delivery_address",
    "create_time", "tracking_no", "parent_order_id", "out_trade_no", "id", "trade_body",
    "total_amount", "create_date", "create_hour", "create_hour_minute",
)
SHOP_ZONE = "+08:00"
CREATE_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def decode_messages(messages: DataFrame, fields: tuple[str, ...] = ORDER_FIELDS) -> DataFrame:
    """Decode order messages: ``msg_seq, topic_ts, value``, ``is_object``, the order
    ``fields`` as text, and ``reject_reason`` (null for a valid order)."""
    fields = tuple(dict.fromkeys(("id", "create_time", *fields)))
    obj = parse_object_map(F.col("value"))
    decoded = parse_once(messages, obj, "_m", ["msg_seq", "topic_ts", "value"])
    decoded = decoded.withColumn("_entries", normalised_entries(F.col("_m")))
    cols = [entry_value(F.col("_entries"), f).alias(f) for f in fields]
    out = decoded.select("msg_seq", "topic_ts", "value", F.col("_m").isNotNull().alias("is_object"), *cols)
    return out.withColumn("reject_reason", _reject_reason())


def _reject_reason() -> Column:
    has_id = F.col("id").isNotNull() & (F.col("id") != F.lit(""))
    full_time = F.coalesce(F.col("create_time").rlike(CREATE_TIME_PATTERN), F.lit(False))
    return (
        F.when(~F.col("is_object"), F.lit("not_json"))
        .when(~has_id, F.lit("no_id"))
        .when(~full_time, F.lit("no_create_time"))
    )


def with_order_parts(orders: DataFrame) -> DataFrame:
    """Add typed amount and create-time parts to decoded valid orders."""
    amount = F.trim(F.col("total_amount")).try_cast(MONEY) if "total_amount" in orders.columns else F.lit(None).cast(MONEY)
    return orders.select(
        "*",
        amount.alias("amount"),
        F.substring("create_time", 1, 10).alias("create_date"),
        F.substring("create_time", 12, 2).alias("create_hour"),
        F.substring("create_time", 12, 5).alias("create_hour_minute"),
    )


def order_instant(create_time: Column) -> Column:
    """The instant of a create time, which is written on the shop's clock; null if it is no time."""
    return F.concat(create_time, F.lit(SHOP_ZONE)).try_cast("timestamp")


def valid_orders(messages: DataFrame, fields: tuple[str, ...] = ORDER_FIELDS) -> DataFrame:
    """Valid order messages with ``amount`` (decimal) and create-time parts."""
    decoded = decode_messages(messages, fields)
    return with_order_parts(decoded.where(F.col("reject_reason").isNull()))


def order_table_rows(messages: DataFrame) -> DataFrame:
    """Rows of the order table: one per valid message (distinct ``msg_seq``), phone masked."""
    return accepted(decode_messages(messages)).dropDuplicates(["msg_seq"])


def accepted(decoded: DataFrame) -> DataFrame:
    """The valid ones of decoded messages as rows of the order table."""
    orders = with_order_parts(decoded.where(F.col("reject_reason").isNull()))
    return orders.select(
        *[
            (mask_phone(F.col(c)) if c == "consignee_tel" else F.col("amount") if c == "total_amount" else F.col(c)).alias(c)
            for c in ORDER_TABLE_COLUMNS
        ]
    )


def rejected(decoded: DataFrame) -> DataFrame:
    """The decoded messages that cannot become orders, with the reason and the raw text."""
    return decoded.where(F.col("reject_reason").isNotNull()).select(
        "msg_seq", "topic_ts", "reject_reason", F.col("value").alias("raw")
    )


def order_rejects(messages: DataFrame) -> DataFrame:
    """Messages that cannot become orders, one per ``msg_seq``."""
    return rejected(decode_messages(messages, ("id", "create_time"))).dropDuplicates(["msg_seq"])


def _distinct_orders(messages: DataFrame, *extra: str, where: Column | None = None) -> DataFrame:
    """Valid orders, one row per ``msg_seq``: ``msg_seq, create_date, create_hour, amount``
    plus ``extra`` fields.

    Accepts raw topic messages (``msg_seq, topic_ts, value``), which are decoded and
    de-duplicated, or the order table (``ORDER_TABLE_COLUMNS``), which already holds one
    decoded row per message; on a ``create_date``-partitioned order table a one-day
    report reads a single partition. ``where`` is applied before de-duplication.
    """
    if "value" not in messages.columns:
        orders = messages.select("msg_seq", "create_date", "create_hour", F.col("total_amount").alias("amount"), *extra)
        return orders if where is None else orders.where(where)
    fields = tuple(dict.fromkeys(("id", "create_time", "total_amount", *extra)))
    orders = valid_orders(messages, fields).select("msg_seq", "create_date", "create_hour", "amount", *extra)
    if where is not None:
        orders = orders.where(where)
    return orders.distinct()  # copies are whole, and few narrow columns are left


def order_amount_total(messages: DataFrame, day: str) -> DataFrame:
    """``(create_date, total_amount)`` for ``day``; 0.0 when there is no order."""
    day = validate_day(day)
    orders = _distinct_orders(messages, where=F.col("create_date") == F.lit(day))
    return orders.agg(F.sum("amount").alias("s")).select(
        F.lit(day).alias("create_date"), F.coalesce(F.col("s").cast("double"), F.lit(0.0)).alias("total_amount")
    )


def order_amount_hourly(messages: DataFrame, day: str) -> DataFrame:
    """``(create_hour, total_amount)`` for the hours of ``day`` with orders."""
    day = validate_day(day)
    orders = _distinct_orders(messages, where=F.col("create_date") == F.lit(day))
    return orders.groupBy("create_hour").agg(F.sum("amount").cast("double").alias("total_amount"))


def order_amount_day_over_day(messages: DataFrame, day: str) -> DataFrame:
    """``(hour, today, yesterday)`` hourly revenue of ``day`` and the calendar day before."""
    yesterday = previous_day(day)
    orders = _distinct_orders(messages, where=F.col("create_date").isin(day, yesterday))
    is_today = F.col("create_date") == F.lit(day)
    has_today = F.count_if(is_today) > 0
    has_yesterday = F.count_if(~is_today) > 0
    return orders.groupBy(F.col("create_hour").alias("hour")).agg(
        F.when(has_today, F.coalesce(F.sum(F.when(is_today, F.col("amount"))), F.lit(0))).cast("double").alias("today"),
        F.when(has_yesterday, F.coalesce(F.sum(F.when(~is_today, F.col("amount"))), F.lit(0)))
        .cast("double")
        .alias("yesterday"),
    )


def order_daily_summary(messages: DataFrame) -> DataFrame:
    """``(create_date, orders, order_ids, buyers, total_amount)`` per creation day."""
    orders = _distinct_orders(messages, "id", "user_id")
    return orders.groupBy("create_date").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("id").alias("order_ids"),
        F.count_distinct("user_id").alias("buyers"),
        F.sum("amount").cast("double").alias("total_amount"),
    )


def order_amount_by_area(messages: DataFrame) -> DataFrame:
    """``(create_date, area, orders, total_amount)``; null area is its own group."""
    orders = _distinct_orders(messages, "area")
    return orders.groupBy("create_date", "area").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("amount").cast("double").alias("total_amount"),
    )


def payment_way_share(messages: DataFrame) -> DataFrame:
    """``(create_date, payment_way, orders, total_amount, share)`` of each day's revenue."""
    orders = _distinct_orders(messages, "payment_way")
    per_way = orders.groupBy("create_date", "payment_way").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("_amount")
    )
    # The day total is a window over the per-way sums (one row per way and day).
    day_total = F.sum("_amount").over(Window.partitionBy("create_date"))
    return per_way.select("*", day_total.alias("_day")).select(
        "create_date",
        "payment_way",
        "orders",
        F.col("_amount").cast("double").alias("total_amount"),
        F.coalesce(
            F.try_divide(F.col("_amount").cast("double"), F.nullif(F.col("_day").cast("double"), F.lit(0.0))),
            F.lit(0.0),
        ).alias("share"),
    )


def first_order_flag(messages: DataFrame) -> DataFrame:
    """``(msg_seq, id, user_id, create_time, is_first)``: one first order per buyer.

    The first order is the earliest ``create_time``, ties to the smallest ``msg_seq``.
    It is found with a partial aggregation per buyer (a hot buyer pre-aggregates on the
    map side) and marked by joining the first messages' ``msg_seq`` back on ``msg_seq``,
    a unique key, so no buyer's orders ever meet in one task. The decoded orders are
    written once, so the topic is parsed once.
    """
    orders = materialize(
        valid_orders(messages, ("id", "create_time", "user_id"))
        .where(F.col("user_id").isNotNull())
        .select("msg_seq", "id", "user_id", "create_time")
        .dropDuplicates(["msg_seq"])
    )
    firsts = orders.groupBy("user_id").agg(F.min(F.struct("create_time", "msg_seq"))["msg_seq"].alias("msg_seq"))
    marked = orders.join(firsts.select("msg_seq", F.lit(True).alias("_first")), "msg_seq", "left")
    return marked.select(
        "msg_seq", "id", "user_id", "create_time", F.coalesce(F.col("_first"), F.lit(False)).alias("is_first")
    )


def order_duplicate_ids(messages: DataFrame) -> DataFrame:
    """``(id, messages, first_seq, last_seq)`` for ids carried by two or more messages."""
    decoded = decode_messages(messages, ("id",))
    with_id = decoded.where(F.col("is_object") & F.col("id").isNotNull() & (F.col("id") != F.lit("")))
    return (
        with_id.groupBy("id")
        .agg(
            F.count_distinct("msg_seq").alias("messages"),
            F.min("msg_seq").alias("first_seq"),
            F.max("msg_seq").alias("last_seq"),
        )
        .where(F.col("messages") >= 2)
    )


def order_amount_quantiles(messages: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """``(create_date, orders, p50, p90, p99)`` from a mergeable quantile sketch per day.

    ``percentile_approx`` with ``accuracy`` A keeps the rank error under n / A.
    """
    orders = _distinct_orders(messages, where=F.col("amount").isNotNull())
    q = F.percentile_approx(F.col("amount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return orders.groupBy("create_date").agg(F.count(F.lit(1)).alias("orders"), q.alias("_q")).select(
        "create_date", "orders", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def hourly_revenue(messages: DataFrame) -> DataFrame:
    """``(create_date, create_hour, orders, total_amount)`` over valid distinct messages."""
    orders = _distinct_orders(messages)
    return orders.groupBy("create_date", "create_hour").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("amount").cast("double").alias("total_amount")
    )


def buyers_by_day(messages: DataFrame) -> DataFrame:
    """Distinct ``(day, user_id)`` of valid orders with a user."""
    orders = valid_orders(messages, ("id", "create_time", "user_id"))
    return orders.where(F.col("user_id").isNotNull()).select(F.col("create_date").alias("day"), "user_id").distinct()
