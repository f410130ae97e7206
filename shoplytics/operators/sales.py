"""Warehouse daily sales: typing, keyword search, facets, shares, pages and rankings.

The warehouse table stores most measures as text. Typed reads trim the text and yield
null for anything that is not a number. Keyword search is a token match: the product
name's tokens must include every token of the keyword (see ``functions.text``).

A search is always for one day, so the ``dt`` predicate is applied first and reaches
the Parquet scan (row-group statistics, or partition pruning on a ``dt``-partitioned
serving table).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.functions.text import has_all_tokens, keyword_tokens, tokens
from shoplytics.functions.time import validate_day
from shoplytics.functions.values import MONEY, MONEY_SUM, share_percent, trimmed_decimal, trimmed_int
from shoplytics.operators.ranking import page, top_k_per_group, top_rows, with_global_position
from shoplytics.session import materialize, materialize_in_tasks

SALE_COLUMNS = (
    "user_id", "sku_id", "user_gender", "user_age", "user_level", "sku_price", "sku_name",
    "sku_tm_id", "sku_category1_id", "sku_category2_id", "sku_category3_id",
    "sku_category1_name", "sku_category2_name", "sku_category3_name", "spu_id", "sku_num",
    "order_count", "order_amount", "dt",
)

AGE_BANDS = ("under_20", "20_to_30", "over_30")


def typed_sales(sales: DataFrame, *keep: str) -> DataFrame:
    """Sale rows with ``user_age`` int, ``sku_price``/``order_amount`` decimal(18,2) and
    ``order_count`` bigint read from trimmed text; other columns as stored.

    Columns that are already typed (the exported serving table) and those named in ``keep``
    are kept as they are.
    """
    text = {f.name for f in sales.schema.fields if f.dataType.typeName() == "string"}
    typed = {
        "user_age": trimmed_int(F.col("user_age"), "int"),
        "sku_price": trimmed_decimal(F.col("sku_price"), MONEY),
        "order_count": trimmed_int(F.col("order_count"), "bigint"),
        "order_amount": trimmed_decimal(F.col("order_amount"), MONEY),
    }
    columns = [(typed[c] if c in typed and c in text else F.col(c)).alias(c) for c in SALE_COLUMNS]
    return sales.select(*keep, *columns)


def with_tokens(typed: DataFrame) -> DataFrame:
    """Add ``name_tokens`` and ``category_tokens`` (category names 1, 2, 3 concatenated)."""
    return typed.select(
        "*",
        tokens(F.col("sku_name")).alias("name_tokens"),
        F.concat(
            tokens(F.col("sku_category1_name")),
            tokens(F.col("sku_category2_name")),
            tokens(F.col("sku_category3_name")),
        ).alias("category_tokens"),
    )


def day_rows(sales: DataFrame, day: str) -> DataFrame:
    """Rows of one day; the predicate is pushed to the scan."""
    return sales.where(F.col("dt") == F.lit(validate_day(day)))


def name_matches(sales: DataFrame, keyword: str) -> Column:
    """Predicate: the product name holds every token of ``keyword``.

    On the exported serving table the stored ``name_tokens`` answer it directly; on the
    warehouse table the name is tokenised (after a cheap substring pre-test).
    """
    if "name_tokens" in sales.columns:
        wanted = keyword_tokens(keyword)
        stored = F.col("name_tokens")
        return (
            F.col("sku_name").isNotNull()
            & (F.size(wanted) > 0)
            & F.forall(wanted, lambda t: F.array_contains(stored, t))
        )
    return has_all_tokens(F.col("sku_name"), keyword)


def name_tokens_of(sales: DataFrame) -> Column:
    """Tokens of the product name: stored ones when the table has them, else computed."""
    return F.col("name_tokens") if "name_tokens" in sales.columns else tokens(F.col("sku_name"))


def search_hits(sales: DataFrame, day: str, keyword: str) -> DataFrame:
    """Rows of ``day`` whose name holds every token of ``keyword`` (repeats included)."""
    return day_rows(sales, day).where(name_matches(sales, keyword))


def sale_search(sales: DataFrame, day: str, keyword: str) -> DataFrame:
    """Typed hit rows."""
    return typed_sales(search_hits(sales, day, keyword))


def sale_hit_count(sales: DataFrame, day: str, keyword: str) -> DataFrame:
    """``(dt, keyword, hits)``; one row, 0 when nothing matches."""
    hits = search_hits(sales, day, keyword)
    return hits.agg(F.count(F.lit(1)).alias("hits")).select(
        F.lit(day).alias("dt"), F.lit(keyword).alias("keyword"), "hits"
    )


def _check_column(sales: DataFrame, column: str) -> None:
    if column not in sales.columns:
        raise ValueError(f"unknown column {column!r}")


def sale_facet(sales: DataFrame, day: str, keyword: str, column: str) -> DataFrame:
    """``(value, hits)`` per distinct non-null stored value of ``column`` among the hits."""
    _check_column(sales, column)
    hits = search_hits(sales, day, keyword)
    return (
        hits.where(F.col(column).isNotNull())
        .groupBy(F.col(column).cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("hits"))
    )


def sale_facet_topn(sales: DataFrame, day: str, keyword: str, column: str, n: int) -> DataFrame:
    """``(rank, value, hits)``: the ``n`` largest facet buckets, ties by value."""
    if n <= 0:
        raise ValueError("n must be positive")
    buckets = sale_facet(sales, day, keyword, column)
    top = top_rows(buckets, [F.desc("hits"), F.asc("value")], n, "rank")
    return top.select(F.col("rank").cast("int"), "value", "hits")


def _shares(hits: DataFrame, options: list[tuple[str, Column]]) -> DataFrame:
    """One row per option: ``share_percent`` of hits meeting its condition over all hits."""
    counts = hits.agg(
        F.count(F.lit(1)).alias("_total"), *[F.count_if(cond).alias(f"_n{i}") for i, (_, cond) in enumerate(options)]
    )
    stacked = F.array(
        *[F.struct(F.lit(i).alias("i"), F.lit(name).alias("option"), F.col(f"_n{i}").alias("n")) for i, (name, _) in enumerate(options)]
    )
    return counts.select(F.inline(stacked), "_total").select(
        "option", share_percent(F.col("n"), F.col("_total")).alias("share")
    )


def sale_gender_share(sales: DataFrame, day: str, keyword: str) -> DataFrame:
    """``(option, share)`` for ``male`` then ``female``; the denominator is all hits."""
    hits = search_hits(sales, day, keyword)
    g = F.col("user_gender")
    return _shares(hits, [("male", g == F.lit("M")), ("female", g == F.lit("F"))])


def age_band(age: Column) -> Column:
    """``under_20`` (< 20), ``20_to_30`` (inclusive) or ``over_30`` (> 30); null otherwise."""
    return F.when(age < 20, "under_20").when(age <= 30, "20_to_30").when(age > 30, "over_30")


def sale_age_share(sales: DataFrame, day: str, keyword: str) -> DataFrame:
    """``(option, share)`` for the three age bands, always all three."""
    hits = search_hits(sales, day, keyword)
    band = age_band(trimmed_int(F.col("user_age")))
    return _shares(hits, [(b, band == F.lit(b)) for b in AGE_BANDS])


def sale_age_gender_matrix(sales: DataFrame, day: str, keyword: str) -> DataFrame:
    """``(gender, band, hits)``: hits by stored gender (``unknown`` for null) and age band."""
    hits = search_hits(sales, day, keyword)
    return hits.groupBy(
        F.coalesce(F.col("user_gender"), F.lit("unknown")).alias("gender"),
        F.coalesce(age_band(trimmed_int(F.col("user_age"))), F.lit("unknown")).alias("band"),
    ).agg(F.count(F.lit(1)).alias("hits"))


def _table_order(first: tuple[str, ...]) -> list[Column]:
    rest = [c for c in SALE_COLUMNS if c not in first]
    return [F.col(c).asc_nulls_first() for c in (*first, *rest)]


def sale_page(sales: DataFrame, day: str, keyword: str, page_no: int, size: int) -> DataFrame:
    """Page ``page_no`` (1-based) of ``size`` typed hits; ``pos`` is the 1-based position among all.

    Hits are ordered by user, product, then the remaining columns, all as stored: typing comes
    after the order, so measures kept as text sort as text, as in ``term_lookup``."""
    if page_no < 1:
        raise ValueError("page numbers start at 1")
    if size <= 0:
        raise ValueError("page size must be positive")
    hits = search_hits(sales, day, keyword).select(*SALE_COLUMNS)
    rows = page(hits, _table_order(("user_id", "sku_id")), (page_no - 1) * size, size, "pos", 1)
    return typed_sales(rows, "pos").select("pos", *SALE_COLUMNS)


def in_page_order(sales: DataFrame) -> DataFrame:
    """Warehouse rows spread and sorted by day and then as ``sale_page`` lists them, to be stored so."""
    order = _table_order(("dt", "user_id", "sku_id"))
    return sales.repartitionByRange(*order).sortWithinPartitions(*order)


def exported_page(exported: DataFrame, day: str, keyword: str, page_no: int, size: int) -> DataFrame:
    """``sale_page`` from the exported sale table, whose files hold each day in page order.

    The hits of each file are counted, from the name's tokens alone, which gives the position of its
    first hit. Then only the files that the page lies in are read, one or two of them as a rule.
    """
    if page_no < 1 or size <= 0:
        raise ValueError("page numbers start at 1 and page size must be positive")
    hits = search_hits(exported, day, keyword).select(
        F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row"), *SALE_COLUMNS
    )
    start, chosen, skipped, seen = (page_no - 1) * size, [], 0, 0
    for file in hits.groupBy("_file").count().orderBy("_file").collect():  # a row per file of one day
        if seen + file["count"] <= start:
            skipped = seen + file["count"]
        elif seen < start + size:
            chosen.append(file["_file"])
        seen += file["count"]
    rows = hits.where(F.col("_file").isin(chosen))
    return page(rows, [F.col("_file"), F.col("_row")], start - min(skipped, start), size, "pos", 1 + min(skipped, start)).select("pos", *SALE_COLUMNS)


def term_lookup(sales: DataFrame, column: str, value: str, start: int, size: int) -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly, positions ``start .. start+size-1``
    (0-based) in order of day, user, product and the remaining columns."""
    _check_column(sales, column)
    if start < 0 or size <= 0:
        raise ValueError("start must be >= 0 and size > 0")
    matches = sales.where(F.col(column) == F.lit(value)).select(*SALE_COLUMNS)
    return page(matches, _table_order(("dt", "user_id", "sku_id")), start, size, "pos", 0).select(
        "pos", *SALE_COLUMNS
    )


def sale_search_ranked(sales: DataFrame, day: str, keyword: str, k1: float = 1.2, b: float = 0.75) -> DataFrame:
    """Hits ranked by BM25 relevance of the product name to the keyword.

    The corpus is the day's rows with a name. One aggregation over the corpus, exploded
    by query token, yields ``N``, the mean length and each token's document frequency
    (a handful of rows, one per distinct keyword token). Hits are scored with column
    expressions, rounded to six decimals, and numbered with a distributed global rank.
    """
    corpus = day_rows(sales, day).where(F.col("sku_name").isNotNull())
    query = F.array_distinct(keyword_tokens(keyword))
    docs = corpus.select(name_tokens_of(sales).alias("_t"))
    per_term = docs.select(
        "_t", F.explode(query).alias("term")
    ).groupBy("term").agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.sum(F.size("_t")).alias("total_len"),
        F.count_if(F.array_contains(F.col("_t"), F.col("term"))).alias("df"),
    )
    stats = per_term.select(
        "term",
        (F.col("total_len") / F.col("n_docs")).alias("avgdl"),
        F.log(F.lit(1.0) + (F.col("n_docs") - F.col("df") + F.lit(0.5)) / (F.col("df") + F.lit(0.5))).alias("idf"),
    )
    # Keyword tokens are few (bounded by the keyword), so the lookup map is tiny.
    lookup = stats.agg(F.map_from_entries(F.collect_list(F.struct("term", F.struct("idf", "avgdl")))).alias("m"))
    hits = search_hits(sales, day, keyword).select(*SALE_COLUMNS, name_tokens_of(sales).alias("_t"))
    # ``lookup`` is one row holding one entry per distinct keyword token: a fixed bound.
    hits = hits.withColumn("_one", F.lit(1)).join(F.broadcast(lookup.withColumn("_one", F.lit(1))), "_one")
    m = F.col("m")

    def term_score(acc: Column, term: Column) -> Column:
        tf = F.size(F.filter(F.col("_t"), lambda x: x == term)).cast("double")
        dl = F.size(F.col("_t")).cast("double")
        s = m[term]
        part = s["idf"] * tf * F.lit(k1 + 1.0) / (tf + F.lit(k1) * (F.lit(1.0 - b) + F.lit(b) * dl / s["avgdl"]))
        return acc + part

    scored = hits.select(
        "*", F.round(F.aggregate(query, F.lit(0.0), term_score), 6).alias("score")
    )
    ranked = with_global_position(scored, [F.desc("score"), *_table_order(("user_id", "sku_id"))], "rank")
    return ranked.select("rank", "score", "user_id", "sku_id", "sku_name", "order_amount")


def sale_report_detail(sales: DataFrame, day: str, keyword: str, page_no: int, size: int) -> DataFrame:
    """The sale detail report: total hits, gender and age shares, and one page of rows.

    Returns one row ``(total, stat, detail)``: ``stat`` holds two groups of options and
    ``detail`` the requested page as an array of row structs.
    """
    hits = search_hits(sales, day, keyword)
    g = F.col("user_gender")
    band = age_band(trimmed_int(F.col("user_age")))
    counts = hits.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(g == "M").alias("m"),
        F.count_if(g == "F").alias("f"),
        *[F.count_if(band == F.lit(x)).alias(x) for x in AGE_BANDS],
    )

    def opt(name: str, col: str) -> Column:
        return F.struct(F.lit(name).alias("name"), share_percent(F.col(col), F.col("total")).alias("value"))

    stat = F.array(
        F.struct(F.lit("gender").alias("title"), F.array(opt("male", "m"), opt("female", "f")).alias("options")),
        F.struct(F.lit("age").alias("title"), F.array(*[opt(x, x) for x in AGE_BANDS]).alias("options")),
    )
    detail_rows = sale_page(sales, day, keyword, page_no, size)
    # A page holds at most ``size`` rows, so gathering it into one array is bounded.
    detail = detail_rows.agg(F.sort_array(F.collect_list(F.struct(*detail_rows.columns))).alias("detail"))
    return counts.select("total", stat.alias("stat"), detail.scalar().alias("detail"))


def _measures(sales: DataFrame) -> DataFrame:
    return typed_sales(sales)


def sale_daily_summary(sales: DataFrame) -> DataFrame:
    """``(dt, sale_rows, buyers, skus, units, orders, amount)`` per day."""
    t = _measures(sales)
    return t.groupBy("dt").agg(
        F.count(F.lit(1)).alias("sale_rows"),
        F.count_distinct("user_id").alias("buyers"),
        F.count_distinct("sku_id").alias("skus"),
        F.sum("sku_num").cast("bigint").alias("units"),
        F.sum("order_count").cast("bigint").alias("orders"),
        F.sum("order_amount").cast(MONEY_SUM).alias("amount"),
    )


def buyer_spend_summary(sales: DataFrame) -> DataFrame:
    """``(user_id, days, skus, units, amount, first_dt, last_dt)`` per buyer over all days."""
    t = _measures(sales)
    return t.groupBy("user_id").agg(
        F.count_distinct("dt").alias("days"),
        F.count_distinct("sku_id").alias("skus"),
        F.sum("sku_num").cast("bigint").alias("units"),
        F.sum("order_amount").cast(MONEY_SUM).alias("amount"),
        F.min("dt").alias("first_dt"),
        F.max("dt").alias("last_dt"),
    )


def sale_keyword_trend(sales: DataFrame, keyword: str) -> DataFrame:
    """``(dt, hits, buyers, amount)`` for a keyword across all days with a match."""
    hits = sales.where(name_matches(sales, keyword))
    return hits.groupBy("dt").agg(
        F.count(F.lit(1)).alias("hits"),
        F.count_distinct("user_id").alias("buyers"),
        F.sum(trimmed_decimal(F.col("order_amount"))).cast(MONEY_SUM).alias("amount"),
    )


def category_sales_rollup(sales: DataFrame) -> DataFrame:
    """Daily amount and units rolled up over the three category levels.

    ``rollup`` computes all four levels in one aggregation (one shuffle); ``grouping_id``
    tells a rolled-up null from a stored null id.
    """
    t = _measures(sales)
    agg = t.rollup("dt", "sku_category1_id", "sku_category2_id", "sku_category3_id").agg(
        F.sum("order_amount").cast(MONEY_SUM).alias("amount"),
        F.sum("sku_num").cast("bigint").alias("units"),
        F.grouping_id().alias("_gid"),
    )
    level = (
        F.when(F.col("_gid") == 0, 3).when(F.col("_gid") == 1, 2).when(F.col("_gid") == 3, 1).when(F.col("_gid") == 7, 0)
    )
    return agg.where(F.col("_gid") < 15).select(
        "dt",
        level.cast("int").alias("level"),
        F.col("sku_category1_id").alias("category1_id"),
        F.col("sku_category2_id").alias("category2_id"),
        F.col("sku_category3_id").alias("category3_id"),
        "amount",
        "units",
    )


def brand_topn(sales: DataFrame, n: int = 10) -> DataFrame:
    """``(dt, rank, sku_tm_id, amount)``: the ``n`` brands with the largest daily amount."""
    t = _measures(sales).where(F.col("sku_tm_id").isNotNull())
    per_brand = t.groupBy("dt", "sku_tm_id").agg(F.sum("order_amount").cast(MONEY_SUM).alias("amount"))
    top = top_k_per_group(per_brand, ["dt"], [F.desc_nulls_last("amount"), F.asc("sku_tm_id")], n)
    return top.select("dt", "rank", "sku_tm_id", "amount")


def sku_topn(sales: DataFrame, n: int = 10) -> DataFrame:
    """``(dt, rank, sku_id, units, buyers)``: the ``n`` products with most daily units."""
    per_sku = sales.groupBy("dt", "sku_id").agg(
        F.sum("sku_num").cast("bigint").alias("units"), F.count_distinct("user_id").alias("buyers")
    )
    top = top_k_per_group(per_sku, ["dt"], [F.desc_nulls_last("units"), F.asc("sku_id")], n)
    return top.select("dt", "rank", "sku_id", "units", "buyers")


def category_day_over_day(sales: DataFrame) -> DataFrame:
    """``(dt, category1_id, amount, prev_amount)``: top-level category amount beside the
    previous calendar day's amount (null when that day has no row for the category)."""
    t = _measures(sales)
    daily = t.groupBy("dt", F.col("sku_category1_id").alias("category1_id")).agg(
        F.sum("order_amount").cast(MONEY_SUM).alias("amount")
    )
    # The previous calendar day's amount: a range frame of exactly one day back over the
    # daily rows of each category (one row per day), so gaps in the days give null.
    day_number = F.unix_date(F.to_date("dt"))
    previous = Window.partitionBy("category1_id").orderBy(day_number).rangeBetween(-1, -1)
    return daily.select("dt", "category1_id", "amount", F.max("amount").over(previous).alias("prev_amount"))


def sale_distinct_buyers_approx(sales: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """``(dt, category1_id, buyers)`` from a HyperLogLog++ sketch per group."""
    return sales.groupBy("dt", F.col("sku_category1_id").alias("category1_id")).agg(
        F.approx_count_distinct("user_id", relative_error).cast("bigint").alias("buyers")
    )


PAIRS_PER_TASK = 2_000_000


def also_bought(sales: DataFrame, n: int = 5, block: int = 200) -> DataFrame:
    """``(sku_id, rank, other_sku_id, buyers, share)``: the ``n`` products that most buyers of a
    product bought as well, on any day.

    Each pair is counted once, in one direction, and combined before it is shuffled. A buyer of
    more than ``block`` products is spread over several join keys, so that no task has to pair all
    of them. The number of tasks follows from the pairs, about ``PAIRS_PER_TASK`` to each, as these take
    far more memory than the purchases they come from. Meanwhile products go by numbers in the order of
    their ids, which are smaller and faster to compare.
    """
    bought = materialize(sales.select("user_id", "sku_id").distinct())
    totals = bought.groupBy("sku_id").agg(F.count(F.lit(1)).alias("_all"))
    products = materialize(totals.sort("sku_id").withColumn("sku", F.monotonically_increasing_id()))
    sizes = bought.groupBy("user_id").agg(F.count(F.lit(1)).alias("_size"))
    tasks = (sizes.agg(F.sum(F.col("_size") * F.col("_size"))).first()[0] or 0) // (2 * PAIRS_PER_TASK) + 1
    blocks = sizes.select("user_id", F.ceil(F.col("_size") / F.lit(block)).cast("int").alias("_blocks"))
    sized = bought.join(products, "sku_id").select("user_id", "sku").join(blocks, "user_id")
    left = sized.select("user_id", "sku", F.pmod(F.xxhash64("sku"), F.col("_blocks")).cast("int").alias("_block"))
    right = sized.select(
        "user_id", F.col("sku").alias("other"), F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)).alias("_block")
    )
    pairs = (
        left.join(right, ["user_id", "_block"])
        .where(F.col("sku") < F.col("other"))
        .groupBy("sku", "other")
        .agg(F.count(F.lit(1)).alias("buyers"))
    )
    one, other = F.col("sku"), F.col("other")
    directions = F.array(F.struct(one.alias("sku"), other.alias("other")), F.struct(other.alias("sku"), one.alias("other")))
    both = pairs.select("buyers", F.inline(directions))
    top = materialize_in_tasks(top_k_per_group(both, ["sku"], [F.desc("buyers"), F.asc("other")], n), tasks)
    others = products.select(F.col("sku").alias("other"), F.col("sku_id").alias("other_sku_id"))
    return top.join(products, "sku").join(others, "other").select(
        "sku_id", "rank", "other_sku_id", "buyers", (F.col("buyers") / F.col("_all")).alias("share")
    )


def sku_demand_forecast(sales: DataFrame, days: int = 7, memory: float = 0.9) -> DataFrame:
    """Units of each product expected on the next day, and on each of the last ``days`` days as they
    would have been forecast then: ``dt, sku_id, forecast, units``.

    The forecast is the mean of the product's units on all days since its first row, days without a
    sale included, where each day weighs ``memory`` times as much as the one after it. Only days before
    ``dt`` enter it. ``units`` is what was sold, null for the coming day. A product has a row from the
    day after its first one on; a table without rows gives none.
    """
    day = F.unix_date(F.col("dt").cast("date"))
    sold = materialize(sales.groupBy("sku_id", day.alias("day")).agg(F.coalesce(F.sum("sku_num"), F.lit(0)).alias("units")))
    last = sold.agg(F.max("day")).first()[0]
    if last is None:
        return sold.select(F.lit("").alias("dt"), "sku_id", F.lit(0.0).alias("forecast"), "units")
    targets = F.sequence(F.greatest(F.col("day") + 1, F.lit(last - days + 1)), F.lit(last + 1))
    past = sold.select("sku_id", "day", "units", F.explode(targets).alias("target"))
    sums = past.groupBy("sku_id", "target").agg(
        F.sum(F.col("units") * F.pow(F.lit(memory), F.col("target") - F.col("day") - 1)).alias("weighted"),
        (F.col("target") - F.min("day")).alias("age"),
    )
    weights = (1 - F.pow(F.lit(memory), F.col("age"))) / (1 - memory)
    actual = sold.withColumnRenamed("day", "target")
    units = F.when(F.col("target") <= last, F.coalesce("units", F.lit(0)))
    return sums.join(actual, ["sku_id", "target"], "left").select(
        F.date_from_unix_date("target").cast("string").alias("dt"),
        "sku_id",
        F.greatest(F.col("weighted") / weights, F.lit(0.0)).alias("forecast"),
        units.alias("units"),
    )
