"""Named warehouse-sales jobs reading ``sale_daycount`` from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplytics.operators import classify, sales, words
from shoplytics.plans.common import DEFAULT_DAY, DEFAULT_FACET, DEFAULT_KEYWORD, DEFAULT_TOP_N
from shoplytics.sources.tables import read_table


def _sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sale_daycount")


def sale_search(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """Sale rows of ``day`` whose product name holds every word of ``keyword``."""
    return sales.sale_search(_sales(spark, data_dir), day, keyword)


def sale_hit_count(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """Number of keyword hits of ``day``."""
    return sales.sale_hit_count(_sales(spark, data_dir), day, keyword)


def sale_facet(
    spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY, keyword: str = DEFAULT_KEYWORD, column: str = DEFAULT_FACET
) -> DataFrame:
    """Keyword hits of ``day`` per value of ``column``."""
    return sales.sale_facet(_sales(spark, data_dir), day, keyword, column)


def sale_facet_topn(
    spark: SparkSession,
    data_dir: str,
    day: str = DEFAULT_DAY,
    keyword: str = DEFAULT_KEYWORD,
    column: str = DEFAULT_FACET,
    n: int = DEFAULT_TOP_N,
) -> DataFrame:
    """The ``n`` most frequent values of ``column`` among the keyword hits of ``day``."""
    return sales.sale_facet_topn(_sales(spark, data_dir), day, keyword, column, n)


def sale_gender_share(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """Male and female shares of the keyword hits of ``day``."""
    return sales.sale_gender_share(_sales(spark, data_dir), day, keyword)


def sale_age_share(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """Age-band shares of the keyword hits of ``day``."""
    return sales.sale_age_share(_sales(spark, data_dir), day, keyword)


def sale_age_gender_matrix(
    spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY, keyword: str = DEFAULT_KEYWORD
) -> DataFrame:
    """Keyword hits of ``day`` by gender and age band."""
    return sales.sale_age_gender_matrix(_sales(spark, data_dir), day, keyword)


def sale_page(
    spark: SparkSession,
    data_dir: str,
    day: str = DEFAULT_DAY,
    keyword: str = DEFAULT_KEYWORD,
    page_no: int = 1,
    size: int = 10,
) -> DataFrame:
    """One page of the keyword hits of ``day`` in a stable order."""
    return sales.sale_page(_sales(spark, data_dir), day, keyword, page_no, size)


def sale_search_ranked(
    spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY, keyword: str = DEFAULT_KEYWORD
) -> DataFrame:
    """Keyword hits of ``day`` ranked by BM25 relevance."""
    return sales.sale_search_ranked(_sales(spark, data_dir), day, keyword)


def sale_detail_report(
    spark: SparkSession,
    data_dir: str,
    day: str = DEFAULT_DAY,
    keyword: str = DEFAULT_KEYWORD,
    page_no: int = 1,
    size: int = 10,
) -> DataFrame:
    """The sale detail report: total, gender and age shares, one page of rows."""
    return sales.sale_report_detail(_sales(spark, data_dir), day, keyword, page_no, size)


def term_lookup(
    spark: SparkSession,
    data_dir: str,
    column: str = DEFAULT_FACET,
    value: str = "1003",
    start: int = 0,
    size: int = 10,
) -> DataFrame:
    """Exact-value lookup on any sale column, a window from a 0-based offset."""
    return sales.term_lookup(_sales(spark, data_dir), column, value, start, size)


def sale_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-day rows, buyers, products, units, orders and amount."""
    return sales.sale_daily_summary(_sales(spark, data_dir))


def buyer_spend_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-buyer totals over all days."""
    return sales.buyer_spend_summary(_sales(spark, data_dir))


def sale_keyword_trend(spark: SparkSession, data_dir: str, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """Daily hits, buyers and amount for ``keyword`` across all days."""
    return sales.sale_keyword_trend(_sales(spark, data_dir), keyword)


def category_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily amount and units rolled up over the category levels."""
    return sales.category_sales_rollup(_sales(spark, data_dir))


def brand_topn(spark: SparkSession, data_dir: str, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Top brands by daily amount."""
    return sales.brand_topn(_sales(spark, data_dir), n)


def sku_topn(spark: SparkSession, data_dir: str, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Top products by daily units."""
    return sales.sku_topn(_sales(spark, data_dir), n)


def category_day_over_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-level category amount beside the previous day's."""
    return sales.category_day_over_day(_sales(spark, data_dir))


def sale_distinct_buyers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct buyers per day and top-level category."""
    return sales.sale_distinct_buyers_approx(_sales(spark, data_dir))


def sale_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """All warehouse sale rows with measures read from text into typed columns."""
    return sales.typed_sales(_sales(spark, data_dir))


def sale_export_rows(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Typed, tokenised rows of one day, as exported to the serving sale table."""
    return sales.with_tokens(sales.typed_sales(sales.day_rows(_sales(spark, data_dir), day)))


def gender_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted gender of buyers with a missing or unknown gender."""
    return classify.predict_gender(_sales(spark, data_dir))


def also_bought(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """For each product, the other products that most of its buyers bought as well."""
    return sales.also_bought(_sales(spark, data_dir), n)


def product_word_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words of each product's names, Chinese words learned from the names themselves."""
    return words.product_words(_sales(spark, data_dir))


def sku_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units of each product expected tomorrow, with a week of past forecasts to judge them by."""
    return sales.sku_demand_forecast(_sales(spark, data_dir))
