"""Words of product names, with Chinese words learned from the names themselves.

Chinese is written without spaces. A string of two to four Han characters is taken for a word if it
is frequent, if it occurs much more often than its parts would together by chance, and if no longer
string around it takes over most of its occurrences.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplytics.operators.sales import day_rows, typed_sales
from shoplytics.session import materialize

MAX_CHARS = 4
MIN_NAMES = 5
MIN_LIFT = 3
_HAN_RUN = r"(\p{IsHan}+)"
_OTHER_WORD = r"([\p{L}\p{N}&&[^\p{IsHan}]]+)"


def _runs(name: Column) -> Column:
    return F.regexp_extract_all(name, F.lit(_HAN_RUN), 1)


def _strings(run: Column, longest: int) -> Column:
    """``{at, text}``: all strings of up to ``longest`` characters in a run of Han characters."""
    starts = F.sequence(F.lit(1), F.char_length(run))

    def from_start(at: Column) -> Column:
        sizes = F.sequence(F.lit(1), F.least(F.lit(longest), F.char_length(run) - at + 1))
        return F.transform(sizes, lambda n: F.struct(at.alias("at"), F.substr(run, at, n).alias("text")))

    return F.flatten(F.transform(starts, from_start))


def chinese_words(names: DataFrame, min_names: int = MIN_NAMES, min_lift: int = MIN_LIFT) -> DataFrame:
    """``(word)``: the Chinese words of two to four characters found in ``names(name)``.

    A word stands in at least ``min_names`` distinct names, and for each split in two in ``min_lift``
    times as many as chance would give. No string of one more character has over half of its names.
    """
    distinct = materialize(names.where("name is not null").select("name").distinct())
    found = F.array_distinct(F.flatten(F.transform(_runs(F.col("name")), lambda r: F.transform(_strings(r, MAX_CHARS + 1), lambda s: s["text"]))))
    counts = materialize(distinct.select(F.explode(found).alias("text")).groupBy("text").agg(F.count("*").alias("n")))
    size = F.char_length("text")
    longer = counts.where(size > 2).select("n", F.explode(F.array(F.expr("left(text, char_length(text) - 1)"), F.expr("right(text, char_length(text) - 1)"))).alias("text"))
    around = longer.groupBy("text").agg(F.max("n").alias("around"))
    frequent = counts.where(size.between(2, MAX_CHARS) & (F.col("n") >= min_names)).join(around, "text", "left")
    candidates = frequent.where("around is null or 2 * around <= n").select("text", "n")
    cut = F.explode(F.sequence(F.lit(1), size - 1)).alias("cut")
    splits = candidates.select("text", "n", cut).select(
        "text", "n", F.expr("left(text, cut)").alias("a"), F.expr("right(text, char_length(text) - cut)").alias("b")
    )
    parts = splits.join(counts.select(F.col("text").alias("a"), F.col("n").alias("n_a")), "a")
    parts = parts.join(counts.select(F.col("text").alias("b"), F.col("n").alias("n_b")), "b")
    wide = "decimal(38,0)"
    by_chance = F.lit(min_lift).cast(wide) * (F.col("n_a").cast("decimal(18,0)") * F.col("n_b").cast("decimal(18,0)"))
    enough = F.col("n").cast("decimal(18,0)") * F.lit(distinct.count()).cast("decimal(18,0)") >= by_chance
    return parts.groupBy(F.col("text").alias("word")).agg(F.min(enough).alias("is_word")).where("is_word").select("word")


def name_words(names: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """``(name, words)`` of each distinct non-null name in ``names(name)``, with ``vocabulary(word)``.

    The words are all Chinese words in the name, overlapping ones too; the Han characters that none
    of them covers; and the runs of other letters or digits. They are distinct and in lower case.
    """
    distinct = names.where("name is not null").select("name").distinct()
    runs = distinct.select("name", F.posexplode(_runs(F.col("name"))).alias("run", "han"))
    strings = runs.select("name", "run", F.explode(_strings(F.col("han"), MAX_CHARS)).alias("s")).select("name", "run", "s.*")
    found = strings.where(F.char_length("text") > 1).join(vocabulary.withColumnRenamed("word", "text"), "text")
    singles = strings.where(F.char_length("text") == 1)
    # A name is short, so its words and characters fit one row.
    places = found.unionByName(singles).groupBy("name", "run").agg(F.collect_set(F.struct("at", "text")).alias("places"))
    longer = F.filter("places", lambda p: F.char_length(p["text"]) > 1)

    def free(p: Column) -> Column:
        covered = F.exists(longer, lambda w: (w["at"] <= p["at"]) & (p["at"] < w["at"] + F.char_length(w["text"])))
        return (F.char_length(p["text"]) > 1) | ~covered

    kept = places.select("name", F.transform(F.filter("places", free), lambda p: p["text"]).alias("words"))
    chinese = kept.groupBy("name").agg(F.flatten(F.collect_list("words")).alias("chinese"))
    others = F.regexp_extract_all(F.lower("name"), F.lit(_OTHER_WORD), 1)
    none = F.array().cast("array<string>")
    return distinct.join(chinese, "name", "left").select(
        "name", F.array_distinct(F.concat(F.transform(F.coalesce("chinese", none), F.lower), others)).alias("words")
    )


def product_words(sales: DataFrame, vocabulary: DataFrame | None = None) -> DataFrame:
    """``(sku_id, word)``: the distinct words of each product's names; learns the ``vocabulary`` if not given."""
    products = materialize(sales.where("sku_name is not null").select("sku_id", F.col("sku_name").alias("name")).distinct())
    vocabulary = chinese_words(products) if vocabulary is None else vocabulary
    return products.join(name_words(products, vocabulary), "name").select("sku_id", F.explode("words").alias("word")).distinct()


def search_by_words(sales: DataFrame, day: str, keyword: str, vocabulary: DataFrame) -> DataFrame:
    """Typed sale rows of ``day`` whose product name has every word of ``keyword``.

    Both are cut into words with the same ``vocabulary``, so a word of several characters matches
    whole. A keyword without words matches nothing.
    """
    rows = day_rows(sales, day).where("sku_name is not null")
    asked = name_words(sales.sparkSession.createDataFrame([(keyword,)], "name string"), vocabulary).first()
    wanted = F.array(*map(F.lit, asked.words)) if asked and asked.words else None
    if wanted is None:
        return typed_sales(rows.where(F.lit(False)))
    words = name_words(rows.select(F.col("sku_name").alias("name")), vocabulary)
    hits = words.where(F.size(F.array_except(wanted, "words")) == 0).select(F.col("name").alias("sku_name"))
    return typed_sales(rows.join(hits, "sku_name", "left_semi"))
