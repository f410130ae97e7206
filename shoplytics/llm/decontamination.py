"""Benchmark decontamination with a distributed positional inverted index.

An item matches a document at a shift when the item's words stand in the document at their
own positions plus that shift. Any match of a window of consecutive words contains the
window's rarest words, so only these words' postings ``(word, document, position)`` are
stored. Lists are intersected after subtracting the word's position in the item, and the few
shifts left are compared with the document word by word.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.session import materialize

WINDOW_WORDS = 13
# Everything in ASCII but digits and letters separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# The most distinct item words sent to every task; beyond it Spark plans a shuffled join.
BROADCAST_WORDS = 200_000
# Places of items in so many words of a document are compared in one row.
STRETCH_WORDS = 20_000


def words(text: Column) -> Column:
    """The words of a text in order, with A to Z in lower case; null has none."""
    lower = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(F.array_remove(F.split(lower, SEPARATORS), ""), F.array().cast("array<string>"))


def _passages(items: DataFrame) -> DataFrame:
    """``(passage, words)``: each distinct word sequence once, however many items repeat it."""
    distinct = items.select(words(F.col("text")).alias("words")).where(F.size("words") > 0).distinct()
    return materialize(distinct.withColumn("passage", F.monotonically_increasing_id()))


def _rarest(passages: DataFrame, frequency: DataFrame, window: int, lists: int) -> DataFrame:
    """``(word, passage, at, needed)``: each window's ``lists`` rarest word positions.

    ``needed`` is how many of them any match of the passage has at one shift.
    """
    size = F.least(F.lit(window), F.size("words"))
    spans = passages.withColumn("size", size).withColumn(
        "first", F.explode(F.sequence(F.lit(0), F.size("words") - F.col("size")))
    )
    terms = spans.select(
        "passage", "first", "size", F.posexplode(F.slice("words", F.col("first") + 1, F.col("size"))).alias("i", "word")
    )
    by_rarity = Window.partitionBy("passage", "first").orderBy("n", "word", "i")
    return (
        terms.join(frequency, "word")
        .withColumn("nth", F.row_number().over(by_rarity))
        .where(F.col("nth") <= lists)
        .select("word", "passage", (F.col("first") + F.col("i")).alias("at"), F.least(F.lit(lists), "size").alias("needed"))
        .distinct()
    )


def _passage_matches(docs: DataFrame, passages: DataFrame, window: int, slack: int) -> DataFrame:
    """``(doc_id, passage, shift, phrases, near)`` as described in ``item_matches``."""
    # With slack the rarest word alone may be displaced, so nothing else is required of a shift.
    lists = 1 if slack else 2
    vocabulary = passages.select(F.explode("words").alias("word")).distinct()
    small = vocabulary.count() <= BROADCAST_WORDS
    bounded = F.broadcast if small else (lambda df: df)

    terms = docs.select("doc_id", F.posexplode(words(F.col("text"))).alias("pos", "word"))
    seen = terms.select("word").join(bounded(vocabulary), "word", "left_semi").groupBy("word").agg(F.count("*").alias("n"))
    # A word that no document has makes its windows impossible, so it is the rarest of all.
    frequency = vocabulary.join(seen, "word", "left").select("word", F.coalesce("n", F.lit(0)).alias("n"))
    anchors = materialize(_rarest(passages, frequency, window, lists))
    postings = materialize(terms.join(bounded(anchors.select("word").distinct()), "word", "left_semi"))

    shifts = (
        postings.join(anchors, "word")
        .groupBy("doc_id", "passage", (F.col("pos") - F.col("at")).alias("shift"))
        .agg(F.count("*").alias("found"), F.min("needed").alias("needed"))
        .where("found >= needed")
    )
    return _compare(docs, passages, shifts, window, slack)


def _compare(docs: DataFrame, passages: DataFrame, shifts: DataFrame, window: int, slack: int) -> DataFrame:
    """Compare the words of each passage with the document's at the given shifts."""
    sizes = passages.select("passage", F.size("words").alias("n"))
    # The places of one stretch of a document travel together, so a common passage in a long
    # document fills no single row.
    wanted = materialize(
        shifts.join(sizes, "passage")
        .groupBy("doc_id", F.floor(F.col("shift") / STRETCH_WORDS).alias("stretch"))
        .agg(F.collect_list(F.struct("passage", "shift", "n")).alias("shifts"))
        .drop("stretch")
    )
    # The part of the document beside the passage, from `slack` words before it to `slack` after.
    texts = docs.join(wanted, "doc_id").select("doc_id", "shifts", words(F.col("text")).alias("doc_words"))

    def beside(s: Column) -> Column:
        first = F.greatest(s["shift"] - slack, F.lit(0))
        length = F.greatest(s["shift"] + s["n"] + slack - first, F.lit(0))
        return F.struct(s["passage"], s["shift"], first.alias("first"), F.slice("doc_words", first + 1, length).alias("around"))

    places = texts.select("doc_id", F.explode(F.transform("shifts", beside)).alias("s")).select("doc_id", "s.*")
    pairs = places.join(passages, "passage").withColumn("size", F.least(F.lit(window), F.size("words")))
    starts = F.sequence(F.lit(0), F.size("words") - F.col("size"))

    def same(i: Column) -> Column:
        at = F.col("shift") + i - F.col("first")
        return (at >= 0) & (F.slice("around", F.greatest(at, F.lit(0)) + 1, F.col("size")) == F.slice("words", i + 1, F.col("size")))

    def holds(i: Column) -> Column:
        first = F.col("shift") + i - slack - F.col("first")
        length = F.col("size") + 2 * slack + F.least(first, F.lit(0))
        near = F.slice("around", F.greatest(first, F.lit(0)) + 1, F.greatest(length, F.lit(0)))
        return F.size(F.array_except(F.slice("words", i + 1, F.col("size")), near)) == 0

    def span(i: Column) -> Column:
        return F.struct((F.col("shift") + i).alias("start"), (F.col("shift") + i + F.col("size")).alias("stop"))

    near = F.filter(starts, lambda i: holds(i) & ~same(i)) if slack else F.array().cast("array<int>")
    return pairs.select(
        "doc_id", "passage", "shift", F.transform(F.filter(starts, same), span).alias("phrases"), F.transform(near, span).alias("near")
    ).where((F.size("phrases") > 0) | (F.size("near") > 0))


def _items_of(items: DataFrame, passages: DataFrame) -> DataFrame:
    """``(passage, item_id)``: the distinct items that have each passage."""
    return items.select("item_id", words(F.col("text")).alias("words")).join(passages, "words").select("passage", "item_id").distinct()


def item_matches(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS, slack: int = 0) -> DataFrame:
    """Find windows of ``window`` consecutive words of ``items(item_id, text)`` in ``docs(doc_id, text)``.

    An item with fewer words is one window; one without words matches nothing. Returns
    ``doc_id, item_id, shift, phrases, near``: ``phrases`` lists the ``{start, stop}`` word
    ranges of the document that equal a window. With ``slack`` above zero, ``near`` lists the
    ranges that hold all words of a window in any order within ``slack`` words of their
    places; otherwise it is empty. Items may repeat rows, texts and ids, and lack an id; null
    texts have no words. Documents need distinct ids.
    """
    passages = _passages(items)
    return _passage_matches(docs, passages, window, slack).join(_items_of(items, passages), "passage").select(
        "doc_id", "item_id", "shift", "phrases", "near"
    )


def _covered(spans: Column) -> Column:
    """How many positions the ``{start, stop}`` ranges cover together."""
    return F.aggregate(
        F.array_sort(spans),
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("reach")),
        lambda done, s: F.struct(
            (done["n"] + F.greatest(s["stop"] - F.greatest(s["start"], done["reach"]), F.lit(0))).alias("n"),
            F.greatest(done["reach"], s["stop"]).alias("reach"),
        ),
        lambda done: done["n"].cast("long"),
    )


def contamination(
    docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS, percent: int = 5, slack: int = 0
) -> DataFrame:
    """How much of each of ``docs(doc_id, text)`` stands word for word in ``items(item_id, text)``.

    Returns one row per document: ``n_words``; ``n_hit``, its words inside a matching window;
    ``n_items``, the items matched; ``items_sha256``, the SHA-256 of their ids sorted as
    strings and comma-joined; ``contaminated``: at least ``percent`` of its words are hit; and
    ``near_items``, the sorted ids of items that occur with up to ``slack`` words moved, put in
    or left out around them, but in no place word for word.

    Repeated items count once; words of an item without id are hit, but it is not listed. Null
    and empty texts have no words and are clean, as are all documents when ``items`` is empty.
    Documents need distinct ids. Other columns are ignored.
    """
    passages = _passages(items)
    found = _passage_matches(docs, passages, window, slack)
    found = materialize(found.select("doc_id", "passage", "phrases")) if slack else found.select("doc_id", "passage", "phrases")
    spans = found.select("doc_id", F.explode("phrases").alias("span")).distinct()
    covered = spans.groupBy("doc_id").agg(_covered(F.collect_list("span")).alias("n_hit"))
    exact = found.groupBy("doc_id", "passage").agg(F.max(F.size("phrases") > 0).alias("exact"))
    named = exact.join(_items_of(items, passages).where("item_id is not null"), "passage")
    per_item = named.groupBy("doc_id", F.col("item_id").cast("string").alias("id")).agg(F.max("exact").alias("exact"))
    listed = per_item.groupBy("doc_id").agg(
        F.array_sort(F.collect_list(F.when(F.col("exact"), F.col("id")))).alias("ids"),
        F.array_sort(F.collect_list(F.when(~F.col("exact"), F.col("id")))).alias("near"),
    )
    sized = docs.select("doc_id", F.size(words(F.col("text"))).cast("long").alias("n_words"))
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    none = F.array().cast("array<string>")
    ids = F.coalesce("ids", none)
    return sized.join(covered.join(listed, "doc_id", "full"), "doc_id", "left").select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size(ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(ids, ",").cast("binary"), 256).alias("items_sha256"),
        ((n_hit > 0) & (n_hit * 100 >= F.col("n_words") * percent)).alias("contaminated"),
        F.coalesce("near", none).alias("near_items"),
    )
