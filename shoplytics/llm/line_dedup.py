"""Corpus-wide line deduplication by a deletion-neighbourhood join.

A line goes when an earlier one, by ``(doc_id, line number)``, has the same words or is one
edit away: one word replaced, inserted or left out. Lines one edit apart become equal when
the right word is deleted from one or both of them, so each line emits the hashes of all its
one-word deletions and lines meet where hashes are equal. Lines of up to three words must be
equal, as one word is too much of them.

Most lines have no neighbour at all. One edit cannot touch both halves of a line, so only lines
that share a first or last part with a different line emit deletions. No pair is lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.session import materialize_and_release as materialize

# Lines with fewer words must be equal.
MIN_NEAR_WORDS = 4
_BLANKS = " \t\r\x0b\x0c"


def _lines(docs: DataFrame) -> DataFrame:
    """``(doc_id, line, text)`` of all lines with a word, trimmed."""
    lines = docs.where("doc_id is not null").select("doc_id", F.posexplode(F.split("text", "\n")).alias("line", "text"))
    return lines.withColumn("text", F.btrim("text", F.lit(_BLANKS))).where("text <> ''")


def _parts(text: Column, min_near_words: int) -> Column:
    """Hashes of the first and last words of a line; empty for one that must be equal.

    As many words as the largest power of two that fits twice. Where a line with one word less
    takes fewer, those parts are hashed as well, so that the two lines have a size in common.
    """
    n = F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit(""))) + 1

    def size(words: Column) -> Column:
        return F.call_function("shiftleft", F.lit(1), F.length(F.bin(F.floor(words / 2))) - 1)

    def part(end: int, words: Column) -> Column:
        return F.xxhash64(F.lit(end), F.call_function("substring_index", text, F.lit(" "), size(words) * end))

    shorter = F.greatest(n - 1, F.lit(min_near_words))
    return F.when(n < min_near_words, F.array().cast("array<bigint>")).otherwise(
        F.array_distinct(F.array(*(part(end, words) for end in (1, -1) for words in (n, shorter))))
    )


def _distinct_lines(docs: DataFrame, min_near_words: int) -> DataFrame:
    """``(doc_id, line, parts)``: the earliest place of each distinct line, with its parts' hashes."""
    place = F.struct("doc_id", "line", _parts(F.col("text"), min_near_words).alias("parts"))
    # Two hashes, as among very many lines some differ and share one by chance.
    hashes = (F.xxhash64("text").alias("hash"), F.xxhash64(F.lit(1), "text").alias("other_hash"))
    return _lines(docs).select(*hashes, place.alias("place")).groupBy("hash", "other_hash").agg(F.min("place").alias("place")).select("place.*")


def _with_shared_part(distinct: DataFrame) -> DataFrame:
    """Places of the lines that share a first or last part with a different line."""
    parts = distinct.select("doc_id", "line", F.explode("parts").alias("part"))
    shared = parts.groupBy("part").count().where("count > 1")
    return parts.join(shared, "part", "left_semi").select("doc_id", "line").distinct()


def _deletions(lines: DataFrame) -> DataFrame:
    """``(key, cut, place)``: a hash of each line without word ``cut``, and of it whole (``cut`` -1).

    A hash is the XOR over words of ``hash(word, position)``; words after the deleted one move
    up, so running XORs give every deletion in constant time.
    """
    words = lines.select("place", F.posexplode("words").alias("cut", "word")).select(
        "place", "cut", F.xxhash64("word", "cut").alias("here"), F.xxhash64("word", F.col("cut") - 1).alias("moved")
    )
    line = Window.partitionBy("place")
    before = line.orderBy("cut").rowsBetween(Window.unboundedPreceding, -1)
    after = line.orderBy("cut").rowsBetween(Window.unboundedPreceding, 0)
    left = F.coalesce(F.bit_xor("here").over(before), F.lit(0))
    right = F.bit_xor("moved").over(line).bitwiseXOR(F.bit_xor("moved").over(after))
    cuts = words.select(left.bitwiseXOR(right).alias("key"), "cut", "place")
    whole = words.groupBy("place").agg(F.bit_xor("here").alias("key")).select("key", F.lit(-1).alias("cut"), "place")
    return cuts.unionByName(whole)


def _without(words: Column, cut: Column) -> Column:
    return F.when(cut < 0, words).otherwise(
        F.concat(F.slice(words, 1, F.greatest(cut, F.lit(0))), F.slice(words, F.greatest(cut, F.lit(0)) + 2, F.size(words)))
    )


def _near_repeats(docs: DataFrame, distinct: DataFrame) -> DataFrame:
    """Places of distinct lines that have an earlier line one edit away."""
    wanted = _with_shared_part(distinct).groupBy("doc_id").agg(F.collect_list("line").alias("wanted"))
    texts = docs.select("doc_id", "text").join(wanted, "doc_id").select("doc_id", "wanted", F.split("text", "\n").alias("lines"))
    picked = F.transform("wanted", lambda i: F.struct(i.alias("line"), F.get("lines", i).alias("text")))
    lines = materialize(
        texts.select("doc_id", F.explode(picked).alias("l")).select(
            F.struct("doc_id", "l.line").alias("place"), F.split(F.btrim("l.text", F.lit(_BLANKS)), " ").alias("words")
        )
    )
    # Dealt out by line first, so that its words are not shuffled one by one.
    cuts = _deletions(lines.repartition("place"))
    shared = cuts.groupBy("key").count().where("count > 1")
    met = materialize(cuts.join(shared, "key", "left_semi"))

    # Lines equal without the same word differ in that word alone, so one earliest line per
    # hash and position stands for all of them; a whole line pairs with any deletion equal to it.
    shorter, longer = met.where("cut < 0"), met.where("cut >= 0")
    replaced = longer.groupBy("key", "cut").agg(F.min("place").alias("earlier")).withColumn("earlier_cut", F.col("cut"))
    left_out = shorter.groupBy("key").agg(F.min("place").alias("earlier")).withColumn("earlier_cut", F.lit(-1))
    first_longer = longer.groupBy("key").agg(F.min(F.struct("place", "cut")).alias("first"))
    inserted = first_longer.select("key", F.col("first.place").alias("earlier"), F.col("first.cut").alias("earlier_cut"))
    pairs = (
        longer.join(replaced, ["key", "cut"])
        .unionByName(longer.join(left_out, "key"))
        .unionByName(shorter.join(inserted, "key"))
        .where(F.col("earlier") < F.col("place"))
    )
    earlier = lines.select(F.col("place").alias("earlier"), F.col("words").alias("earlier_words"))
    verified = pairs.join(lines, "place").join(earlier, "earlier").where(
        _without(F.col("words"), F.col("cut")) == _without(F.col("earlier_words"), F.col("earlier_cut"))
    )
    return verified.select("place.doc_id", "place.line").distinct()


def deduplicate(docs: DataFrame, min_near_words: int = MIN_NEAR_WORDS) -> DataFrame:
    """Keep only the earliest of equal and nearly equal lines over all of ``docs(doc_id, text, ...)``.

    Words are what single spaces separate; blanks around a line do not count. Lines of at least
    ``min_near_words`` words also go when an earlier line, kept or not, is one word edit away.
    Blank lines stay. Returns all columns of ``docs`` with the remaining lines as ``text``, and
    ``dropped_lines`` in place of any column of that name. Null texts stay null; a document may end up empty. Rows with a null
    ``doc_id`` have no place in the order and stay as they are; rows that share a ``doc_id``
    are read as one document, repeated.
    """
    distinct = materialize(_distinct_lines(docs, min_near_words))
    first = distinct.join(_near_repeats(docs, distinct), ["doc_id", "line"], "left_anti")
    kept = first.groupBy("doc_id").agg(F.collect_list("line").alias("kept"))
    # The document travels as one column, so that its columns may have any names. It is split afterwards.
    whole = docs.select("doc_id", F.struct(*docs.columns).alias("doc"))
    numbers = F.sequence(F.lit(0), F.size("lines") - 1)
    blank = F.filter(numbers, lambda i: F.btrim(F.get("lines", i), F.lit(_BLANKS)) == "")
    stay = F.when(F.col("doc_id").isNull(), numbers).otherwise(
        F.array_sort(F.concat(blank, F.coalesce("kept", F.array().cast("array<int>"))))
    )
    split = whole.join(kept, "doc_id", "left").withColumn("lines", F.split("doc.text", "\n"))
    marked = split.withColumn("stay", F.when(F.isnotnull("lines"), stay))
    text = F.array_join(F.transform("stay", lambda i: F.get("lines", i)), "\n")
    return marked.select(
        *(text.alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns if c != "dropped_lines"),
        F.coalesce(F.size("lines") - F.size("stay"), F.lit(0)).alias("dropped_lines"),
    )
