"""Quality rules with risk-controlled thresholds.

Each rule rejects documents in which some share (symbols, capitals, repetition, ...) is above
a cutoff. A cutoff may only be used for a stratum of documents, here a language, if labelled
good documents prove that it rejects few of them: the exact binomial test must refute that
its false rejection rate exceeds the allowed one.

Cutoffs are tested from the loosest on and testing stops at the first failure, which needs no
correction (fixed-sequence testing); strata and rules are corrected for by Bonferroni. With
probability ``confidence`` no stratum loses more than ``max_false_rejection`` of its good
documents. Of the proven cutoffs, the one that best tells bad from good is used.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.session import materialize

WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
SYMBOLS = "#*$%&|<>"
CUTOFFS = (0.02, 0.05, 0.1, 0.15, 0.2, 0.3, 0.4, 0.5, 0.75, 1.0)
MAX_FALSE_REJECTION = 0.05
CONFIDENCE = 0.95
_SPACES = " \t\n\x0b\f\r"

# What each rule looks at: the quotient of two columns of `text_counts`.
RULES = {
    "symbols": ("n_symbols", "n_words"),
    "exclamations": ("n_exclamations", "n_words"),
    "capitals": ("n_capitals", "word_chars"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
}


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _count(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def _pairs(hashes: Column, gap: int) -> Column:
    """Hashes of runs twice as long, from hashes of runs of ``gap`` words."""
    joined = F.zip_with(hashes, F.slice(hashes, gap + 1, F.size(hashes)), lambda a, b: F.xxhash64(a, b))
    return F.slice(joined, 1, F.greatest(F.size(hashes) - gap, F.lit(0)))


def _repeated_words(words: Column) -> Column:
    """Words inside any run of eight words that the text has twice or more."""

    def covered(runs: Column) -> Column:
        placed = F.array_sort(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        again = _let(
            placed,
            lambda s: F.filter(
                s, lambda x, k: (x["h"] == F.get(s, k - 1)["h"]) | F.coalesce(x["h"] == F.get(s, k + 1)["h"], F.lit(False))
            ),
        )
        starts = F.array_sort(F.transform(again, lambda x: x["i"]))
        # A run covers up to where the next one starts.
        return _let(
            starts,
            lambda s: F.aggregate(
                F.transform(s, lambda a, k: F.least(F.coalesce(F.get(s, k + 1) - a, F.lit(WINDOW_WORDS)), F.lit(WINDOW_WORDS))),
                F.lit(0),
                lambda total, n: total + n,
            ),
        )

    single = F.transform(words, lambda w: F.xxhash64(w))
    runs = _let(single, lambda a: _let(_pairs(a, 1), lambda b: _let(_pairs(b, 2), lambda c: _pairs(c, 4))))
    return _let(runs, lambda r: F.when(F.size(F.array_distinct(r)) < F.size(r), covered(r)).otherwise(0))


def text_counts(docs: DataFrame) -> DataFrame:
    """Counts over each whole text of ``docs(doc_id, text, lang)``; a null text counts as empty.

    Words are separated by ASCII white space. ``n_dup_lines`` are lines with a word that equal
    an earlier one; ``n_repeat_words`` are words in eight-word runs that occur again.
    """
    text = F.coalesce("text", F.lit(""))
    split = docs.select("doc_id", "lang", text.alias("text")).withColumn(
        "words", F.array_remove(F.split("text", "[ \t-\r]+"), "")
    )
    lines = F.filter(F.split("text", "\n"), lambda x: F.btrim(x, F.lit(_SPACES)) != "")
    n_lines = _let(lines, lambda x: F.struct(F.size(x).alias("all"), F.size(F.array_distinct(x)).alias("distinct")))
    counted = split.select(
        "doc_id",
        "lang",
        F.size("words").alias("n_words"),
        F.length(F.translate("text", _SPACES, "")).alias("word_chars"),
        _count(F.col("text"), SYMBOLS).alias("n_symbols"),
        _count(F.col("text"), "!").alias("n_exclamations"),
        _count(F.col("text"), string.ascii_uppercase).alias("n_capitals"),
        n_lines.alias("lines"),
        _repeated_words(F.col("words")).alias("n_repeat_words"),
    )
    longs = ("n_words", "word_chars", "n_symbols", "n_exclamations", "n_capitals", "n_repeat_words")
    return counted.select(
        "doc_id",
        "lang",
        *(F.col(c).cast("long").alias(c) for c in longs),
        F.col("lines.all").cast("long").alias("n_lines"),
        (F.col("lines.all") - F.col("lines.distinct")).cast("long").alias("n_dup_lines"),
    )


def _share(rule: str) -> Column:
    return F.coalesce(F.try_divide(*RULES[rule]), F.lit(0.0))


def _log_tail(n: Column, k: Column, rate: float) -> Column:
    """Logarithm of the probability of at most ``k`` events in ``n`` trials at ``rate``.

    Sums the terms from the ``k``-th down, so large ``n`` do not underflow.
    """
    down = F.when(k > 0, F.sequence(k, F.lit(1).cast("long"), F.lit(-1).cast("long"))).otherwise(F.array().cast("array<bigint>"))
    choose = F.aggregate(down, F.lit(0.0), lambda s, i: s + F.log((n - i + 1) / i))
    terms = F.aggregate(
        down,
        F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("sum")),
        lambda s, i: _let(
            s["term"] * i / (n - i + 1) * ((1 - rate) / rate), lambda t: F.struct(t.alias("term"), (s["sum"] + t).alias("sum"))
        ),
        lambda s: s["sum"],
    )
    return choose + k * F.log(F.lit(rate)) + (n - k) * F.log(F.lit(1 - rate)) + F.log(terms)


def proven_cutoffs(
    counts: DataFrame,
    labels: DataFrame,
    max_false_rejection: float = MAX_FALSE_REJECTION,
    confidence: float = CONFIDENCE,
) -> DataFrame:
    """``(stratum, rule, cutoff)`` for each rule that may be used in a stratum.

    ``labels(doc_id, quality)`` marks good documents with 1 and bad ones with 0; other labels do
    not count, and a document with both is bad.
    """
    known = labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    shares = F.explode(F.array(*(F.struct(F.lit(rule).alias("rule"), _share(rule).alias("share")) for rule in RULES)))
    measured = counts.where("n_words > 0").join(known, "doc_id").select(F.coalesce("lang", F.lit("")).alias("stratum"), "quality", shares.alias("r"))
    totals = measured.select("stratum", "quality", "r.*", F.explode(F.array(*map(F.lit, CUTOFFS))).alias("cutoff"))
    good, rejected = F.col("quality") == 1, F.col("share") > F.col("cutoff")
    tests = materialize(
        totals.groupBy("stratum", "rule", "cutoff").agg(
            F.count_if(good).alias("good"),
            F.count_if(good & rejected).alias("good_lost"),
            F.count_if(~good & rejected).alias("bad_caught"),
        )
    )
    rate = max_false_rejection / len(RULES)
    n_tests = max(tests.select("stratum").distinct().count(), 1) * len(RULES)
    passes = (F.col("good_lost") < F.col("good") * rate) & (
        _log_tail(F.col("good"), F.col("good_lost"), rate) <= math.log((1 - confidence) / n_tests)
    )
    looser = Window.partitionBy("stratum", "rule").orderBy(F.desc("cutoff")).rowsBetween(Window.unboundedPreceding, 0)
    proven = tests.withColumn("passes", passes).withColumn("proven", F.min("passes").over(looser)).where("proven and bad_caught > good_lost")
    return proven.groupBy("stratum", "rule").agg(
        F.max_by("cutoff", F.struct(F.col("bad_caught") - F.col("good_lost"), "cutoff")).alias("cutoff")
    )


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Decide which of ``docs(doc_id, text, lang)`` to keep, with cutoffs proven on ``labels``.

    ``base_failed`` marks texts under 20 words or with over 30 % of their words in repeated
    runs; they are never kept. Others are kept unless a proven rule of their language rejects
    them, so without labels all of them are. Null texts have no words and fail. Returns one row
    per input row: ``doc_id``, the counts, ``base_failed``, ``kept`` and ``failed_rules``.
    """
    counts = materialize(text_counts(docs))
    # At most one row per language and rule.
    cutoffs = proven_cutoffs(counts, labels).orderBy("stratum", "rule").collect()
    stratum = F.coalesce("lang", F.lit(""))
    failed = [
        F.when((stratum == c["stratum"]) & (_share(c["rule"]) > c["cutoff"]), F.lit(c["rule"]))
        for c in cutoffs
    ]
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    judged = counts.withColumn("base_failed", base_failed).withColumn(
        "failed_rules", F.array_compact(F.array(*failed)) if failed else F.array().cast("array<string>")
    )
    return judged.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~F.col("base_failed") & (F.size("failed_rules") == 0)).alias("kept"),
        "failed_rules",
    )
