"""How far the sources of a language differ in their words, and by which words.

Each source is compared with all others of its language over the terms that the language keeps.
Most sources lack most terms, so pairs are added up by rows in Gustavson's manner: a source goes
through its own terms, finds in an index by term which peers have them, and scatters the
differences into one dense accumulator with a cell for each peer. No pair of postings is written
out. Terms that only one side or neither has are not in that sum; they follow from the sources'
zero baselines, and as few distinct counts are common, from a short list for each source.

The terms of a language are dealt out in blocks, whose accumulators are then added.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.session import materialize

MIN_DOCS = 10
TOP_TERMS = 10
# Postings of a block: as many as it writes pairs of sources, within these bounds.
BLOCK_POSTINGS = (100_000, 2_000_000)
# Sources whose accumulators one task fills.
STRIPE_SOURCES = 1_000
# Distinct terms counted in a task before they are passed on.
HELD_TERMS = 300_000
# The most groups sent to every task; beyond it Spark plans a shuffled join.
BROADCAST_GROUPS = 100_000
_SCALE = 1_000_000_000

# ASCII letters in lower case and all bytes of other characters; the rest separates terms.
_TERM_BYTES = bytes(ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(128)) + bytes(range(128, 256))


def _count_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Occurrences of each term, and documents with it, in what one task has read."""

    def rows() -> pd.DataFrame:
        found = [(*group, term, n, docs[term]) for group, (total, docs) in seen.items() for term, n in total.items()]
        return pd.DataFrame(found, columns=["lang", "source", "term", "n", "docs"])

    seen: dict[tuple[str, str], tuple[Counter, Counter]] = {}
    held = 0
    for batch in batches:
        for lang, source, text in zip(batch["lang"], batch["source"], batch["text"], strict=True):
            terms = text.translate(_TERM_BYTES).split()
            total, docs = seen.setdefault((lang, source), (Counter(), Counter()))
            held -= len(total)
            total.update(terms)
            docs.update(set(terms))
            held += len(total)
            if held > HELD_TERMS:
                yield rows()
                seen, held = {}, 0
    yield rows()


def kept_terms(docs: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """``(lang, source, term, n, lang_n, first)``: occurrences of each kept term in each group.

    ``lang_n`` are those in the whole language, and ``first`` marks one row of each of its terms.
    """
    partial = docs.select("lang", "source", F.col("text").cast("binary")).mapInPandas(
        _count_terms, "lang string, source string, term binary, n long, docs long"
    )
    # One shuffle by term serves both the groups' sums and the languages'.
    by_term = partial.withColumn("term", F.col("term").cast("string")).repartition("lang", "term")
    counted = by_term.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    term = Window.partitionBy("lang", "term")
    whole = counted.select(
        *("lang", "source", "term", "n"),
        F.sum("docs").over(term).alias("lang_docs"),
        F.sum("n").over(term).alias("lang_n"),
        (F.min("source").over(term) == F.col("source")).alias("first"),
    )
    return whole.where(F.col("lang_docs") >= min_docs).drop("lang_docs")


def _share(count: Column, total: Column, terms: Column) -> Column:
    """A term's smoothed share of a group in billionths, from 1 on; exact for any counts."""
    whole = (total + 2 * terms).cast("decimal(20,0)")
    wanted = F.lit(_SCALE).cast("decimal(10,0)") * (count + 2).cast("decimal(20,0)")
    # Without terms there is no share to take.
    return F.when(whole > 0, 1 + F.call_function("div", wanted, whole)).otherwise(F.lit(1)).cast("long")


def _difference(p, q):
    return (p - q) ** 2 // (p + q)


def add_up(zero: np.ndarray, source: np.ndarray, term: np.ndarray, share: np.ndarray, rows) -> Iterator[np.ndarray]:
    """The summed differences between each source of ``rows`` and every source, over some terms.

    ``zero[s]`` is the share of a term that source ``s`` lacks. ``source``, ``term`` (numbered from
    0 on) and ``share`` list the terms that the sources have.
    """
    n_terms = term.max(initial=-1) + 1
    order = np.argsort(term, kind="stable")
    peers, peer_shares = source[order], share[order]
    starts = np.searchsorted(term[order], np.arange(n_terms + 1))
    order = np.argsort(source, kind="stable")
    terms, shares = term[order], share[order]
    ends = np.searchsorted(source[order], np.arange(len(zero) + 1))
    # Few distinct shares are common, so each source's terms are a short list of shares here.
    distinct, times = np.unique((source.astype(np.int64) << 32) + share, return_counts=True)
    owner, value = distinct >> 32, distinct & 0xFFFFFFFF
    for row in rows:
        base = zero[row]
        neither = _difference(base, zero)
        total = n_terms * neither
        mine = owner == row
        for own, n in zip(value[mine], times[mine], strict=True):  # terms as if no peer had them
            total += n * (_difference(own, zero) - neither)
        np.add.at(total, owner, times * (_difference(base, value) - neither[owner]))  # and the other way round
        # Terms that both have: go through the index and put right what was added for them above.
        own_terms, own_shares = terms[ends[row] : ends[row + 1]], shares[ends[row] : ends[row + 1]]
        length = starts[own_terms + 1] - starts[own_terms]
        place = np.arange(length.sum()) + np.repeat(starts[own_terms] - np.cumsum(length) + length, length)
        peer, theirs, ours = peers[place], peer_shares[place], np.repeat(own_shares, length)
        both = _difference(ours, theirs) - _difference(ours, zero[peer]) - _difference(base, theirs) + neither[peer]
        np.add.at(total, peer, both)
        yield total


def _compare_block(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """Differences between the sources of one stripe and all others over one block of terms."""
    lang, _, stripe, stripes = key
    groups = rows[rows["term"].isna()].sort_values("source")
    names, zero = groups["source"].to_numpy(), groups["share"].to_numpy()
    postings = rows[rows["term"].notna()]
    term, _ = pd.factorize(postings["term"])
    source = np.searchsorted(names, postings["source"].to_numpy())
    numbers = range(stripe, len(names), stripes)
    totals = list(add_up(zero, source, term, postings["share"].to_numpy(), numbers))
    return pd.DataFrame({
        "lang": lang,
        "source": np.repeat(names[stripe::stripes], len(names)),
        "item": np.tile(names, len(numbers)),
        "value": np.concatenate(totals) if totals else np.zeros(0, np.int64),
    })


def _pairs(groups: DataFrame, postings: DataFrame) -> DataFrame:
    """``(lang, source, item, value)`` for each two sources of a language."""
    pick = F.explode(F.sequence(F.lit(0), F.col("stripes") - 1)).alias("stripe")
    terms = postings.select(
        "lang", F.pmod(F.xxhash64("term"), F.col("blocks")).alias("block"), pick, "stripes", "source", "term", "share"
    )
    sources = groups.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block")).select(
        "lang", "block", pick, "stripes", "source", F.lit(None).cast("string").alias("term"), F.col("zero").alias("share")
    )
    blocks = terms.unionByName(sources).groupBy("lang", "block", "stripe", "stripes")
    summed = blocks.applyInPandas(_compare_block, "lang string, source string, item string, value long")
    return summed.where("source <> item").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def divergence(docs: DataFrame, min_docs: int = MIN_DOCS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Compare the sources of ``docs(text, lang, source)`` within each language.

    A language keeps the terms that at least ``min_docs`` of its documents have. Returns
    ``lang, source, part, item, value, rank``. Part ``pair`` holds every other source of the
    language, the most different first. Part ``term`` holds the ``top_terms`` kept terms that most
    set the source apart from its whole language by being more frequent. Equal values rank by item.

    Null texts, languages and sources count as empty ones. A source without kept terms is compared
    by its even shares, and where the language keeps no term all differences are 0; a language of
    one source has no pairs. An empty table gives no rows. Repeated rows count as documents each.
    """
    docs = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    kept = materialize(kept_terms(docs, min_docs))
    langs = kept.groupBy("lang").agg(
        F.count_if("first").alias("terms"), F.sum("n").alias("lang_total"), F.count("*").alias("postings")
    )
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    known = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    known = known.na.fill(0, ["total", "terms", "lang_total", "postings"])
    n_sources = F.count("*").over(Window.partitionBy("lang"))
    smallest, largest = BLOCK_POSTINGS
    groups = materialize(
        known.select(
            "*",
            _share(F.lit(0), F.col("total"), F.col("terms")).alias("zero"),
            F.ceil((F.col("postings") + 1) / F.least(F.greatest(n_sources * n_sources, F.lit(smallest)), F.lit(largest))).alias("blocks"),
            F.ceil(n_sources / STRIPE_SOURCES).cast("int").alias("stripes"),
        )
    )
    small = groups.count() <= BROADCAST_GROUPS
    postings = kept.join(F.broadcast(groups) if small else groups, ["lang", "source"]).select(
        *("lang", "source", "term", "blocks", "stripes"),
        _share(F.col("n"), F.col("total"), F.col("terms")).alias("share"),
        _share(F.col("lang_n"), F.col("lang_total"), F.col("terms")).alias("lang_share"),
    )
    more = F.col("share") - F.col("lang_share")
    terms = postings.where(more > 0).select(
        "lang", "source", F.col("term").alias("item"), F.call_function("div", more * more, F.col("share") + F.col("lang_share")).alias("value")
    )
    ranked = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    pairs = _pairs(groups, postings).select("lang", "source", F.lit("pair").alias("part"), "item", "value", ranked)
    top = terms.select("lang", "source", F.lit("term").alias("part"), "item", "value", ranked).where(F.col("rank") <= top_terms)
    return pairs.unionByName(top)
