"""Near-duplicate documents by SimHash, with pigeonring candidate search.

A document's 64-bit fingerprint keeps, per bit, what most of its word shingles' hashes say.
Documents whose fingerprints differ in a few bits are near copies.

Pigeonring filtering (Qin and Xiao, 2018): put the bits on a ring of ``m`` segments. If two
fingerprints differ in at most ``t`` bits, then from some segment on every chain of ``l``
consecutive segments differs in at most ``l * t / m`` bits. With ``t + 1`` segments that is no
difference in the first, at most one in the first two and so on; a segment with at most ``b``
differences, cut into ``b + 1`` parts, has one equal part. Equal bits of such a chain form a
key, so candidates meet by key instead of by comparing all fingerprints.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.llm.components import connected_components
from shoplytics.session import materialize

BITS = 64
SHINGLE_WORDS = 3
MAX_BITS = 3
CHAIN = 3
# Fingerprints of one key that a task compares with each other; larger groups are parted further.
LARGEST_KEY = 10_000
_SEED = 42


def _parts(start: int, stop: int, n: int) -> list[int]:
    """Bit masks of ``n`` nearly equal parts of the bits from ``start`` to ``stop``."""
    edges = [start + (stop - start) * i // n for i in range(n + 1)]
    return [(1 << b) - (1 << a) for a, b in itertools.pairwise(edges)]


def chain_masks(max_bits: int = MAX_BITS, chain: int = CHAIN) -> list[int]:
    """Masks such that fingerprints within ``max_bits`` agree under at least one of them."""
    m = max_bits + 1
    edges = [BITS * i // m for i in range(m + 1)]
    masks = []
    for first in range(m):
        ring = [(first + step) % m for step in range(min(chain, m))]
        budgets = [(step + 1) * max_bits // m for step in range(len(ring))]
        parts = [_parts(edges[s], edges[s + 1], b + 1) for s, b in zip(ring, budgets, strict=True)]
        masks += [sum(choice) for choice in itertools.product(*parts)]
    return masks


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a whole text (UTF-8) over its word shingles, repeats included; no words: 0."""
    words = (text or b"").lower().split()  # on bytes both touch ASCII letters and spaces only
    if not words:
        return 0
    n = min(shingle_words, len(words))
    shingles = zip(*(words[i:] for i in range(n)), strict=False)
    ones, total = np.zeros(BITS, np.int64), 0
    while block := list(itertools.islice(shingles, 65536)):
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), _SEED) for s in block], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
        total += len(block)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, fingerprint)`` of ``docs(doc_id, text)``, the fingerprint as a signed integer."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prints = [fingerprint(text, shingle_words) for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "fingerprint": np.array(prints, np.int64)})

    # Ids pass as text: pandas would round large ones beside a null.
    narrow = docs.select(F.col("doc_id").cast("string"), F.col("text").cast("binary"))
    return narrow.mapInPandas(read, "doc_id string, fingerprint long").withColumn("doc_id", F.col("doc_id").cast("long"))


def _differing_bits(prints: np.ndarray, other: np.int64) -> np.ndarray:
    """Bits in which signed fingerprints differ from ``other``; counted unsigned, or the top bit is lost."""
    return np.bitwise_count((prints ^ other).view(np.uint64))


def spanning_links(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that join the same fingerprints as all pairs within ``max_bits`` would.

    Walks from each fingerprint to those not yet reached, so a group of ``n`` near copies
    gives ``n - 1`` links.
    """
    links, rest = [], prints
    while rest.size:
        waiting, rest = [rest[0]], rest[1:]
        while waiting and rest.size:
            here = waiting.pop()
            near = _differing_bits(rest, here) <= max_bits
            links += [(int(here), int(there)) for there in rest[near]]
            waiting += list(rest[near])
            rest = rest[~near]
    return links


def _link_groups(max_bits: int, largest: float):
    """Link the fingerprints of each key; a partition's rows come sorted by key.

    Gives links as ``u`` and ``v``. A key of more than ``largest`` fingerprints is passed on instead,
    one row each with the fingerprint as ``u``, its key and no ``v``.
    """

    def links_of(prints: np.ndarray) -> pd.DataFrame:
        found = np.array(spanning_links(prints, max_bits), np.int64).reshape(-1, 2)
        return pd.DataFrame({"u": found[:, 0], "v": pd.array(found[:, 1], "Int64"), "mask": 0, "key": 0})

    def passed_on(key: tuple[int, int], prints: np.ndarray) -> pd.DataFrame:
        return pd.DataFrame({"u": prints, "v": pd.array([None] * len(prints), "Int64"), "mask": key[0], "key": key[1]})

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, waiting, size = None, [], 0  # the last key may go on in the next batch, so its rows wait
        for batch in batches:
            keys, prints = batch[["mask", "key"]].to_numpy(np.int64), batch["fingerprint"].to_numpy(np.int64)
            ends = np.flatnonzero(np.any(keys[1:] != keys[:-1], axis=1)) + 1
            done = []
            for a, b in itertools.pairwise([0, *ends.tolist(), len(prints)]):
                if (here := tuple(keys[a].tolist())) != key:
                    if 1 < size <= largest:
                        done.append(links_of(np.concatenate(waiting)))
                    key, waiting, size = here, [], 0
                waiting.append(prints[a:b])
                size += b - a
                if size > largest:
                    done.append(passed_on(key, np.concatenate(waiting)))
                    waiting = []
            if done:
                yield pd.concat(done)
        if 1 < size <= largest:
            yield links_of(np.concatenate(waiting))

    return link


def _links(keyed: DataFrame, max_bits: int, largest: float) -> DataFrame:
    by_key = keyed.repartition("mask", "key").sortWithinPartitions("mask", "key")
    return by_key.mapInPandas(_link_groups(max_bits, largest), "u long, v long, mask long, key long")


def _keyed(prints: DataFrame, masks: list[int]) -> DataFrame:
    """``(mask, key, fingerprint)`` of each fingerprint under each mask."""
    under = (F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(_signed(m))).alias("key")) for i, m in enumerate(masks))
    return prints.select("fingerprint", F.explode(F.array(*under)).alias("k")).select("k.mask", "k.key", "fingerprint")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Group ``docs(doc_id, text)`` whose fingerprints are linked by at most ``max_bits`` differing bits.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 lower-case hex digits) and
    ``component_id``, the smallest ``doc_id`` reachable over links. Texts without words (null,
    empty or blank) have fingerprint zero and are linked like any other. Equal fingerprints
    are searched as one, so exact copies add no work; an empty table gives no rows. Other
    columns are ignored.
    """
    prints = materialize(fingerprints(docs, shingle_words))
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc")))
    masks = chain_masks(max_bits)
    found = materialize(_links(_keyed(distinct, masks), max_bits, LARGEST_KEY))
    # A very common key is parted further: of max_bits + 1 parts of all bits, two close fingerprints agree in one.
    common = found.where("v is null").select(F.col("u").alias("fingerprint"), "mask", "key")
    parts = F.array(*(F.lit(_signed(m)) for m in _parts(0, BITS, max_bits + 1)))
    finer = common.select("fingerprint", "mask", "key", F.posexplode(parts).alias("part", "bits")).select(
        (F.col("mask") * (max_bits + 1) + F.col("part")).alias("mask"),
        F.xxhash64("key", F.col("fingerprint").bitwiseAND(F.col("bits"))).alias("key"),
        "fingerprint",
    )
    links = found.where("v is not null").unionByName(_links(finer, max_bits, math.inf)).select("u", "v")
    labels = connected_components(links)
    groups = distinct.join(labels, distinct["fingerprint"] == labels["node"], "left").select(
        "fingerprint", "first_doc", F.coalesce("component", "fingerprint").alias("component")
    )
    smallest = groups.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    named = groups.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def _signed(mask: int) -> int:
    """A 64-bit mask as the signed integer with the same bits."""
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask
