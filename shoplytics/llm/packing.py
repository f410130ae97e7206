"""Best-fit packing: put tokenised documents into as few fixed-length sequences as possible.

Documents become pieces of at most ``capacity`` tokens. How many sequences are needed depends
only on how many pieces there are of each length, a table of at most ``capacity`` rows, so
the packing is planned on that table by minimum bin slack and then applied to all pieces by
their rank among the pieces of equal length.
"""

from __future__ import annotations

import base64
import functools
import json
import os
import zlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.session import materialize

CAPACITY = 1024
END_TOKEN = 2

# Split pattern of the byte-level vocabulary.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_PIECE_SCHEMA = (
    "doc_id string, piece int, start long, length long, ids_crc32 long, _part int, _rank long"
)
_RANK_BITS = 48  # a piece's length and rank share one sortable integer


class Vocabulary(NamedTuple):
    """A byte-level vocabulary: its definition, its rank file and the markers that are one token."""

    definition: str
    ranks: bytes
    markers: tuple[str, ...]


def read_vocabulary(folder: str, name: str = "byte_bpe_50k") -> Vocabulary:
    """The byte-level vocabulary (under 3 MB), as read on the driver.

    The rank file holds the same tokens and ids as the definition, without the markers.
    """
    with open(os.path.join(folder, f"{name}.json"), encoding="utf-8") as f:
        definition = f.read()
    with open(os.path.join(folder, f"{name}.tiktoken"), "rb") as f:
        ranks = f.read()
    return Vocabulary(definition, ranks, tuple(t["content"] for t in json.loads(definition)["added_tokens"]))


def _encoder(vocabulary: Vocabulary) -> Callable[[str], np.ndarray]:
    """Gives a text's ids as the vocabulary's definition states them.

    The encoder for rank files is six times faster. It knows no markers and fails on very long
    runs of blanks, so such texts go to the encoder that reads the definition.
    """
    import tiktoken

    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.ranks.splitlines())}
    fast = tiktoken.Encoding("byte_bpe", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})

    @functools.cache
    def full():
        import tokenizers

        return tokenizers.Tokenizer.from_str(vocabulary.definition)

    def encode(text: str) -> np.ndarray:
        if not any(marker in text for marker in vocabulary.markers):
            try:
                return fast.encode_to_numpy(text, disallowed_special=())
            except ValueError:  # the split pattern ran out of stack
                pass
        return np.array(full().encode(text, add_special_tokens=False).ids, "<u4")

    return encode


def cut(n_tokens: int, capacity: int) -> list[tuple[int, int]]:
    """``(start, length)`` of a document's pieces: full ones, after a shorter first one if need be."""
    first = n_tokens % capacity or capacity
    return [(0, first)] + [(start, capacity) for start in range(first, n_tokens, capacity)]


def token_pieces(docs: DataFrame, vocabulary: Vocabulary, capacity: int = CAPACITY, end_token: int = END_TOKEN) -> DataFrame:
    """Tokenise ``docs(doc_id, text)`` and cut each document into pieces.

    ``ids_crc32`` is the CRC-32 of a piece's ids as little-endian unsigned 32-bit integers.
    ``_part`` and ``_rank`` number the pieces of equal length within each partition. Ids are
    text here, as pandas would round large ones beside a null.
    """

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode_text, part = _encoder(vocabulary), TaskContext.get().partitionId()
        seen = [0] * (capacity + 1)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = np.append(encode_text(text or ""), end_token).astype("<u4")
                for piece, (start, length) in enumerate(cut(len(ids), capacity)):
                    crc = zlib.crc32(ids[start : start + length].tobytes())
                    rows.append((doc_id, piece, start, length, crc, part, seen[length]))
                    seen[length] += 1
            yield pd.DataFrame(
                rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", "_part", "_rank"]
            )

    return docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(encode, _PIECE_SCHEMA)


def fullest_bin(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """The fullest feasible set of lengths that includes the largest one left.

    ``counts`` maps a length to how many pieces have it. Subset sums are the bits of one
    integer: adding a piece shifts the reachable sums by its length.
    """
    largest = max(counts)
    free = capacity - largest
    reachable, steps = 1, []
    for length in sorted((n for n in counts if n <= free), reverse=True):
        left = counts[length] - (length == largest)
        for _ in range(min(left, free // length)):
            steps.append((length, reachable))
            reachable |= (reachable << length) & ((2 << free) - 1)
        if reachable >> free:
            break
    chosen, total = {largest: 1}, reachable.bit_length() - 1
    for length, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + 1
            total -= length
    return chosen


def plan_bins(counts: dict[int, int], capacity: int = CAPACITY) -> pd.DataFrame:
    """Pack ``counts`` (pieces per length) by minimum bin slack.

    A combination is reused for as many sequences as its pieces last, so the work depends on
    the number of distinct lengths, not of pieces. Each row places a run of pieces: those of
    ``length`` from rank ``first_rank`` on fill ``per_bin`` slots, from ``offset`` on, of
    consecutive sequences from ``first_bin`` on.
    """
    counts = {length: n for length, n in counts.items() if n}
    used = dict.fromkeys(counts, 0)
    runs, next_bin = [], 0
    while counts:
        chosen = fullest_bin(counts, capacity)
        times = min(counts[length] // n for length, n in chosen.items())
        offset = 0
        for length, n in chosen.items():
            runs.append((length, used[length], next_bin, n, offset))
            offset += n * length
            used[length] += n * times
            counts[length] -= n * times
            if not counts[length]:
                del counts[length]
        next_bin += times
    return pd.DataFrame(runs, columns=["length", "first_rank", "first_bin", "per_bin", "offset"]).astype("int64")


def _place(runs: pd.DataFrame):
    runs = runs.sort_values(["length", "first_rank"], ignore_index=True)
    starts = (runs["length"].to_numpy() << _RANK_BITS) + runs["first_rank"].to_numpy()

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            length, rank = batch["length"].to_numpy(), batch.pop("_rank").to_numpy()
            run = runs.iloc[np.searchsorted(starts, (length << _RANK_BITS) + rank, side="right") - 1]
            nth, slot = np.divmod(rank - run["first_rank"].to_numpy(), run["per_bin"].to_numpy())
            batch["sequence_id"] = run["first_bin"].to_numpy() + nth
            batch["offset"] = run["offset"].to_numpy() + slot * length
            yield batch

    return place


def pack(docs: DataFrame, vocabulary: Vocabulary, capacity: int = CAPACITY, end_token: int = END_TOKEN) -> DataFrame:
    """Pack ``docs(doc_id, text)`` into sequences of at most ``capacity`` tokens.

    Every document ends with ``end_token``; only documents longer than ``capacity`` are cut.
    A null or empty text is a document of one token. Rows with the same ``doc_id`` are packed
    each on their own. Returns one row per piece: ``doc_id, piece, start, length, ids_crc32,
    sequence_id, offset``; an empty table gives no rows. Other columns are ignored.
    """
    pieces = materialize(token_pieces(docs, vocabulary, capacity, end_token))
    per_part = pieces.groupBy("_part", "length").count()
    counts = {r["length"]: r["n"] for r in per_part.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select("_part", "length", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    ranked = pieces.join(offsets, ["_part", "length"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("_rank") + F.col("_before")).alias("_rank")
    )
    placed = ranked.mapInPandas(
        _place(plan_bins(counts, capacity)),
        "doc_id string, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long",
    )
    return placed.withColumn("doc_id", F.col("doc_id").cast("long"))
