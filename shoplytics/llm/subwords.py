"""Hashed character n-grams of words, computed for many texts at once with numpy.

A word is a run of letters. With one boundary mark on either side, its n-grams are inner
n-grams, prefixes and suffixes (one mark) and, for short words, the word itself (two marks).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

SIZES = (2, 3, 4, 5)
BUCKETS = 1 << 18
BLOCK_CHARS = 1 << 20

# Bytes of words: a to z and all of non-ASCII characters. Others become the boundary mark 0.
_LETTERS = np.array([b if 97 <= b <= 122 or b >= 128 else 0 for b in range(256)], np.uint8)


class Words(NamedTuple):
    """The words of some texts: lower-cased bytes, and per word its first byte, length and text."""

    letters: np.ndarray
    first: np.ndarray
    length: np.ndarray
    text: np.ndarray


def blocks(texts: list[str | None]) -> Iterator[tuple[np.ndarray, list[str]]]:
    """Deal texts into blocks of about ``BLOCK_CHARS``, each with the texts' numbers.

    Longer texts are cut at spaces and go on in the next blocks, so memory stays bounded.
    """
    numbers, block, size = [], [], 0
    for number, text in enumerate(texts):
        rest = text or ""
        while True:
            if len(rest) > BLOCK_CHARS:
                cut = max(rest.rfind(" ", 0, BLOCK_CHARS), rest.rfind("\n", 0, BLOCK_CHARS))
                part, rest = (rest[:cut], rest[cut:]) if cut > 0 else (rest[:BLOCK_CHARS], rest[BLOCK_CHARS:])
            else:
                part, rest = rest, ""
            numbers.append(number)
            block.append(part)
            size += len(part)
            if size >= BLOCK_CHARS:
                yield np.array(numbers), block
                numbers, block, size = [], [], 0
            if not rest:
                break
    if block:
        yield np.array(numbers), block


def read_words(texts: list[str]) -> Words:
    encoded = [t.lower().encode("utf-8", "replace") for t in texts]
    ends = np.cumsum([len(t) + 1 for t in encoded])
    # Marks before and after let every n-gram of every word lie inside the array.
    letters = _LETTERS[np.frombuffer(b"\0" + b"\0".join(encoded) + b"\0" * (max(SIZES) + 1), np.uint8)]
    inside = np.concatenate(([False], letters != 0, [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    first, stop = edges[::2], edges[1::2]
    return Words(letters, first, stop - first, np.searchsorted(ends, first, side="left"))


def _hashes(letters: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """``(n, bucket of the n-gram at each position)`` for each size."""
    codes = letters.astype(np.uint32)
    rolling = codes + np.uint32(1)
    for n in range(2, max(SIZES) + 1):
        rolling = rolling[:-1] * np.uint32(0x01000193) + codes[n - 1 :]
        if n in SIZES:
            mixed = rolling * np.uint32(0x9E3779B1)
            yield n, mixed >> np.uint32(32 - BUCKETS.bit_length() + 1)


def whole_words(words: Words) -> np.ndarray:
    """A bucket for each word as a whole, whatever its length.

    A word's hash is the sum of its bytes times powers of an odd number, relative to its start.
    """
    base = 0x9E3779B97F4A7C15
    n = len(words.letters) + 1
    powers, inverse = (np.cumprod(np.full(n, b, np.uint64)) for b in (base, pow(base, -1, 1 << 64)))
    sums = np.append(np.uint64(0), np.cumsum(words.letters * powers[:-1], dtype=np.uint64))
    hashes = (sums[words.first + words.length] - sums[words.first]) * inverse[words.first]
    hashes ^= hashes >> np.uint64(32)
    return hashes * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(64 - BUCKETS.bit_length() + 1)


def _n_grams(length: np.ndarray) -> np.ndarray:
    return sum(np.maximum(length + 3 - n, 0) for n in SIZES)


def mean_values(words: Words, table: np.ndarray) -> np.ndarray:
    """Mean of ``table[bucket]`` over each word's n-grams; ``table`` is ``(BUCKETS, columns)``."""
    total = np.zeros((table.shape[1], len(words.first)))
    columns = np.ascontiguousarray(table.T)
    start = words.first - 1
    for n, buckets in _hashes(words.letters):
        stop = np.maximum(words.first + words.length - n + 2, start)
        sums = np.zeros(len(buckets) + 1)
        for column, out in zip(columns, total, strict=True):
            np.cumsum(column[buckets], dtype=np.float64, out=sums[1:])
            out += sums[stop] - sums[start]
    return (total / _n_grams(words.length)).T


def grams(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All n-grams as ``(bucket, word number, 1 / n-grams of the word)``, for training."""
    parts = []
    for n, buckets in _hashes(words.letters):
        count = np.maximum(words.length + 3 - n, 0)
        word = np.repeat(np.arange(len(count)), count)
        step = np.arange(len(word)) - np.repeat(np.cumsum(count) - count, count)
        parts.append((buckets[words.first[word] - 1 + step], word))
    bucket, word = (np.concatenate(x) for x in zip(*parts, strict=True))
    return bucket, word, (1 / _n_grams(words.length))[word]
