"""Fill-in-the-middle documents by in-place block rotation.

A text is cut in three and its middle moved to the end, so that a model learns to fill a gap from
what stands on both sides. The text lies in one byte array with a sentinel before each part:

    <P>prefix<M>middle<S>suffix

Exchanging neighbouring blocks gives the two orders used for training, and exchanging them back
restores the text exactly. Two blocks are exchanged by three reversals, which need no second copy
of a long text: each block is reversed, then both together.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PSM, SPM = "plain", "psm", "spm"
# Of a hundred texts so many are transformed, and of a hundred transformed so many start with the suffix.
TRANSFORMED_PERCENT = 90
SUFFIX_FIRST_PERCENT = 20
_P, _S, _M = (mark.encode() for mark in (PREFIX, SUFFIX, MIDDLE))
_BLOCK = 1 << 20


def _reverse(data: bytearray, start: int, stop: int) -> None:
    """Reverse a range in place, swapping blocks from both ends so that little is copied at once."""
    while stop - start > 1:
        n = min(_BLOCK, (stop - start) // 2)
        data[start : start + n], data[stop - n : stop] = data[stop - n : stop][::-1], data[start : start + n][::-1]
        start, stop = start + n, stop - n


def _exchange(data: bytearray, start: int, cut: int, stop: int) -> None:
    """Exchange the neighbouring blocks ``start`` to ``cut`` and ``cut`` to ``stop`` in place."""
    _reverse(data, start, cut)
    _reverse(data, cut, stop)
    _reverse(data, start, stop)


_CONTINUATION = bytes(range(0x80, 0xC0))


def _byte_offset(data: bytes, characters: int) -> int:
    """Where the character number ``characters`` of UTF-8 ``data`` starts; its end if it has no more."""
    at = 0
    while at < len(data):
        block = data[at : at + _BLOCK]
        here = len(block.translate(None, _CONTINUATION))  # one byte of each character is none of these
        if here > characters:
            break
        at, characters = at + len(block), characters - here
    low, high = at, min(at + _BLOCK, len(data))
    # The offset lies where `characters` more have started before it and one starts on it.
    while low < high:
        middle = (low + high) // 2
        if len(data[at : middle + 1].translate(None, _CONTINUATION)) > characters:
            high = middle
        else:
            low = middle + 1
    return low


def rearrange(text: bytes, form: str, prefix_chars: int, middle_chars: int) -> bytes:
    """A UTF-8 text in the given form, with its parts cut after so many characters."""
    if form == PLAIN:
        return text
    first = _byte_offset(text, prefix_chars)
    second = first + _byte_offset(text[first:], middle_chars)
    data = bytearray(text)
    data[second:second] = _S
    data[first:first] = _M
    data[0:0] = _P
    first, second = first + len(_P), second + len(_P) + len(_M)
    _exchange(data, first if form == PSM else 0, second, len(data))
    return bytes(data)


def restore(output: bytes, form: str) -> bytes:
    """The text that ``rearrange`` was given, from its output and form alone."""
    if form == PLAIN:
        return output
    data = bytearray(output)
    suffix = data.index(_S)
    middle = data.index(_M)
    _exchange(data, suffix, middle if form == PSM else data.index(_P), len(data))
    for mark in (_S, _M, _P):
        at = data.index(mark)
        del data[at : at + len(mark)]
    return bytes(data)


def _draw(doc_id: Column, number: int, seed: int) -> Column:
    """The ``number``-th of a document's random numbers below 2^32."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))).cast("binary"), 256)
    return F.conv(F.substring(digest, 8 * number + 1, 8), 16, 10).cast("long")


def transform(docs: DataFrame, seed: int = 1) -> DataFrame:
    """Turn ``docs(doc_id, text)`` into fill-in-the-middle documents.

    Returns ``doc_id``; ``n``, the text's characters; ``form``; ``prefix_chars`` and
    ``middle_chars``; and the rearranged ``text``. ``form`` is ``psm`` (prefix, suffix, middle),
    ``spm`` (suffix, prefix, middle) or ``plain``: unchanged, by chance or because the text is
    empty or holds a sentinel. Cuts are drawn evenly over all characters from ``seed`` and
    ``doc_id``, so a rerun gives the same documents, and rows that share an id or have none share
    their draws. A null text counts as empty; an empty table stays empty. Other columns are ignored.
    """

    @F.pandas_udf("binary")
    def rearranged(text: pd.Series, form: pd.Series, prefix: pd.Series, middle: pd.Series) -> pd.Series:
        return pd.Series([rearrange(*row) for row in zip(text, form, prefix, middle, strict=True)], dtype=object)

    text, n = F.col("text"), F.col("n")
    first, second, kept, order = (_draw(F.col("doc_id"), i, seed) for i in range(4))
    marked = F.contains(text, F.lit(PREFIX)) | F.contains(text, F.lit(SUFFIX)) | F.contains(text, F.lit(MIDDLE))
    sized = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("n", F.char_length("text").cast("long"))
    form = (
        F.when((n == 0) | marked | (kept % 100 >= TRANSFORMED_PERCENT), PLAIN)
        .when(order % 100 < SUFFIX_FIRST_PERCENT, SPM)
        .otherwise(PSM)
    )
    cuts = sized.select("doc_id", "text", "n", form.alias("form"), (first % (n + 1)).alias("a"), (second % (n + 1)).alias("b"))
    prefix, middle = F.least("a", "b"), F.greatest("a", "b") - F.least("a", "b")
    return cuts.select(
        "doc_id",
        "n",
        "form",
        F.when(F.col("form") != PLAIN, prefix).alias("prefix_chars"),
        F.when(F.col("form") != PLAIN, middle).alias("middle_chars"),
        rearranged(text.cast("binary"), F.col("form"), prefix, middle).cast("string").alias("text"),
    )


def restored(documents: DataFrame) -> DataFrame:
    """The result of ``transform`` with each ``text`` as it was before; null texts come back empty."""

    @F.pandas_udf("binary")
    def original(text: pd.Series, form: pd.Series) -> pd.Series:
        return pd.Series([restore(*row) for row in zip(text, form, strict=True)], dtype=object)

    return documents.withColumn("text", original(F.col("text").cast("binary"), F.col("form")).cast("string"))
