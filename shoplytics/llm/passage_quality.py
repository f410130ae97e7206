"""Document quality by attention-based multiple-instance learning.

Only documents are labelled, but what makes one bad may stand in a few of its passages. So each
passage is encoded on its own, a gated attention network weighs the passages against each other,
and the document is judged by the weighted mean of their encodings (Ilse, Tomczak and Welling,
2018). Encoder, attention and judgement are trained together from the documents' labels.

A passage is a stretch of bytes, read as the frequencies of its hashed byte trigrams with case,
digits and punctuation as they are. No passage is left out, however long the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.llm.samples import labelled_texts

PASSAGE_BYTES = 512
BUCKETS = 1024
ENCODING = 16
GATES = 8
THRESHOLD = 0.5
# At most about so many labelled documents of each class are fitted, none of them longer than this.
SAMPLE_DOCS = 1500
SAMPLE_CHARS = 20_000
_BLOCK_PASSAGES = 2048
# Weight of how few trigrams make up a passage, which tells endless repetition of the same words.
REPETITION = 5
# Trigrams added to each passage's number, so that the few of a short text do not weigh like many.
SHORT = 64


class Model(NamedTuple):
    """Encoder, attention (what a passage says, how far its gate opens, their weights) and judgement."""

    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    weights: np.ndarray
    bias: np.ndarray


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def passages(text: str | None) -> Iterator[np.ndarray]:
    """Roots of the trigram frequencies of a text's passages, a block of passages at a time.

    The last column tells how unevenly they are spread. Every text has a passage; one without trigrams is all zeros.
    """
    data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    step = _BLOCK_PASSAGES * PASSAGE_BYTES
    for start in range(0, max(len(data) - 2, 1), step):
        codes = data[start : start + step + 2].astype(np.uint32)
        trigrams = ((codes[:-2] << 16) + (codes[1:-1] << 8) + codes[2:]) * np.uint32(0x9E3779B1) >> np.uint32(33 - BUCKETS.bit_length())
        passage = np.arange(len(trigrams)) // PASSAGE_BYTES
        n = max(-(-len(trigrams) // PASSAGE_BYTES), 1)
        counts = np.bincount(passage * BUCKETS + trigrams, minlength=n * BUCKETS).reshape(n, BUCKETS)
        shares = counts / (counts.sum(1, keepdims=True) + SHORT)
        yield np.column_stack([np.sqrt(shares), REPETITION * np.sqrt((shares**2).sum(1))]).astype(np.float32)


def _read(x: np.ndarray, model: Model) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Per passage: encoding, content, gate and attention before it is shared out."""
    encoded = np.tanh(x @ model.encoder + model.encoder_bias)
    content, gate = np.tanh(encoded @ model.content), _sigmoid(encoded @ model.gate)
    return encoded, content, gate, (content * gate) @ model.attention


def fit(texts: list[str | None], good: list[int], steps: int = 300, rate: float = 0.01, penalty: float = 1e-4, seed: int = 0) -> Model:
    """Fit on whole labelled texts. Without an example of both classes everything is good."""
    random = np.random.default_rng(seed)
    sizes = ((BUCKETS + 1, ENCODING), ENCODING, (ENCODING, GATES), (ENCODING, GATES), GATES, ENCODING, 1)
    model = Model(*(random.normal(0, 0.3, size).astype(np.float32) for size in sizes))
    good = np.asarray(good, np.float32)
    if not len(good) or good.min() == good.max():
        return model._replace(weights=np.zeros(ENCODING, np.float32), bias=np.full(1, 10, np.float32))
    bags = [np.concatenate(list(passages(text))) for text in texts]
    x, doc = np.concatenate(bags), np.repeat(np.arange(len(bags)), [len(b) for b in bags])
    first = np.flatnonzero(np.diff(doc, prepend=-1))
    del bags
    moments = [[np.zeros_like(p), np.zeros_like(p)] for p in model]
    for step in range(1, steps + 1):
        encoded, content, gate, pull = _read(x, model)
        share = np.exp(pull - np.maximum.reduceat(pull, first)[doc])
        share /= np.add.reduceat(share, first)[doc]
        pooled = np.add.reduceat(share[:, None] * encoded, first)
        error = (_sigmoid(pooled @ model.weights + model.bias) - good) / len(good)
        # Back through the weighted mean to each passage's share and encoding, then through the gates.
        to_pooled = error[doc, None] * model.weights
        to_share = (to_pooled * encoded).sum(1)
        to_pull = share * (to_share - np.add.reduceat(share * to_share, first)[doc])
        to_content = to_pull[:, None] * model.attention * gate * (1 - content**2)
        to_gate = to_pull[:, None] * model.attention * content * gate * (1 - gate)
        to_encoded = share[:, None] * to_pooled + to_content @ model.content.T + to_gate @ model.gate.T
        to_encoded *= 1 - encoded**2
        gradients = (
            x.T @ to_encoded,
            to_encoded.sum(0),
            encoded.T @ to_content,
            encoded.T @ to_gate,
            (content * gate).T @ to_pull,
            pooled.T @ error,
            error.sum(keepdims=True),
        )
        for parameter, m, g in zip(model, moments, gradients, strict=True):
            g = g + penalty * parameter
            m[0] = 0.9 * m[0] + 0.1 * g
            m[1] = 0.99 * m[1] + 0.01 * g**2
            parameter -= rate * (m[0] / (1 - 0.9**step)) / (np.sqrt(m[1] / (1 - 0.99**step)) + 1e-8)
    return model


def score(text: str | None, model: Model) -> float:
    """Quality of a whole text, 0 to 1. Passages are read in blocks, so long texts need no more memory."""
    pulls, verdicts = [], []
    for x in passages(text):
        encoded, _, _, pull = _read(x, model)
        pulls.append(pull)
        verdicts.append(encoded @ model.weights)
    pull = np.concatenate(pulls).astype(np.float64)
    share = np.exp(pull - pull.max())
    return float(_sigmoid(share @ np.concatenate(verdicts) / share.sum() + model.bias[0]))


def train(docs: DataFrame, labels: DataFrame) -> Model:
    """Fit a model on a bounded sample of ``docs(doc_id, text)`` with ``labels(doc_id, quality)``.

    A document with both labels is bad; labels other than 0 and 1 do not count.
    """
    sample = labelled_texts(docs, labels, "quality", 0, SAMPLE_DOCS, SAMPLE_CHARS)
    return fit([text for text, _ in sample], [good for _, good in sample])


def with_quality(docs: DataFrame, model: Model, threshold: float = THRESHOLD) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1, good, from ``threshold`` on) to ``docs(text, ...)``.

    Reads whole texts only. Null texts are scored as empty ones, which have one blank passage; an
    empty table stays empty. Columns of these names are replaced.
    """

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series([score(text, model) for text in texts], dtype="float64")

    return docs.withColumn("score", scored(F.col("text"))).withColumn("predicted", (F.col("score") >= threshold).cast("int"))
