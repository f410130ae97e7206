"""Toxicity from averaged subword embeddings and a linear softmax.

A word's vector is the mean of the embeddings of its character n-grams, so a misspelt or
inflected insult lies close to the known one. A softmax over that vector gives the word's
toxicity, and a document is as toxic as its worst word: one insult must not drown in a long
text.

Only documents are labelled, so embeddings and softmax are trained jointly while each toxic
document's label is shared out among its words (expectation maximisation for a noisy-or): at
first over all of them, then ever more over the words that clean documents lack.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplytics.llm import subwords
from shoplytics.llm.samples import labelled_texts

DIMENSIONS = 8
THRESHOLD = 0.7
# At most about so many labelled documents of each class are fitted, none of them longer than this.
SAMPLE_DOCS = 800
SAMPLE_CHARS = 100_000


class Model(NamedTuple):
    """``values[bucket]`` is the n-gram's embedding times the softmax's weights.

    ``slope`` and ``bias`` turn a document's worst word into the document's probability.
    """

    values: np.ndarray
    slope: float
    bias: float


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def fit(texts: list[str | None], toxic: list[int], rounds: int = 12, steps: int = 30, rate: float = 0.1, penalty: float = 0.03, seed: int = 0) -> Model:
    """Fit on whole labelled texts. Without words or an example of both classes everything is clean."""
    toxic = np.asarray(toxic, bool)
    all_clean = Model(np.zeros(subwords.BUCKETS, np.float32), 0.0, -10.0)
    if toxic.all() or not toxic.any():
        return all_clean
    # Distinct words, and which texts have them.
    vocabulary: dict[bytes, int] = {}
    pairs = []
    for numbers, block in subwords.blocks(texts):
        w = subwords.read_words(block)
        raw = w.letters.tobytes()
        ids = [
            vocabulary.setdefault(raw[a : a + n], len(vocabulary)) for a, n in zip(w.first.tolist(), w.length.tolist(), strict=True)
        ]
        pairs.append(np.stack([numbers[w.text], np.array(ids, np.int64)], axis=1))
    if not vocabulary:
        return all_clean
    doc, word = np.unique(np.concatenate(pairs), axis=0).T
    bucket, owner, share = subwords.grams(subwords.read_words([b" ".join(vocabulary).decode("utf-8", "replace")]))
    n = len(vocabulary)
    del vocabulary, pairs
    seen = np.bincount(word, minlength=n).astype(float)
    blamed_doc, blamed_word = doc[toxic[doc]], word[toxic[doc]]

    random = np.random.default_rng(seed)
    embedding = random.normal(0, 0.1, (subwords.BUCKETS, DIMENSIONS)).astype(np.float32)
    weights, bias = random.normal(0, 1, DIMENSIONS).astype(np.float32), 0.0
    moments = [[np.zeros_like(x), np.zeros_like(x)] for x in (embedding, weights)] + [[0.0, 0.0]]
    blame = np.ones(len(blamed_word))
    step = 0
    for _ in range(rounds):
        positive = np.bincount(blamed_word, blame, minlength=n)
        for _ in range(steps):
            step += 1
            z = np.bincount(owner, (embedding @ weights)[bucket] * share, minlength=n) + bias
            error = seen * _sigmoid(z) - positive
            per_bucket = np.bincount(bucket, error[owner] * share, minlength=subwords.BUCKETS).astype(np.float32)
            gradients = (np.outer(per_bucket, weights) + penalty * embedding, per_bucket @ embedding + penalty * weights, error.sum())
            updates = []
            for m, g in zip(moments, gradients, strict=True):
                m[0] = 0.9 * m[0] + 0.1 * g
                m[1] = 0.99 * m[1] + 0.01 * g**2
                updates.append(rate * (m[0] / (1 - 0.9**step)) / (np.sqrt(m[1] / (1 - 0.99**step)) + 1e-6))
            embedding -= updates[0]
            weights -= updates[1]
            bias -= updates[2]
        p = _sigmoid(np.bincount(owner, (embedding @ weights)[bucket] * share, minlength=n) + bias)[blamed_word]
        clean = np.bincount(blamed_doc, np.log1p(-np.minimum(p, 1 - 1e-9)), minlength=len(toxic))
        blame = p / np.maximum(1 - np.exp(clean[blamed_doc]), 1e-9)
    values = (embedding @ weights).astype(np.float32)
    return Model(values, *_calibrate(_worst_words(texts, values), toxic))


def _calibrate(worst: np.ndarray, toxic: np.ndarray, steps: int = 30) -> tuple[float, float]:
    """Logistic regression of the label on the worst word, by Newton's method, lightly penalised."""
    x = np.stack([np.where(np.isfinite(worst), worst, worst[np.isfinite(worst)].min()), np.ones(len(worst))], axis=1)
    weight = np.where(toxic, 0.5 / toxic.mean(), 0.5 / (~toxic).mean())
    ridge, theta = np.diag([0.01, 0.01]), np.zeros(2)
    for _ in range(steps):
        p = _sigmoid(x @ theta)
        slope = x.T @ (weight * (p - toxic)) + ridge @ theta
        theta = theta - np.linalg.solve((x.T * (weight * p * (1 - p))) @ x + ridge, slope)
    return float(theta[0]), float(theta[1])


def _worst_words(texts: list[str | None], values: np.ndarray) -> np.ndarray:
    """The highest word value of each whole text; minus infinity without words."""
    worst = np.full(len(texts), -np.inf)
    for numbers, block in subwords.blocks(texts):
        words = subwords.read_words(block)
        np.maximum.at(worst, numbers[words.text], subwords.mean_values(words, values[:, None])[:, 0])
    return worst


def score(texts: list[str | None], model: Model) -> np.ndarray:
    """Toxicity of whole texts, 0 to 1; a text without words scores 0."""
    worst = _worst_words(texts, model.values)
    return np.where(np.isfinite(worst), _sigmoid(np.where(np.isfinite(worst), worst, 0) * model.slope + model.bias), 0.0)


def train(docs: DataFrame, labels: DataFrame) -> Model:
    """Fit a model on a bounded sample of ``docs(doc_id, text)`` with ``labels(doc_id, toxic)``.

    A document with both labels is toxic; labels other than 0 and 1 do not count.
    """
    sample = labelled_texts(docs, labels, "toxic", 1, SAMPLE_DOCS, SAMPLE_CHARS)
    return fit([text for text, _ in sample], [toxic for _, toxic in sample])


def scorer(model: Model) -> Callable[[Column], Column]:
    """Gives the toxicity (0 to 1) of a column of whole texts; null texts and those without letters score 0."""

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series(score(texts.tolist(), model))

    return scored


def with_toxicity(docs: DataFrame, model: Model, threshold: float = THRESHOLD) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on) to ``docs(text, ...)``.

    Reads whole texts only. Null texts and texts without letters score 0; an empty table stays
    empty. Columns of these names are replaced; use ``scorer`` to keep them.
    """
    rated = docs.withColumn("score", scorer(model)(F.col("text")))
    return rated.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
