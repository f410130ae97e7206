"""Language of each word by a linear-chain conditional random field.

A word's features are its hashed affixes, its inner n-grams and, as in a lexicon, the word itself
(see ``subwords``); transitions between the languages of neighbouring words are learned with
them. Forward-backward then gives every word's language in the light of its whole text, so
code-switched texts are labelled word by word.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.llm import subwords

UNKNOWN = "und"
# At most about so many documents of each language are fitted, and so many words of each. No fitted
# document is longer than this, and many languages share the documents fitted in all.
SAMPLE_DOCS = 300
SAMPLE_WORDS = 60_000
SAMPLE_CHARS = 100_000
SAMPLE_DOCS_IN_ALL = 12_000
_CHUNK = 64


class Model(NamedTuple):
    """Languages; weights per language of n-grams and of whole words; start and transition weights."""

    languages: tuple[str, ...]
    table: np.ndarray
    lexicon: np.ndarray
    start: np.ndarray
    moves: np.ndarray


def _unit(x: np.ndarray) -> np.ndarray:
    return x / x.sum(axis=-1, keepdims=True)


def _forward(local: np.ndarray, moves: np.ndarray, start: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Forward vectors, up to a factor each, of texts laid end to end.

    ``local[t]`` weighs word ``t``'s labels and ``first[t]`` marks the first word of a text. The
    words are cut into chunks and all chunks advance together: once from every possible label
    to find what enters each chunk, and once from what really enters it.
    """
    n, k = local.shape
    chunks = -(-n // _CHUNK)
    pad = chunks * _CHUNK - n
    local = np.concatenate([local, np.ones((pad, k))]).reshape(chunks, _CHUNK, k).transpose(1, 0, 2).copy()
    opens = np.concatenate([first, np.zeros(pad, bool)]).reshape(chunks, _CHUNK)

    def advance(state: np.ndarray, t: int) -> np.ndarray:
        """``state`` is (chunks, rows, labels)."""
        new = (state.reshape(-1, k) @ moves).reshape(state.shape)
        fresh = np.flatnonzero(opens[:, t])
        new[fresh] = state[fresh].sum(-1, keepdims=True) * start
        new *= local[t][:, None, :]
        if t % 8 == 7:  # often enough to stay within a double's range
            new /= new.sum((1, 2), keepdims=True)
        return new

    through = np.tile(np.eye(k), (chunks, 1, 1))
    for t in range(_CHUNK):
        through = advance(through, t)
    entering = np.empty((chunks, 1, k))
    state = np.full(k, 1 / k)
    for c in range(chunks):
        entering[c, 0] = state
        state = state @ through[c]
        state /= state.sum()
    out, state = np.empty((_CHUNK, chunks, k)), entering
    for t in range(_CHUNK):
        state = advance(state, t)
        out[t] = state[:, 0]
    return out.transpose(1, 0, 2).reshape(-1, k)[:n]


def _both_ways(scores: np.ndarray, start: np.ndarray, moves: np.ndarray, first: np.ndarray):
    """Forward vectors, and backward vectors that include the word's own weight."""
    local = np.exp(scores - scores.max(axis=1, keepdims=True))
    last = np.append(first[1:], True)
    forward = _forward(local, np.exp(moves), np.exp(start), first)
    backward = _forward(local[::-1], np.exp(moves).T, np.ones(len(start)), last[::-1])[::-1]
    return local, forward, backward


def marginals(scores: np.ndarray, start: np.ndarray, moves: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Probability of each label for each word, given all words of its text."""
    local, forward, backward = _both_ways(scores, start, moves, first)
    return _unit(forward * backward / np.maximum(local, 1e-300))


def _switching_runs(texts: list[str], labels: np.ndarray, k: int, random: np.random.Generator):
    """Training words in runs of one language each, shuffled so that neighbours often differ."""
    words = subwords.read_words(texts)
    label = labels[words.text]
    run = np.cumsum(random.random(len(label)) < 1 / 20) + words.text * len(label)
    order = random.permutation(len(texts) + len(label))  # a random place for each run
    _, run = np.unique(run, return_inverse=True)
    shuffled = np.argsort(order[run], kind="stable")
    used = np.zeros(k, np.int64)
    keep = []
    for language in range(k):
        mine = shuffled[label[shuffled] == language][:SAMPLE_WORDS]
        used[language] = len(mine)
        keep.append(mine)
    chosen = np.zeros(len(label), bool)
    chosen[np.concatenate([np.zeros(0, np.int64), *keep])] = True
    picked = shuffled[chosen[shuffled]]
    return words._replace(first=words.first[picked], length=words.length[picked], text=words.text[picked]), label[picked]


def fit(texts: list[str | None], languages: list[str], steps: int = 60, rate: float = 0.3, penalty: float = 1e-3, seed: int = 0) -> Model:
    """Fit by maximum likelihood on texts of one known language each."""
    names = tuple(sorted(set(languages)))
    k = len(names)
    table, lexicon, start, moves = np.zeros((subwords.BUCKETS, k)), np.zeros((subwords.BUCKETS, k)), np.zeros(k), np.zeros((k, k))
    labels = np.searchsorted(np.array(names), np.array(languages)) if k else np.zeros(0, int)
    words, label = _switching_runs([t or "" for t in texts], labels, k, np.random.default_rng(seed))
    n = len(label)
    if k < 2 or not n:
        return Model(names, table.astype(np.float32), lexicon.astype(np.float32), start, moves)
    bucket, owner, share = subwords.grams(words)
    entry = subwords.whole_words(words)
    truth = np.eye(k)[label]
    first = np.arange(n) % _CHUNK == 0
    follows = ~first[1:]
    observed = truth[:-1][follows].T @ truth[1:][follows]
    moments = [[np.zeros_like(x), np.zeros_like(x)] for x in (table, lexicon, start, moves)]
    for step in range(1, steps + 1):
        scores = np.stack([np.bincount(owner, table[bucket, j] * share, minlength=n) for j in range(k)], axis=1) + lexicon[entry]
        local, forward, backward = _both_ways(scores, start, moves, first)
        error = _unit(forward * backward / np.maximum(local, 1e-300)) - truth
        before, after = forward[:-1][follows], backward[1:][follows]
        weight = np.einsum("ti,ij,tj->t", before, np.exp(moves), after)
        expected = (before / weight[:, None]).T @ after * np.exp(moves)
        spread = np.stack([np.bincount(bucket, error[owner, j] * share, minlength=len(table)) for j in range(k)], axis=1)
        whole = np.stack([np.bincount(entry, error[:, j], minlength=len(lexicon)) for j in range(k)], axis=1)
        gradients = (spread / n + penalty * table / n, whole / n + penalty * lexicon / n, error[first].mean(0), (expected - observed) / n)
        for x, m, g in zip((table, lexicon, start, moves), moments, gradients, strict=True):
            m[0] = 0.9 * m[0] + 0.1 * g
            m[1] = 0.99 * m[1] + 0.01 * g**2
            x -= rate * (m[0] / (1 - 0.9**step)) / (np.sqrt(m[1] / (1 - 0.99**step)) + 1e-7)
    return Model(names, table.astype(np.float32), lexicon.astype(np.float32), start, moves)


def label_texts(texts: list[str | None], model: Model) -> pd.DataFrame:
    """Language of whole texts: ``lang_pred``, ``score`` and the ``runs`` of words in one language.

    A text's language is the one most of its words are expected to have, and the score is
    their share. Texts over a megabyte are labelled in parts.
    """
    totals = np.zeros((len(texts), len(model.languages)))
    runs: list[list[dict]] = [[] for _ in texts]
    n_words = np.zeros(len(texts), np.int64)
    for numbers, block in subwords.blocks(texts):
        words = subwords.read_words(block)
        if not len(words.first) or not model.languages:
            continue
        first = np.append(True, words.text[1:] != words.text[:-1])
        weights = subwords.mean_values(words, model.table) + model.lexicon[subwords.whole_words(words)]
        p = marginals(weights, model.start, model.moves, first)
        text = numbers[words.text]
        for j in range(p.shape[1]):
            totals[:, j] += np.bincount(text, p[:, j], minlength=len(texts))
        best = p.argmax(1)
        edges = np.flatnonzero(np.append(first | np.append(True, best[1:] != best[:-1]), True))
        for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
            t = text[a]
            runs[t].append({"lang": model.languages[best[a]], "first_word": int(n_words[t]), "words": b - a})
            n_words[t] += b - a
    known = (totals.sum(1) > 0) & np.array([any(map(str.isalpha, t or "")) for t in texts], bool)
    best = totals.argmax(1) if model.languages else np.zeros(len(texts), int)
    share = np.where(known, totals.max(1, initial=0) / np.maximum(totals.sum(1), 1e-300), 0.0)
    return pd.DataFrame({
        "lang_pred": [model.languages[b] if ok else UNKNOWN for b, ok in zip(best, known, strict=True)],
        "score": np.clip(share, 0, 1),
        "runs": [r if ok else [] for r, ok in zip(runs, known, strict=True)],
    })


def sample_texts(docs: DataFrame, sample_docs: int = SAMPLE_DOCS) -> list[tuple[str, str]]:
    """About ``sample_docs`` whole ``(text, lang)`` of each language, chosen by a hash of their id."""
    known = docs.where("text is not null and lang is not null").where(F.char_length("text") <= SAMPLE_CHARS)
    share = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1e6
    sizes = known.groupBy("lang").count()
    each = min(sample_docs, SAMPLE_DOCS_IN_ALL / max(sizes.count(), 1))
    wanted = F.lit(False)
    for row in sizes.collect():
        wanted = wanted | ((F.col("lang") == row["lang"]) & (share < each / row["count"]))
    chosen = known.where(wanted).select("doc_id", "text", "lang").limit(2 * SAMPLE_DOCS_IN_ALL)
    return [(r["text"], r["lang"]) for r in sorted(chosen.collect(), key=lambda r: (str(r["doc_id"]), r["text"], r["lang"]))]


def train(docs: DataFrame) -> Model:
    """Fit on a bounded sample of ``docs(doc_id, text, lang)``; rows without text or language do not count."""
    sample = sample_texts(docs)
    return fit([text for text, _ in sample], [lang for _, lang in sample])


def with_language(docs: DataFrame, model: Model) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``runs`` to ``docs(text, ...)``, read from whole texts only.

    ``runs`` holds each stretch of words in one language: ``lang``, ``first_word``, ``words``.
    Null texts and texts without letters get ``und``, score 0 and no runs. An empty table stays
    empty; columns of these names are replaced.
    """

    @F.pandas_udf("lang_pred string, score double, runs array<struct<lang:string,first_word:long,words:long>>")
    def labelled(texts: pd.Series) -> pd.DataFrame:
        return label_texts(texts.tolist(), model)

    found = docs.withColumn("_language", labelled(F.col("text")))
    return found.withColumns({c: F.col("_language")[c] for c in ("lang_pred", "score", "runs")}).drop("_language")
