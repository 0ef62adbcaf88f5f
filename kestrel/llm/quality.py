"""Text quality by logistic regression on hashed word n-grams.

The model is trained with follow-the-regularised-leader updates on a bounded
sample of labelled texts.  Its features are single words and pairs of words,
each both as written and as a shape (the classes of the outer characters and
whether the word repeats one shortly before), counted over the whole text and
divided by their number.  A score is a sparse dot product.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.sampling import bounded_sample
from kestrel.llm.words import _random_words, mix, pieces, word_hashes

HASH_BITS = 18
SCALE = 30.0

_CLASS = np.arange(256)
_CLASS[97:123], _CLASS[65:91], _CLASS[48:58], _CLASS[128:] = 97, 65, 48, 200
_SHAPE = _random_words(31, 256)[_CLASS]


def ngram_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of every text in order, and where each text begins."""
    words, starts, firsts = word_hashes(data, offsets, fold_case=False)
    n = len(words)
    if not n:
        return np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(firsts))
    filled = np.flatnonzero(~np.isin(data, np.frombuffer(b" \t\n\x0b\x0c\r", np.uint8)))
    last = filled[np.searchsorted(filled, np.append(starts[1:], len(data))) - 1]
    again = np.zeros(n, np.uint64)
    for back in (1, 2, 3, 4):
        again[back:] |= (words[back:] == words[:-back]) & (text[back:] == text[:-back])
    shape = mix(_SHAPE[data[starts]] + mix(_SHAPE[data[last]] + mix(_SHAPE[data[np.maximum(last - 1, starts)]] + again)))
    same = np.append(text[1:] == text[:-1], False)
    pairs = [np.where(same, mix(x * np.uint64(3) + np.roll(x, -1)), x) for x in (words, shape)]
    rows = np.stack([words, shape, *pairs], axis=1)
    return (mix(rows) >> np.uint64(64 - HASH_BITS)).astype(np.int64).ravel(), firsts * 4


def _examples(batches):
    """Distinct features and their shares of each labelled text."""
    for batch in batches:
        out = []
        for _, data, offsets in pieces(batch.column("text")):
            ids, bounds = ngram_features(data, offsets)
            for i in range(len(bounds) - 1):
                names, counts = np.unique(ids[bounds[i]:bounds[i + 1]], return_counts=True)
                out.append((names.astype(np.int32).tobytes(), (counts / max(counts.sum(), 1)).astype(np.float32).tobytes()))
        yield pa.record_batch([batch.column("doc_id"), batch.column("label"), pa.array([x for x, _ in out], pa.binary()),
                               pa.array([x for _, x in out], pa.binary())], names=["doc_id", "label", "names", "shares"])


def examples(labelled: DataFrame, limit: int) -> list[tuple[str, np.ndarray, np.ndarray]]:
    """(label, features, shares) of up to ``limit`` rows of ``labelled``."""
    rows = bounded_sample(labelled.where("label is not null"), "doc_id", limit).select(
        "doc_id", F.col("label").cast("string").alias("label"), "text").mapInArrow(
        _examples, "doc_id long, label string, names binary, shares binary").toPandas().sort_values(["doc_id", "label"])
    order = np.random.default_rng(5).permutation(len(rows))
    return [(rows.label.iloc[i], np.frombuffer(rows.names.iloc[i], np.int32), np.frombuffer(rows.shares.iloc[i], np.float32) * SCALE)
            for i in order]


def fit_ftrl(rows, positive, epochs: int = 3, alpha: float = 0.3, beta: float = 1.0, l1: float = 0.02, l2: float = 0.1) -> np.ndarray:
    """Weights of a logistic model of ``label == positive``; the last weight is
    the intercept."""
    z, n = np.zeros((1 << HASH_BITS) + 1), np.zeros((1 << HASH_BITS) + 1)

    def weights(i):
        return np.where(np.abs(z[i]) <= l1, 0.0, -(z[i] - np.sign(z[i]) * l1) / ((beta + np.sqrt(n[i])) / alpha + l2))

    for _ in range(epochs):
        for label, names, shares in rows:
            i, x = np.append(names, 1 << HASH_BITS), np.append(shares, 1.0)
            w = weights(i)
            g = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - (label == positive)) * x
            step = (np.sqrt(n[i] + g * g) - np.sqrt(n[i])) / alpha
            z[i] += g - step * w
            n[i] += g * g
    return weights(np.arange(len(z))).astype(np.float32)


def probabilities(column, weights: np.ndarray) -> np.ndarray:
    """For each text of an Arrow column, the model's probability; one column
    for each row of ``weights``."""
    out = []
    for _, data, offsets in pieces(column):
        ids, bounds = ngram_features(data, offsets)
        full = np.diff(bounds) > 0
        total = np.repeat(weights[:, -1:], len(full), axis=1).astype(float)
        if full.any():
            total[:, full] += SCALE * np.stack([np.add.reduceat(w[ids], bounds[:-1][full]) for w in weights]) / np.diff(bounds)[full]
        out.append(1 / (1 + np.exp(-np.clip(total, -30, 30))))
    return np.concatenate(out, axis=1).T if out else np.zeros((0, len(weights)))


def _score(batches, weights):
    for batch in batches:
        yield pa.record_batch([batch.column("doc_id"), pa.array(probabilities(batch.column("text"), weights)[:, 0])], names=["doc_id", "score"])


def score_quality(docs: DataFrame, labelled: DataFrame, train_rows: int = 8000, threshold: float = 0.3) -> DataFrame:
    """Score the whole texts of ``docs`` (doc_id, text).

    ``labelled`` (doc_id, text, label) holds texts marked 1 (good) or 0; at
    most ``train_rows`` of them, chosen by hash of doc_id, are learned from.
    Returns one row per input row: ``doc_id``, ``score`` (0 to 1, higher for
    likelier good) and ``predicted`` (1 from ``threshold`` on).  Null and
    empty texts get the score of the intercept; without labelled rows every
    score is 0.5.
    """
    weights = fit_ftrl(examples(labelled, train_rows), "1")[None, :]
    scored = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        partial(_score, weights=weights), "doc_id long, score double")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
