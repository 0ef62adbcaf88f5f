"""Language identification with a small convolutional network over bytes.

A text is cut into windows of ``WINDOW`` bytes (the last one filled up with
zero bytes).  Each byte has a short embedding; filters of several widths run
over the window, each keeps its largest response, and a softmax layer turns
these into language probabilities, which are averaged over all windows of the
text.  The network is trained in numpy on windows of a bounded sample of
labelled texts.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.sampling import bounded_sample
from kestrel.llm.words import pieces

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 12
DEPTH = 8
UNKNOWN = "und"


def windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All windows of all texts, one per row, and the text of each."""
    count = -(-np.diff(offsets) // WINDOW)
    owner = np.repeat(np.arange(len(count)), count)
    rank = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    begin = offsets[:-1][owner] + rank * WINDOW
    length = np.minimum(offsets[1:][owner] - begin, WINDOW)
    at = begin[:, None] + np.arange(WINDOW)
    padded = np.append(data, np.zeros(WINDOW, np.uint8))
    return np.where(np.arange(WINDOW) < length[:, None], padded[at], 0).astype(np.uint8), owner


def _patches(embedded: np.ndarray, width: int) -> np.ndarray:
    """Every run of ``width`` embedded bytes of each window as one row."""
    n, length, depth = embedded.shape
    s = embedded.strides
    return np.lib.stride_tricks.as_strided(embedded, (n, length - width + 1, width * depth), (s[0], s[1], s[2]), writeable=False)


def forward(model: dict, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, list]:
    """(probabilities, pooled responses, positions of the largest ones)."""
    embedded = model["embed"][rows]
    pooled, where = [], []
    for width in WIDTHS:
        patches = _patches(embedded, width)
        response = (np.ascontiguousarray(patches).reshape(-1, width * DEPTH) @ model[f"w{width}"]).reshape(len(rows), -1, FILTERS)
        where.append(response.argmax(axis=1) if model.get("training") else None)
        pooled.append(response.max(axis=1) + model[f"b{width}"])
    hidden = np.maximum(np.concatenate(pooled, axis=1), 0)
    logits = hidden @ model["out"] + model["bias"]
    e = np.exp(logits - logits.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True), hidden, where


def train(rows: np.ndarray, target: np.ndarray, classes: int, epochs: int = 1, batch: int = 64, rate: float = 0.004) -> dict:
    """Fit the network with Adam on cross-entropy; seeded, so repeatable."""
    rng = np.random.default_rng(3)
    model = {"embed": rng.normal(0, 0.5, (256, DEPTH)), "out": rng.normal(0, 0.2, (FILTERS * len(WIDTHS), classes)), "bias": np.zeros(classes)}
    for width in WIDTHS:
        model[f"w{width}"] = rng.normal(0, (width * DEPTH) ** -0.5, (width * DEPTH, FILTERS))
        model[f"b{width}"] = np.zeros(FILTERS)
    model = {k: v.astype(np.float32) for k, v in model.items()}
    mean, square, step = {k: np.zeros_like(v) for k, v in model.items()}, {k: np.zeros_like(v) for k, v in model.items()}, 0
    epochs = max(epochs, min(60, 600 * batch // max(len(rows), 1)))
    for _ in range(epochs):
        order = rng.permutation(len(rows))
        for i in range(0, len(rows), batch):
            x, y = rows[order[i:i + batch]], target[order[i:i + batch]]
            p, hidden, where = forward(model | {"training": True}, x)
            p[np.arange(len(y)), y] -= 1
            p /= len(y)
            back = (p @ model["out"].T) * (hidden > 0)
            grad = {"out": hidden.T @ p, "bias": p.sum(axis=0), "embed": np.zeros_like(model["embed"])}
            for k, width in enumerate(WIDTHS):
                g = back[:, k * FILTERS:(k + 1) * FILTERS]
                at = where[k][:, :, None] + np.arange(width)
                used = x[np.arange(len(x))[:, None, None], at]
                patch = model["embed"][used].reshape(len(x), FILTERS, -1)
                grad[f"w{width}"] = np.einsum("nf,nfd->df", g, patch)
                grad[f"b{width}"] = g.sum(axis=0)
                np.add.at(grad["embed"], used, (g[:, :, None] * model[f"w{width}"].T[None]).reshape(*used.shape, DEPTH))
            step += 1
            for k, g in grad.items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.001 * (g * g - square[k])
                model[k] -= rate * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.999 ** step)) + 1e-8)
    return model


def _training_windows(batches):
    """All windows of each labelled text."""
    for batch in batches:
        for first, data, offsets in pieces(batch.column("text")):
            rows, owner = windows(data, offsets)
            owner = pa.array(owner + first)
            yield pa.record_batch([batch.column("doc_id").take(owner), batch.column("label").take(owner), pa.array([r.tobytes() for r in rows], pa.binary())],
                                  names=["doc_id", "label", "window"])


def _identify(batches, model, names):
    for batch in batches:
        best, score = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows)
        for first, data, offsets in pieces(batch.column("text"), 1 << 18):
            count = np.maximum(-(-np.diff(offsets) // WINDOW), 1)
            total = np.zeros((len(offsets) - 1, len(names)))
            # very long texts are also taken in runs of windows
            for begin in range(0, max(int(offsets[-1]), 1), 1 << 20) if len(offsets) == 2 else (0,):
                part = (data, offsets) if len(offsets) > 2 else (data[begin:begin + (1 << 20)], np.array([0, min(len(data) - begin, 1 << 20)]))
                rows, owner = windows(*part)
                for i in range(0, len(rows), 128):
                    np.add.at(total, owner[i:i + 128], forward(model, rows[i:i + 128])[0])
            total /= count[:, None]
            best[first:first + len(total)], score[first:first + len(total)] = total.argmax(axis=1), total.max(axis=1)
        known = batch.column("has_letter").to_numpy(zero_copy_only=False)
        yield pa.record_batch([batch.column("doc_id"), pa.array([names[b] if k else UNKNOWN for b, k in zip(best, known)], pa.string()),
                               pa.array(np.where(known, np.minimum(score, 1.0), 0.0))], names=["doc_id", "lang_pred", "score"])


def identify_languages(docs: DataFrame, labelled: DataFrame, train_rows: int = 3000) -> DataFrame:
    """Predict the language of the whole texts of ``docs`` (doc_id, text).

    ``labelled`` (doc_id, text, label) holds texts of known language; at most
    ``train_rows`` of them, chosen by hash of doc_id, are learned from, each with
    its whole text.  Returns one row per input row: ``doc_id``, ``lang_pred`` (a label seen in
    training) and ``score`` (its mean probability).  Texts that are null or
    have no letter get ``und`` and 0, and so do all texts if there was nothing
    to learn from.
    """
    sample = bounded_sample(labelled.where("label is not null and text is not null"), "doc_id", train_rows).select(
        "doc_id", "label", "text").mapInArrow(_training_windows, "doc_id long, label string, window binary").toPandas()
    sample = sample.sort_values(["doc_id", "label", "window"])
    names = sorted(sample.label.unique())
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    if not names:
        return docs.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    rows = np.stack([np.frombuffer(w, np.uint8) for w in sample.window])
    model = train(rows, np.searchsorted(names, sample.label), len(names))
    docs = docs.withColumn("has_letter", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    return docs.mapInArrow(partial(_identify, model=model, names=names), "doc_id long, lang_pred string, score double")
