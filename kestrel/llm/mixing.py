"""Document rates that mix domains to target weights.

A document belongs to each domain in part: a classifier learned from a
labelled table gives its domain probabilities.  The expected tokens of domain
k are then the sum over documents of rate * tokens * probability of k.  The
rates start at one and follow projected gradient steps on the squared distance
of these sums from their targets, clipped at zero.  A small price on leaving
one keeps the rates bounded where a target is out of reach, because a domain
has hardly any documents or the texts do not tell the domains apart.

A step needs no more than how far each domain is from its target, the same few
numbers for all documents.  So each pass over the documents repeats the steps
so far, returns one sum per domain, and stores nothing per document.
"""

from __future__ import annotations

import logging
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.packing import count_tokens
from kestrel.llm.quality import examples, fit_ftrl, probabilities
from kestrel.llm.storage import stored


def _posteriors(batches, weights):
    for batch in batches:
        p = probabilities(batch.column("text"), weights)
        p /= p.sum(axis=1, keepdims=True)
        yield pa.record_batch([batch.column("doc_id"), batch.column("n_tokens"), pa.array(list(p), pa.list_(pa.float64()))],
                              names=["doc_id", "n_tokens", "domains"])


def _rates(domains: np.ndarray, have: np.ndarray, misses: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The rates after one projected gradient step per entry of ``misses``, and
    before the last of them.

    ``misses`` (expected less wanted tokens by domain, at each step) and
    ``have`` (tokens by domain at a rate of one) are in units of the price.  A
    document's gradient cannot change by more than 1 + its share of ``have`` per
    unit of all rates, so steps of one over that never overshoot.
    """
    last = rate = np.ones(len(domains))
    reach = 1.0 + domains @ have
    for miss in misses:
        last, rate = rate, np.maximum(rate - (domains @ miss + rate - 1.0) / reach, 0.0)
    return rate, last


def _matrix(batch, size: int) -> np.ndarray:
    return batch.column("domains").flatten().to_numpy().reshape(-1, size)


def _sums(batches, have, misses, size):
    """Expected tokens by domain, and last the tokens that the last step moved."""
    total = np.zeros(size + 1)
    for batch in batches:
        p, n = _matrix(batch, size), batch.column("n_tokens").to_numpy().astype(float)
        rate, last = _rates(p, have, misses)
        total[:size] += (rate * n) @ p
        total[size] += np.abs(rate - last) @ n
    yield pa.record_batch([pa.array(np.arange(size + 1)), pa.array(total)], names=["place", "value"])


def _with_rates(batches, have, misses, size):
    for batch in batches:
        yield pa.record_batch([*batch.columns, pa.array(_rates(_matrix(batch, size), have, misses)[0])], names=[*batch.schema.names, "rate"])


def mixing_rates(docs: DataFrame, labelled: DataFrame, targets: dict[str, float], total_tokens: float | None = None,
                 train_rows: int = 4000, tolerance: float = 1e-3, passes: int = 100, price: float = 1e-3) -> DataFrame:
    """How often each of ``docs`` (doc_id, text) should be used.

    ``labelled`` (doc_id, text, label) shows the domains; at most
    ``train_rows`` of its rows are learned from.  ``targets`` gives a weight
    for each domain, and ``total_tokens`` the tokens wanted in all (by default
    as many as there are).  Returns one row per input row: ``doc_id``,
    ``n_tokens``, ``domains`` (probabilities in the order of the sorted domain
    names), ``rate`` (expected number of uses, 0 or more) and ``copies``
    (``rate`` rounded up or down by a hash of doc_id, so that sums are kept).
    Null and empty texts have no tokens and keep a rate like any other.
    ``price`` weighs departures from a rate of one against missed targets; no
    rate exceeds 1 plus about 1 / ``price`` times the largest missing share.
    The steps end when one moves less than ``tolerance`` of the tokens; if
    ``passes`` steps do not get there, a warning says so.
    """
    names = sorted(targets)
    size = len(names)
    rows = examples(labelled.where(F.col("label").isin(names)), train_rows)
    weights = np.stack([fit_ftrl(rows, name) for name in names])
    known = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).withColumn(
        "n_tokens", count_tokens(F.col("text"))).mapInArrow(partial(_posteriors, weights=weights), "doc_id long, n_tokens long, domains array<double>"),
        "domains")
    share = np.array([targets[name] for name in names], float)
    have, misses = np.zeros(size), []
    for step in range(passes + 1):
        found = dict(known.mapInArrow(partial(_sums, have=have, misses=misses, size=size), "place long, value double").groupBy("place").agg(
            F.sum("value")).collect())
        sums, moved = np.array([found.get(i, 0.0) for i in range(size)]), found.get(size, 0.0)
        if not step:
            total_tokens = sums.sum() if total_tokens is None else total_tokens
            scale = price * max(total_tokens, 1)
            have = sums / scale
        elif moved <= tolerance * max(total_tokens, 1):
            break
        if step == passes:
            logging.getLogger(__name__).warning("mixing rates still move %s of %s tokens after %s steps", moved, total_tokens, passes)
            break
        misses.append((sums - share / share.sum() * total_tokens) / scale)
    rated = known.mapInArrow(partial(_with_rates, have=have, misses=misses, size=size),
                             "doc_id long, n_tokens long, domains array<double>, rate double")
    chance = F.pmod(F.xxhash64(F.coalesce("doc_id", F.lit(-1)), F.lit(17)), F.lit(1 << 30)) / (1 << 30)
    return rated.withColumn("copies", F.floor(F.col("rate") + chance).cast("int"))
