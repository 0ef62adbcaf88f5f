"""Mixing rates are those of the least squares problem: no document can move
the sums nearer to their targets for less than it costs."""

from __future__ import annotations

import logging

import numpy as np
import pytest

from kestrel.llm import mixing

#: Made-up texts of three domains, some between two of them.
STOCK = {"aa": "red green blue", "bb": "one two three", "cc": "sun moon star"}


@pytest.fixture(scope="module")
def documents(spark):
    rows = []
    for i in range(240):
        name = ("aa", "aa", "aa", "bb", "bb", "cc")[i % 6]
        other = STOCK["bb" if i % 5 == 0 else name]
        rows.append((i, " ".join([STOCK[name]] * (1 + i % 7) + [other] * (i % 3)), name))
    return spark.createDataFrame([*rows, (900, None, None), (None, "", "aa")], "doc_id long, text string, label string")


@pytest.mark.parametrize("share", [(0.2, 0.5, 0.3), (0.0, 0.1, 0.9), (0.98, 0.01, 0.01)])
def test_steps_end_at_the_least_squares_solution(share):
    rng, price = np.random.default_rng(5), 1e-3
    domains = rng.dirichlet([0.1, 0.1, 0.05], size=500)
    tokens = rng.integers(1, 3000, 500).astype(float)
    scale = price * tokens.sum()
    have, misses = domains.T @ tokens / scale, []
    for _ in range(20000):
        rate = step(domains, have, misses[-1], rate) if misses else np.ones(500)
        misses.append((domains.T @ (rate * tokens) - np.array(share) * tokens.sum()) / scale)
    assert np.allclose(rate, np.maximum(1 - domains @ misses[-1], 0), atol=1e-3)
    assert np.allclose(mixing._rates(domains, have, misses[:-1])[0], rate)  # tasks repeat all steps so far


def step(domains, have, miss, rate):
    """One projected gradient step."""
    return np.maximum(rate - (domains @ miss + rate - 1) / (1 + domains @ have), 0)


def test_unfinished_steps_are_reported(documents, caplog):
    with caplog.at_level(logging.WARNING, "kestrel.llm.mixing"):
        mixing.mixing_rates(documents, documents, {"aa": 0.1, "bb": 0.1, "cc": 0.8}, passes=1, tolerance=1e-9)
    assert "after 1 steps" in caplog.text
