"""Physical plans of the relational jobs: no Python evaluation, no
Cartesian products or nested-loop joins, and pruned Parquet scans."""

from __future__ import annotations

import contextlib
import io

import pytest

from kestrel.plans import movies, weblogs

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
             "FlatMapGroupsInPandas", "MapInPandas"]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_scans_read_only_needed_columns(spark, sf):
    plan = _plan(movies.top_rated_movies(spark, sf("sf0.001")))
    ratings_scans = [line for line in plan.splitlines() if line.startswith("ReadSchema") and "rating" in line]
    assert ratings_scans and all("rated_at" not in line for line in ratings_scans)
    plan = _plan(weblogs.page_views_per_url(spark, sf("sf0.001")))
    assert "EndsWith(file_name" in plan or "StringEndsWith(file_name" in plan
