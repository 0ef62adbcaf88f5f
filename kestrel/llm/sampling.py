"""Bounded samples of labelled rows for model fitting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_sample(rows: DataFrame, key: str, limit: int) -> DataFrame:
    """Up to ``limit`` rows, the same ones whatever the partitioning.

    Keys are chosen by hash before any other column moves; the chosen keys,
    at most ``limit`` of them, are then matched with the rows.
    """
    chosen = rows.select(key).where(F.col(key).isNotNull()).distinct().orderBy(F.xxhash64(key), key).limit(limit)
    return rows.join(F.broadcast(chosen), key, "left_semi")
