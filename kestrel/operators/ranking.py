"""Top-k selection shared by the leaderboards.

Ties are broken by the key columns ascending, so every ranking is
deterministic.  A global top-k uses ``orderBy().limit()``, which Spark plans
as a partial top-k in every task followed by a single small merge
(``TakeOrderedAndProject``); a per-group top-k filters ``row_number`` so the
planner can prune each group to k rows before the final sort
(``WindowGroupLimit``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(cols: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def top_k(df: DataFrame, order_by: Sequence[Column | str], k: int,
          rank_col: str = "rank") -> DataFrame:
    """The first k rows in ``order_by`` order, numbered 1..k."""
    order = _order(order_by)
    return (df.orderBy(*order).limit(k)
            .withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int")))


def rank_within(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column | str],
                k: int | None, rank_col: str = "rank") -> DataFrame:
    """Number rows 1, 2, ... within each partition; keep ranks up to k."""
    w = Window.partitionBy(*partition_by).orderBy(*_order(order_by))
    ranked = df.withColumn(rank_col, F.row_number().over(w).cast("int"))
    return ranked.where(F.col(rank_col) <= k) if k is not None else ranked


def dense_ids(df: DataFrame, order_by: Sequence[str], bucket: Column, id_col: str = "id") -> DataFrame:
    """Number rows 1, 2, ... in ``order_by`` order without funnelling the
    table through one task.

    ``bucket`` must be non-decreasing in ``order_by`` order (for example the
    hour of a timestamp that leads the order).  Rows are numbered inside each
    bucket, and each bucket is offset by the row count of all earlier
    buckets, a running sum over one row per bucket.
    """
    with_bucket = df.withColumn("_bucket", bucket)
    sizes = with_bucket.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_bucket", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy("_bucket").orderBy(*order_by)
    numbered = with_bucket.withColumn("_n", F.row_number().over(inside))
    return (numbered.join(offsets, "_bucket", "inner")
            .withColumn(id_col, (F.col("_offset") + F.col("_n")).cast("int"))
            .drop("_bucket", "_n", "_offset"))


def category_index(df: DataFrame, col: str) -> DataFrame:
    """(value, row_count, idx): idx 0 for the most frequent non-null value,
    then 1, 2, ...; equal counts ordered by value.  One row per distinct
    value, so the final numbering handles a small table."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("row_count"))
    order = Window.orderBy(F.desc("row_count"), F.asc(col))
    return counts.withColumn("idx", (F.row_number().over(order) - 1).cast("int"))
