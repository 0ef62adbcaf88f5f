"""Whitening of embeddings: centred, turned to their main axes and scaled so
that every axis has variance 1 and no two axes are correlated.

Entries are taken as whole numbers of a fixed step, so sums are exact and do
not depend on how the rows are partitioned.  Spark adds up the scatter matrix
of the centred vectors; only this matrix, whose size depends on the number of
dimensions alone, reaches the driver.  There a pivoted Cholesky factor is made
of it, and one-sided Jacobi rotations make the factor's columns orthogonal:
their squared lengths are then the eigenvalues and their directions the axes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Larger entries count as this; sums over a batch of rows stay exact.
LARGEST = 2 ** 49


@dataclass(frozen=True)
class Grid:
    """Entry ``c`` becomes the whole number floor(scale * c) + offset."""
    scale: float = 1024.0
    offset: int = 100_000

    def apply(self, column: pa.ListArray, dimensions: int) -> np.ndarray:
        entries = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dimensions)
        with np.errstate(over="ignore"):
            return np.clip(np.floor(entries * self.scale), -LARGEST, LARGEST).astype(np.int64) + self.offset


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening: the mean is ``centre + rest / n`` in whole numbers,
    ``axes`` has one unit vector per column, by falling ``variances``."""
    grid: Grid
    n: int
    centre: np.ndarray
    rest: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    def deviations(self, x: np.ndarray) -> np.ndarray:
        """``x`` less the mean, as doubles."""
        return (x - self.centre) - self.rest / self.n

    def apply(self, x: np.ndarray) -> np.ndarray:
        return self.deviations(x) @ (self.axes / np.sqrt(self.variances))


def usable_vectors(rows: DataFrame, column: str = "embedding") -> DataFrame:
    """Rows whose vector has no missing, NaN or infinite entry."""
    finite = F.forall(column, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return rows.where(F.col(column).isNotNull() & finite)


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """``factor`` with factor @ factor.T = matrix, one column per pivot, the
    largest remaining diagonal entry first; it ends where only rounding is left."""
    left = np.diag(matrix).astype(np.float64)
    factor = np.zeros_like(matrix, dtype=np.float64)
    smallest = np.finfo(float).eps * len(matrix) * left.max(initial=0.0)
    for k in range(len(matrix)):
        pivot = int(left.argmax())
        if left[pivot] <= smallest:
            return factor[:, :k]
        column = (matrix[:, pivot] - factor[:, :k] @ factor[pivot, :k]) / np.sqrt(left[pivot])
        column[left == 0] = 0.0
        factor[:, k] = column
        left = np.maximum(left - column ** 2, 0.0)
        left[pivot] = 0.0
    return factor


def orthogonal_columns(factor: np.ndarray, sweeps: int = 40) -> np.ndarray:
    """Rotate pairs of columns until all are orthogonal (one-sided Jacobi).

    The pairs of a round have no column in common and are turned together; the
    columns move on like players in a tournament, so a sweep meets every pair.
    """
    a = factor.copy()
    count = a.shape[1]
    order = np.arange(count + count % 2)  # an odd one out meets nobody
    for _ in range(sweeps):
        turned = False
        for _ in range(max(len(order) - 1, 0)):
            p, q = order[:len(order) // 2], order[len(order) // 2:][::-1]
            both = (p < count) & (q < count)
            p, q = p[both], q[both]
            x, y = a[:, p], a[:, q]
            xx, yy, xy = (x * x).sum(axis=0), (y * y).sum(axis=0), (x * y).sum(axis=0)
            turn = np.abs(xy) > 4 * np.finfo(float).eps * np.sqrt(xx * yy)
            if turn.any():
                turned = True
                half = (yy - xx)[turn] / (2 * xy[turn])
                tan = np.where(half >= 0, 1.0, -1.0) / (np.abs(half) + np.hypot(1.0, half))
                cos = 1 / np.hypot(1.0, tan)
                x, y = x[:, turn], y[:, turn]
                a[:, p[turn]], a[:, q[turn]] = cos * (x - tan * y), cos * (y + tan * x)
            order = np.concatenate([order[:1], order[-1:], order[1:-1]])
        if not turned:
            break
    return a


def main_axes(scatter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues above 0 of a scatter matrix, falling, and their unit vectors."""
    columns = orthogonal_columns(pivoted_cholesky(scatter))
    values = (columns ** 2).sum(axis=0)
    order = np.argsort(-values, kind="stable")
    order = order[values[order] > 0]
    return values[order], columns[:, order] / np.sqrt(values[order])


def _column_sums(batches: Iterator[pa.RecordBatch], grid: Grid, dimensions: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        x = grid.apply(batch.column(0), dimensions)
        yield pa.record_batch([pa.array([len(x)]), pa.array([x.sum(axis=0)], pa.list_(pa.int64()))], names=["n", "sums"])


def _products(batches: Iterator[pa.RecordBatch], grid: Grid, dimensions: int, values) -> Iterator[pa.RecordBatch]:
    """The sums of ``values`` and of their products over one partition, as rows."""
    total = 0.0
    for batch in batches:
        v = values(grid.apply(batch.column(0), dimensions))
        v = np.column_stack([v, np.ones(len(v))])
        total = total + v.T @ v
    if np.ndim(total):
        yield pa.record_batch([pa.array(np.arange(len(total))), pa.array(list(total), pa.list_(pa.float64()))], names=["i", "line"])


def _added(table: pa.Table) -> pa.Table:
    lines = table.column("line").combine_chunks()
    total = lines.flatten().to_numpy().reshape(len(lines), -1).sum(axis=0)
    return pa.table({"i": table.column("i")[:1], "line": pa.array([total], pa.list_(pa.float64()))})


def _covariance(vectors: DataFrame, grid: Grid, dimensions: int, values) -> np.ndarray:
    """The covariance matrix of ``values`` of all vectors, divided by their number."""
    schema = "i long, line array<double>"
    parts = vectors.mapInArrow(partial(_products, grid=grid, dimensions=dimensions, values=values), schema)
    lines = parts.groupBy("i").applyInArrow(_added, schema).toArrow().sort_by("i").column("line")
    total = lines.combine_chunks().flatten().to_numpy().reshape(len(lines), -1)
    n, mean = total[-1, -1], total[-1, :-1] / total[-1, -1]
    return total[:-1, :-1] / n - np.outer(mean, mean)


def fit_whitening(rows: DataFrame, components: int = 8, grid: Grid = Grid(), column: str = "embedding") -> Whitening | None:
    """Learn the main axes of all usable vectors in ``column`` of ``rows``.

    If vectors differ in length, those of the most common length count (the
    greater one, if two are equally common).  There are fewer axes than
    ``components`` if the vectors vary in fewer directions, and none if all are
    equal.  None if there is no vector with an entry.
    """
    vectors = usable_vectors(rows, column).select(column)
    common = vectors.groupBy(F.size(column).alias("d")).count().where("d > 0").orderBy(F.desc("count"), F.desc("d")).first()
    if common is None:
        return None
    vectors = vectors.where(F.size(column) == common.d)
    sums = vectors.mapInArrow(partial(_column_sums, grid=grid, dimensions=common.d), "n long, sums array<long>")
    found = sums.select("n", F.posexplode("sums").alias("i", "x")).groupBy("i").agg(
        F.sum("n").alias("n"), F.sum(F.col("x").cast("decimal(38,0)")).alias("x")).orderBy("i").collect()
    n = found[0].n
    centre = np.array([int(r.x) // n for r in found])
    rest = np.array([int(r.x) % n for r in found])
    start = Whitening(grid, n, centre, rest, np.empty((common.d, 0)), np.empty(0), 0.0)
    covariance = _covariance(vectors, grid, common.d, start.deviations)
    variances, axes = main_axes(covariance)
    return Whitening(grid, n, centre, rest, axes[:, :components], variances[:components], float(np.trace(covariance)))


def _whitened(batches: Iterator[pa.RecordBatch], model: Whitening) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        x = model.grid.apply(batch.column(1), len(model.centre))
        gap = x - model.centre
        small = float(np.abs(gap).max(initial=0)) * max(float(np.abs(gap).max(initial=0)), model.n) * len(model.centre) < 2 ** 62
        gap, rest = (gap, model.rest) if small else (gap.astype(object), model.rest.astype(object))
        squares, cross = (gap * gap).sum(axis=1), (gap * rest).sum(axis=1)
        whole = pa.decimal128(38, 0)
        yield pa.record_batch([
            batch.column(0), pa.array(squares.tolist(), whole), pa.array(cross.tolist(), whole),
            pa.array(list(model.apply(x)), pa.list_(pa.float64()))], names=["vec_id", "squares", "cross", "whitened"])


def apply_whitening(rows: DataFrame, model: Whitening, key: str = "vec_id", column: str = "embedding") -> DataFrame:
    """Whiten the usable vectors of ``rows`` that have the model's length.

    One row per such row, repeated ones too: ``vec_id`` (from ``key``),
    ``deviation`` (the exact sum over dimensions of (n * x - S)^2, where S is the
    sum of all x; null from 38 digits on) and ``whitened``, one double per axis.
    """
    vectors = usable_vectors(rows, column).where(F.size(column) == len(model.centre))
    found = vectors.select(F.col(key).cast("long").alias("vec_id"), column).mapInArrow(
        partial(_whitened, model=model), "vec_id long, squares decimal(38,0), cross decimal(38,0), whitened array<double>")
    n, rest = f"cast({model.n} as decimal(19,0))", sum(int(r) ** 2 for r in model.rest)
    return found.select("vec_id", F.expr(
        f"try_add(try_multiply({n}, try_subtract(try_multiply({n}, squares), try_multiply(2, cross))), cast('{rest}' as decimal(38,0)))"
    ).alias("deviation"), "whitened")


def identity_error(rows: DataFrame, model: Whitening, column: str = "embedding") -> float:
    """How far the covariance of the whitened vectors is from the identity
    matrix: the largest difference of an entry, measured over all rows."""
    vectors = usable_vectors(rows, column).where(F.size(column) == len(model.centre)).select(column)
    covariance = _covariance(vectors, model.grid, len(model.centre), model.apply)
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0.0))
