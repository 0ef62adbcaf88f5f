"""Approximate nearest neighbours by multiprobe p-stable hashing.

Vectors are scaled to length one.  A table hashes a vector with several random
projections, each cut into steps; near vectors tend to fall into the same or
an adjacent step.  A query looks not only into its own bucket but also into
those reached by small moves, in the order of how likely each holds a near
vector (the squared distances to the crossed borders).  What the tables find
is merged and ranked by the exact cosine.

All rows are indexed.  Queries and rows meet in blocks, a few thousand at a
time, and each block returns only its best rows for each query.
"""

from __future__ import annotations

import heapq
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TABLES, PROJECTIONS, STEP, PROBES = 20, 12, 2.5, 100
BLOCK, QUERY_BLOCK = 4096, 256


def _buckets(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Step numbers and positions inside the step, by row, table and
    projection; and the multipliers that turn steps into a bucket name."""
    rng = np.random.default_rng(41)
    lines = rng.normal(size=(unit.shape[1], TABLES * PROJECTIONS)) / STEP
    at = (unit @ lines + rng.random(TABLES * PROJECTIONS)).reshape(len(unit), TABLES, PROJECTIONS)
    return np.floor(at).astype(np.int64), at - np.floor(at), rng.integers(1, 1 << 62, PROJECTIONS)


def probe_order(inside: np.ndarray, probes: int) -> list[np.ndarray]:
    """Moves to try from a position inside a bucket, likeliest first."""
    m = len(inside)
    distance = np.concatenate([inside, 1 - inside]) ** 2
    order = np.argsort(distance, kind="stable")
    distance = distance[order].tolist()
    moves, heap = [np.zeros(m, np.int64)], [(distance[0], (0,))]
    while heap and len(moves) < probes:
        total, chosen = heapq.heappop(heap)
        borders = order[list(chosen)]
        if len(set((borders % m).tolist())) == len(chosen):
            move = np.zeros(m, np.int64)
            move[borders % m] = np.where(borders < m, -1, 1)
            moves.append(move)
        last = chosen[-1]
        if last + 1 < 2 * m:
            heapq.heappush(heap, (total + distance[last + 1], (*chosen, last + 1)))
            heapq.heappush(heap, (total + distance[last + 1] - distance[last], (*chosen[:-1], last + 1)))
    return moves


def _vectors(ids, column):
    """(ids, matrix) for each vector length in an Arrow column."""
    sizes = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    begin = np.cumsum(sizes) - sizes
    # the cosine does not depend on the length, but squares of extreme components overflow
    largest = np.maximum.reduceat(np.abs(values), begin) if len(begin) else np.zeros(0)
    values /= np.repeat(np.where((largest > 1e100) | (largest < 1e-100), largest, 1.0), sizes)
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        yield ids[rows], values[begin[rows][:, None] + np.arange(size)]


def _indexed(batches):
    """Blocks of vectors with their bucket names."""
    for batch in batches:
        for ids, vectors in _vectors(batch.column("vec_id").to_numpy(), batch.column("embedding").combine_chunks() if isinstance(batch.column("embedding"), pa.ChunkedArray) else batch.column("embedding")):
            for i in range(0, len(ids), BLOCK):
                part = vectors[i:i + BLOCK]
                steps, _, names = _buckets(part / np.linalg.norm(part, axis=1)[:, None])
                yield pa.record_batch([pa.array([part.shape[1]]), pa.array([ids[i:i + BLOCK].tobytes()]), pa.array([part.tobytes()]),
                                       pa.array([(steps * names).sum(axis=2).tobytes()])], names=["size", "ids", "vectors", "buckets"])


def _probed(table: pa.Table) -> pa.Table:
    """One block of queries with the buckets that each looks into."""
    out = []
    table = table.combine_chunks()
    column = table.column("embedding").combine_chunks()
    for ids, vectors in _vectors(table.column("vec_id").to_numpy(), column):
        steps, inside, names = _buckets(vectors / np.linalg.norm(vectors, axis=1)[:, None])
        probes = np.zeros((len(ids), TABLES, PROBES), np.int64)
        for i in range(len(ids)):
            for t in range(TABLES):
                moves = np.stack(probe_order(inside[i, t], PROBES))
                found = ((steps[i, t] + moves) * names).sum(axis=1)
                probes[i, t] = np.resize(found, PROBES)
        out.append((vectors.shape[1], table.column("block")[0].as_py(), ids.tobytes(), vectors.tobytes(), probes.tobytes()))
    kinds = (pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary())
    return pa.table([pa.array([x[j] for x in out], kind) for j, kind in enumerate(kinds)], names=["size", "block", "query_ids", "queries", "probes"])


def _nearest(batches, k: int):
    for batch in batches:
        for row in batch.to_pylist():
            size = row["size"]
            ids, query_ids = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["query_ids"], np.int64)
            vectors, queries = np.frombuffer(row["vectors"]).reshape(-1, size), np.frombuffer(row["queries"]).reshape(-1, size)
            buckets, probes = np.frombuffer(row["buckets"], np.int64).reshape(-1, TABLES), np.frombuffer(row["probes"], np.int64).reshape(-1, TABLES, PROBES)
            found = np.zeros((len(queries), len(vectors)), bool)
            for t in range(TABLES):
                names, place = np.unique(buckets[:, t], return_inverse=True)
                at = np.minimum(np.searchsorted(names, probes[:, t]), len(names) - 1)
                hit = np.zeros((len(queries), len(names)), bool)
                q, p = np.nonzero(names[at] == probes[:, t])
                hit[q, at[q, p]] = True
                found |= hit[:, place]
            found[found.sum(axis=1) < k + 1] = True  # too few here: look at all
            found &= ids != query_ids[:, None]
            length, query_length = np.linalg.norm(vectors, axis=1), np.linalg.norm(queries, axis=1)
            near = np.where(found, queries @ vectors.T / length / query_length[:, None], -np.inf)
            out = []
            for i in range(len(queries)):
                limit = np.partition(near[i], -k)[-k] if near.shape[1] > k else -np.inf
                rows = np.flatnonzero(found[i] & (near[i] >= limit - 1e-9))
                exact = (vectors[rows] * queries[i]).sum(axis=1) / (length[rows] * query_length[i])
                best = np.lexsort((ids[rows], -exact))[:k]
                out.append((np.full(len(best), query_ids[i]), ids[rows][best], exact[best]))
            yield pa.record_batch([pa.array(np.concatenate([x[j] for x in out])) for j in range(3)], names=["query_id", "vec_id", "score"])


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` for each of ``queries`` (both
    vec_id, embedding), by cosine.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, nearest
    first and ties by vec_id; a query does not find rows of its own vec_id.
    Vectors that are null, empty or zero or hold null or non-finite components
    take no part, nor do rows without vec_id.  Queries of one vec_id are one query,
    with the smallest of their vectors, and a vec_id is found once; vectors of other lengths than
    the query's are not compared with it.
    """
    def usable(df):
        df = df.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
        finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return df.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))

    queries = usable(queries).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    blocks = -(-queries.count() // QUERY_BLOCK) or 1
    # a stated number of partitions, so that small blocks are not merged into one task
    asked = queries.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks))).repartition(blocks, "block").groupBy("block").applyInArrow(
        _probed, "size long, block long, query_ids binary, queries binary, probes binary")
    index = usable(vectors).mapInArrow(_indexed, "size long, ids binary, vectors binary, buckets binary")
    met = index.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))).join(asked, ["size", "block"])
    best = met.mapInArrow(partial(_nearest, k=k), "query_id long, vec_id long, score double").groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
