"""Random forests whose trees need not fit into memory.

Deep trees on many rows have millions of nodes, more than one process holds.
Here no process sees a whole tree.  Nodes with many rows are split in passes over
the table, in which tasks only count classes per bin.  Once a node has few rows,
these move together and one task grows everything below it.  Rows to classify
travel with the rows that the trees learn from and collect a vote from every tree.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions.hashing import key_hash
from kestrel.ml.boosting import Binning
from kestrel.operators.ranking import rank_within

#: Nodes that one pass over the table splits, and that a task splits at once.
NODES_AT_ONCE = 1000
#: Rows of all trees that one task finishes, about.
ROWS_PER_TASK = 500_000
#: Chances that a row is drawn at most 0, 1, 2, ... times into a sample of as many rows.
_DRAWN_AT_MOST = np.cumsum(np.exp(-1) / np.array([1, 1, 2, 6, 24, 120, 720, 5040, 40320]))


@dataclass(frozen=True)
class ForestSettings:
    """Each tree learns from its own sample with replacement and each node looks at
    the square root of the number of features.  Nodes with up to ``rows_together``
    rows are finished by one task."""
    classes: int
    features: int
    num_trees: int = 20
    max_depth: int = 20
    bins: int = 32
    seed: int = 7
    rows_together: int = 100_000

    def root(self, tree: int) -> int:
        """Nodes are numbered by tree, then in heap order from 1."""
        return (tree << (self.max_depth + 1)) + 1

    def place(self, nodes: np.ndarray) -> np.ndarray:
        """The number of each node within its tree."""
        return nodes & ((1 << (self.max_depth + 1)) - 1)

    def looks_at(self, nodes: np.ndarray) -> np.ndarray:
        """The features that each node may split on, drawn per node."""
        draws = _mixed(nodes[:, None] * 64 + np.arange(self.features) + (self.seed << 40))
        return np.argsort(draws, axis=1)[:, :int(np.ceil(np.sqrt(self.features)))]


def _mixed(keys: np.ndarray) -> np.ndarray:
    """Well spread 64-bit numbers, each fixed by its key."""
    z = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return z ^ (z >> np.uint64(31))


def _times_drawn(draw: np.ndarray, tree: int) -> np.ndarray:
    """How often each row is in the sample of ``tree``."""
    return np.searchsorted(_DRAWN_AT_MOST, (_mixed(draw + tree) >> np.uint64(11)) / 2.0 ** 53, side="right")


def learn_bins(rows: DataFrame, features: Sequence[str], bins: int = 32) -> Binning:
    """A bin for every value of features with up to ``bins`` values, else quantiles."""
    values = rows.select(F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features])).alias("v")).select("v.*").distinct()
    first = rank_within(values, ["feature"], [F.asc("value")], bins + 1).collect()
    share = [i / bins for i in range(1, bins)]
    quantiles = rows.select([F.percentile_approx(F.col(f).cast("double"), share, F.lit(100 * bins)).alias(f) for f in features]).first()
    edges = {}
    for f in features:
        few = sorted(r.value for r in first if r.feature == f)
        edges[f] = np.array(few[1:]) if len(few) <= bins else np.unique(np.array(quantiles[f]))
    return Binning(tuple(features), {}, edges)


def _packed(x: np.ndarray) -> pa.Array:
    """Each row of bytes as one binary value."""
    ends = np.arange(len(x) + 1, dtype=np.int32) * x.shape[1]
    return pa.Array.from_buffers(pa.binary(), len(x), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(x))])


def _unpacked(column: pa.Array, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, width)


def _binned(batches: Iterator[pa.RecordBatch], binning: Binning) -> Iterator[pa.RecordBatch]:
    for b in batches:
        yield pa.record_batch([*(b.column(c) for c in ("key", "label", "test", "draw")), _packed(binning.apply(b).T)],
                              names=["key", "label", "test", "draw", "x"])


def count_classes(at: np.ndarray, x: np.ndarray, label: np.ndarray, weight: np.ndarray, looks_at: np.ndarray, s: ForestSettings) -> np.ndarray:
    """(nodes, features looked at, bins, classes): the rows of every node."""
    shape, rows = (len(looks_at), s.bins, s.classes), np.arange(len(at))
    return np.stack([np.bincount((at * s.bins + x[rows, f[at]]) * s.classes + label, weight, int(np.prod(shape))).reshape(shape)
                     for f in looks_at.T], axis=1)


def best_cuts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per node the place of the best feature (-1 if none lowers the Gini impurity),
    the last bin that goes left, and the rows on both sides."""
    below = counts.cumsum(axis=2)
    whole = below[:, :, -1:]
    below = below[:, :, :-1]
    n, n_below = whole.sum(axis=-1), below.sum(axis=-1)
    n_above = n - n_below
    pure = np.einsum("nfbc,nfbc->nfb", below, below) / np.maximum(n_below, 1)
    above = whole - below
    pure += np.einsum("nfbc,nfbc->nfb", above, above) / np.maximum(n_above, 1)
    gain = np.where((n_below > 0) & (n_above > 0), pure - (whole ** 2).sum(axis=-1) / np.maximum(n, 1), 0).reshape(len(counts), -1)
    best, nodes = gain.argmax(axis=1), np.arange(len(counts))
    feature, cut = np.divmod(best, below.shape[2])
    sides = np.stack([n_below[nodes, feature, cut], n_above[nodes, feature, cut]], axis=1)
    return np.where(gain[nodes, best] > 1e-9 * n[:, 0, 0], feature, -1), cut, sides


@dataclass(frozen=True)
class _Splits:
    """Splits of the nodes with many rows, by node number."""
    nodes: np.ndarray
    feature: np.ndarray
    cut: np.ndarray

    def reached(self, tree: int, x: np.ndarray, s: ForestSettings) -> np.ndarray:
        """The last node that each row comes to in ``tree``."""
        node, moving = np.full(len(x), s.root(tree)), np.arange(len(x))
        while len(moving) and len(self.nodes):
            at = np.minimum(np.searchsorted(self.nodes, node[moving]), len(self.nodes) - 1)
            split = self.nodes[at] == node[moving]
            moving, at = moving[split], at[split]
            node[moving] += s.place(node[moving]) + (x[moving, self.feature[at]] > self.cut[at])
        return node


def _count(batches: Iterator[pa.RecordBatch], nodes: np.ndarray, splits: _Splits, s: ForestSettings) -> Iterator[pa.RecordBatch]:
    """What this task's rows add to the counts of ``nodes``."""
    looks_at, total = s.looks_at(nodes), 0
    for b in batches:
        learn = ~b.column("test").to_numpy(zero_copy_only=False)
        x, label, draw = _unpacked(b.column("x"), s.features)[learn], b.column("label").to_numpy()[learn], b.column("draw").to_numpy()[learn]
        for tree in np.unique(nodes >> (s.max_depth + 1)).tolist():
            node = splits.reached(tree, x, s)
            at = np.minimum(np.searchsorted(nodes, node), len(nodes) - 1)
            here = np.flatnonzero(nodes[at] == node)
            total = total + count_classes(at[here], x[here], label[here], _times_drawn(draw[here], tree), looks_at, s)
    if not np.isscalar(total):
        yield pa.record_batch([pa.array(nodes), pa.array([c.tobytes() for c in total], pa.binary())], names=["node", "counts"])


def _choose(parts: pa.Table, s: ForestSettings) -> pa.Table:
    """The split of one node from the counts of all tasks."""
    node = parts.column("node")[0].as_py()
    looks_at = s.looks_at(np.array([node]))[0]
    counts = sum(np.frombuffer(c.as_py()) for c in parts.column("counts")).reshape(1, len(looks_at), s.bins, s.classes)
    (feature,), (cut,), (sides,) = best_cuts(counts)
    return pa.table({"node": [node], "feature": pa.array([looks_at[feature] if feature >= 0 else -1], pa.int64()),
                     "cut": pa.array([cut], pa.int64()), "left": [float(sides[0])], "right": [float(sides[1])]})


def _split_large_nodes(rows: DataFrame, learning: int, s: ForestSettings) -> _Splits:
    """Split nodes until each has few rows, as many nodes as possible in one pass."""
    found, waiting = [], [s.root(t) for t in range(s.num_trees)] if learning > s.rows_together else []
    splits = _Splits(*(np.zeros(0, np.int64),) * 3)
    while waiting:
        now, waiting = np.array(sorted(waiting[:NODES_AT_ONCE])), waiting[NODES_AT_ONCE:]
        chosen = rows.mapInArrow(partial(_count, nodes=now, splits=splits, s=s), "node long, counts binary").groupBy("node").applyInArrow(
            lambda parts: _choose(parts, s), "node long, feature long, cut long, left double, right double").where("feature >= 0").collect()
        for r in chosen:
            place = int(s.place(np.array(r.node)))
            children = [r.node + place + side for side, n in enumerate((r.left, r.right)) if n > s.rows_together]
            waiting += children if place.bit_length() < s.max_depth else []
        found = sorted([*found, *((r.node, r.feature, r.cut) for r in chosen)])
        splits = _Splits(*np.array(found, np.int64).reshape(-1, 3).T)
    return splits


def _dealt(batches: Iterator[pa.RecordBatch], splits: _Splits, s: ForestSettings) -> Iterator[pa.RecordBatch]:
    """Every row once per tree that learns from it or classifies it, with the node it comes to."""
    for b in batches:
        test, draw, x = b.column("test").to_numpy(zero_copy_only=False), b.column("draw").to_numpy(), _unpacked(b.column("x"), s.features)
        for tree in range(s.num_trees):
            times = np.where(test, 0, _times_drawn(draw, tree))
            here = np.flatnonzero(test | (times > 0))
            yield pa.record_batch([pa.array(splits.reached(tree, x[here], s)), *(b.column(c).take(pa.array(here)) for c in ("key", "label")),
                                   pa.array(times[here], pa.int32()), _packed(x[here])], names=["node", "key", "label", "times", "x"])


def _finish(batches: Iterator[pa.RecordBatch], s: ForestSettings) -> Iterator[pa.RecordBatch]:
    """Grow all nodes below the given ones, level by level, and let the leaves vote."""
    table = [(b.column("node").to_numpy(), b.column("key").to_numpy(), b.column("label").to_numpy(), b.column("times").to_numpy(),
              _unpacked(b.column("x"), s.features)) for b in batches]
    if not table:
        return
    node, key, label, times, x = (np.concatenate(c) for c in zip(*table))
    del table
    nodes, at = np.unique(node, return_inverse=True)
    row = np.arange(len(at))
    while len(row):
        row = row[np.argsort(at, kind="stable")]
        at = np.sort(at)
        classes = np.bincount(at * s.classes + label[row], times[row], len(nodes) * s.classes).reshape(-1, s.classes)
        total = classes.sum(axis=1)
        feature, cut = np.full(len(nodes), -1), np.zeros(len(nodes), np.int64)
        mixed = np.flatnonzero((classes.max(axis=1) < total) & (s.place(nodes) < 1 << s.max_depth))
        starts, ends = np.searchsorted(at, mixed), np.searchsorted(at, mixed, side="right")
        for i in range(0, len(mixed), NODES_AT_ONCE):
            some = mixed[i:i + NODES_AT_ONCE]
            mine = np.arange(starts[i], ends[i + len(some) - 1])
            place = np.minimum(np.searchsorted(some, at[mine]), len(some) - 1)
            mine, place = (v[(some[place] == at[mine]) & (times[row[mine]] > 0)] for v in (mine, place))
            looks_at = s.looks_at(nodes[some])
            best, cut[some], _ = best_cuts(count_classes(place, x[row[mine]], label[row[mine]], times[row[mine]], looks_at, s))
            feature[some] = np.where(best >= 0, looks_at[np.arange(len(some)), best], -1)
        goes_on = feature[at] >= 0
        votes = np.flatnonzero(~goes_on & (times[row] == 0))
        share = classes[at[votes]] / np.maximum(total[at[votes]], 1)[:, None]
        yield pa.record_batch([*(pa.array(c[row[votes]]) for c in (key, label)), _packed(x[row[votes]]), *map(pa.array, share.T)],
                              names=["key", "label", "x", *(f"p{c}" for c in range(s.classes))])
        split = np.flatnonzero(feature >= 0)
        row, at = row[goes_on], at[goes_on]
        right = x[row, feature[at]] > cut[at]
        at = 2 * np.searchsorted(split, at) + right
        nodes = (nodes[split] + s.place(nodes[split]))[:, None] + [0, 1]
        nodes = nodes.ravel()


def forest_predictions(rows: DataFrame, key: str, label: str, features: Sequence[str], test: str, classes: int, num_trees: int = 20,
                       max_depth: int = 20, seed: int = 7, rows_together: int = 100_000) -> DataFrame:
    """(``key``, ``label``, prediction) of every row marked ``test``, by a forest that
    learns from the others.  Labels are 0 to ``classes`` - 1 and ``key`` is a number;
    rows with equal keys are drawn alike."""
    s = ForestSettings(classes, len(features), num_trees, max_depth, seed=seed, rows_together=rows_together)
    binning = learn_bins(rows.where(~F.col(test)), features, s.bins)
    chosen = rows.select(F.col(key).cast("long").alias("key"), F.col(label).cast("int").alias("label"), F.col(test).alias("test"),
                         F.shiftright(key_hash(seed, key), 1).alias("draw"), *[F.col(f).cast("double").alias(f) for f in features])
    binned = chosen.mapInArrow(partial(_binned, binning=binning), "key long, label int, test boolean, draw long, x binary").repartition(
        rows.sparkSession.sparkContext.defaultParallelism).persist()
    try:
        learning, everything = binned.agg(F.count_if(~F.col("test")), F.count(F.lit(1))).first()
        splits = _split_large_nodes(binned, learning, s)
    finally:
        binned.unpersist()
    tasks = max(num_trees, -(-everything * num_trees // ROWS_PER_TASK))
    shares = [f"p{c}" for c in range(classes)]
    votes = binned.mapInArrow(partial(_dealt, splits=splits, s=s), "node long, key long, label int, times int, x binary").repartition(
        tasks, "node").mapInArrow(partial(_finish, s=s), "key long, label int, x binary, " + ", ".join(f"{p} double" for p in shares))
    # Rows that are equal in everything get equal votes, each its own.
    voted = votes.groupBy("key", "label", "x").agg(F.count(F.lit(1)).alias("n"), F.array(*[F.round(F.sum(p), 9) for p in shares]).alias("p"))
    return voted.select(F.col("key").alias(key), F.col("label").alias(label), (F.array_position("p", F.array_max("p")) - 1).cast("int").alias("prediction"),
                        F.explode(F.sequence(F.lit(1), (F.col("n") / num_trees).cast("int"))).alias("copy")).drop("copy")
