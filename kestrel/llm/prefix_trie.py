"""The prefix tree of conversations: which beginnings many of them share.

Every turn has an id of fixed width, the digest of its role and text, so a
conversation is one byte string and conversations that begin alike are
neighbours in sorted order.  Spark sorts them into ranges; each range is put in
a radix tree of its own, in which only depths at the end of a turn are nodes of
the result.  A node that lies on the first or last path of its range may go on
in the next one.  These few nodes are added up afterwards: all their figures
are sums, once what two ranges have in common is counted in the first only.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.radix_tree import RadixTree
from kestrel.llm.storage import stored

#: Bytes of a turn id.
WIDTH = 16
#: A range is given about this many turns, which bounds the memory of its task.
RANGE_TURNS = 500_000

NODES = pa.schema([
    ("id", pa.binary()), ("parent_id", pa.binary()), ("on_last", pa.bool_()), ("conv_id", pa.int64()), ("depth", pa.int64()),
    ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()), ("n_children", pa.int64()), ("n_leaves", pa.int64()),
    ("size", pa.int64()), ("all_sizes", pa.int64()), ("own_sizes", pa.int64()), ("ends", pa.binary())])
NODES_SQL = ("id binary, parent_id binary, on_last boolean, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
             "n_leaves long, size long, all_sizes long, own_sizes long, ends binary")


def turn_sequences(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: ``conv_id``, ``key`` (its turn ids in order)
    and ``sizes`` (the code points of each text)."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    turn = F.struct("turn", digest.alias("digest"), F.length(text).alias("size"))
    rows = turns.select("conv_id", turn.alias("t"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id", F.lit(None).cast(rows.schema["t"].dataType).alias("t")))
    return rows.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list("t")).alias("t")).select(
        "conv_id", F.unhex(F.array_join("t.digest", "")).alias("key"), F.col("t.size").alias("sizes"))


class _Sequences:
    """The different sequences of one range, in order, with the number, the
    smallest id and the digest of all ids of the conversations equal to each."""

    def __init__(self):
        self.tree = RadixTree()
        self.keys = [None, None]  # the first and the last one
        self.sizes, self.count, self.first, self.ends = [], [], [], []
        self.digest = None

    def add(self, batch: pa.RecordBatch) -> None:
        sizes = batch.column("sizes")
        for i, (key, conv_id) in enumerate(zip(batch.column("key").to_pylist(), batch.column("conv_id").to_pylist())):
            if key == self.keys[1]:
                self.count[-1] += 1
                self.digest.update(b",%d" % conv_id)
                continue
            self.close()
            self.digest = hashlib.sha256(b"%d" % conv_id)
            self.keys = [key if self.keys[0] is None else self.keys[0], key]
            self.tree.insert(key, len(self.count))
            self.sizes.append(sizes[i].as_py())
            self.count.append(1)
            self.first.append(conv_id)

    def close(self) -> None:
        """End the digest of the last sequence."""
        if self.digest is not None:
            self.ends.append(self.digest.digest())
            self.digest = None


class _Figures:
    """Sums over the sequences below a place of the tree, from number ``low``
    to ``high``.  ``tops`` counts the nearest nodes of the result, ``levels``
    lists those on the node's own path, the deepest first."""
    __slots__ = ("n", "first", "leaves", "all_sizes", "own_sizes", "tops", "low", "high", "levels", "parent")

    def __init__(self):
        self.n = self.leaves = self.all_sizes = self.own_sizes = self.tops = 0
        self.first = self.low = self.high = self.parent = None
        self.levels = []

    def add(self, n, first, leaves, all_sizes, own_sizes, tops, low, high) -> None:
        self.n += n
        self.leaves += leaves
        self.all_sizes += all_sizes
        self.own_sizes += own_sizes
        self.tops += tops
        self.first = first if self.first is None else min(self.first, first)
        self.low = low if self.low is None else min(self.low, low)
        self.high = high if self.high is None else max(self.high, high)


def _range_nodes(s: _Sequences) -> Iterator[tuple]:
    """All nodes of one range as rows of ``NODES``."""
    places = s.tree.from_the_top()
    for node, _, _ in places:
        node.data = _Figures()
    for node, above, end in reversed(places):
        f, e = node.data, node.entry
        if e >= 0:
            f.add(s.count[e], s.first[e], int(not f.tops), 0, 0, 0, e, e)
        start = end - len(node.path) if above else -1
        for depth in range(end // WIDTH, start // WIDTH, -1):
            size = s.sizes[f.low][depth - 1] if depth else 0
            f.all_sizes += f.n * size
            f.own_sizes += size
            ends = s.ends[e] if e >= 0 and depth * WIDTH == end else None
            f.levels.append((depth, f.tops, size, f.all_sizes, f.own_sizes, ends))
            f.tops = 1
        if above:
            above.data.add(f.n, f.first, f.leaves, f.all_sizes, f.own_sizes, f.tops, f.low, f.high)
    last = len(s.count) - 1
    for node, above, _ in places:
        f = node.data
        f.parent = above.data.parent if above else (None, None)
        on_last = f.high == last
        for depth, children, size, all_sizes, own_sizes, ends in reversed(f.levels):
            shared = on_last or f.low == 0
            name = hashlib.md5(s.keys[on_last][:depth * WIDTH]).digest() if shared else None
            yield (name, f.parent[0], on_last, f.first, depth, f.parent[1], f.n, children, f.leaves, size, all_sizes, own_sizes, ends)
            f.parent = (name, f.first)


def _build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sequences = _Sequences()
    for batch in batches:
        sequences.add(batch)
    sequences.close()
    if sequences.count:
        rows = _range_nodes(sequences)
        while part := list(islice(rows, 20_000)):
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*part), NODES)], schema=NODES)


def _joined(shared: DataFrame) -> DataFrame:
    """One row per node that lies on the edge of a range, over all ranges.

    A node that an earlier range has as well is foreign here.  Foreign nodes
    are all on the range's first path, and those below a foreign node have been
    counted in its figures once too often.
    """
    same, here = Window.partitionBy("id"), Window.partitionBy("range")
    rows = shared.withColumn("foreign", F.min("range").over(same) < F.col("range")).withColumn(
        # the last sequence of a range is no leaf if it goes on in the next one
        "goes_on", F.col("on_last") & F.col("ends").isNotNull() & (F.col("n_children") == 0) & (F.max("range").over(same) > F.col("range")))
    upwards = here.orderBy(F.desc("depth")).rangeBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("known_sizes", F.sum(F.when(F.col("foreign"), F.col("size")).otherwise(0)).over(upwards)).withColumn(
        "known_depth", F.max(F.when(F.col("foreign"), F.col("depth"))).over(here)).withColumn("leaf_goes_on", F.max("goes_on").over(here))
    known_child = F.col("foreign") & (F.col("depth") < F.col("known_depth"))
    return rows.groupBy("id").agg(
        F.first("parent_id").alias("parent_id"), F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"),
        F.sum("n_convs").alias("n_convs"), F.sum(F.col("n_children") - known_child.cast("long")).alias("n_children"),
        F.sum(F.col("n_leaves") - (F.col("on_last") & F.col("leaf_goes_on")).cast("long")).alias("n_leaves"), F.sum("all_sizes").alias("all_sizes"),
        F.sum(F.col("own_sizes") - F.when(F.col("foreign"), F.col("known_sizes")).otherwise(0)).alias("own_sizes"), F.max("ends").alias("ends"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, range_turns: int = RANGE_TURNS) -> DataFrame:
    """The prefix tree of ``turns`` (conv_id, turn, role, text).

    Conversations are ordered by turn, null first; turns of one number are put
    in a fixed order.  A null role or text is empty.  ``conversations``
    (conv_id) names further ones, which may be without turns.  A node stands for
    a sequence of turns with which at least one conversation begins; the root,
    at depth 0, is the empty one.  Returns one row per node:

    * ``conv_id``: the smallest member, that is conversation which begins so;
    * ``depth``, ``parent_conv_id`` (the smallest member of the parent; null at the root);
    * ``n_convs`` members, ``n_children``, ``n_leaves`` (childless nodes below it, itself included);
    * ``saved_tokens``: the code points that need no second computation if every
      node's last text is computed once for all members, summed over its subtree;
    * ``ends_sha256``: the digest of the ids of the conversations that end here,
      ascending and joined by commas.

    A conversation is one record and has to fit in a task's memory as ids of its
    turns.  No conversations give no nodes.
    """
    sequences = stored(turn_sequences(turns, conversations), "turn-sequences")
    total = sequences.agg(F.sum(F.size("sizes") + 1)).first()[0] or 0
    ranges = max(int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions")), total // range_turns + 1)
    nodes = stored(sequences.repartitionByRange(ranges, "key").sortWithinPartitions("key", "conv_id").mapInArrow(
        _build, NODES_SQL).withColumn("range", F.spark_partition_id()), "trie-nodes")
    shared = stored(_joined(nodes.where("id is not null")), "trie-edges")
    columns = ["parent_id", "conv_id", "depth", "n_convs", "n_children", "n_leaves", "all_sizes", "own_sizes", "ends"]
    rows = nodes.where("id is null").select(*columns, "parent_conv_id").unionByName(
        shared.select(*columns, F.lit(None).cast("long").alias("parent_conv_id")))
    parents = shared.select(F.col("id").alias("parent_id"), F.col("conv_id").alias("shared_parent"))
    nobody = F.sha2(F.lit("").cast("binary"), 256)
    return rows.join(parents, "parent_id", "left").select(
        "conv_id", "depth", F.coalesce("shared_parent", "parent_conv_id").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
        (F.col("all_sizes") - F.col("own_sizes")).alias("saved_tokens"), F.coalesce(F.lower(F.hex("ends")), nobody).alias("ends_sha256"))
