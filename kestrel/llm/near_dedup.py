"""Near-duplicate documents by a Hamming join of MinHash signatures.

A document is the set of its word shingles.  Its signature has
``chunks * width`` positions, each the minimum of the set under another hash
function: two documents agree in a position with a probability of their
similarity.  The signatures are joined by pigeonhole:
cut into ``chunks`` pieces, two signatures that differ in at most
``2 * chunks - 1`` positions have a piece with at most one difference.  Each
document is therefore listed under every piece with every single position
left out, and signatures within that distance always meet under some key.

Documents with equal sets are one node from the start.  Under each key the
members are compared with one of them, not with each other, so that a large
group of copies costs one comparison per copy.  Where members are still in
different groups after that, they are compared with four more members, and
last with all members of other groups.  These pairs must first pass an odd
sketch: the parity of the number of shingles in each of 512 hash buckets.
Two sketches never differ in more buckets than the sets differ in shingles,
so a pair that is left out here cannot be similar enough.  All links are confirmed on the full sets.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.components import connected_components
from kestrel.llm.storage import stored
from kestrel.llm.words import _random_words, distinct_sets, mix, pieces, shingles, word_hashes


SKETCH_BITS = 512


def _sets(column, words: int):
    for first, data, offsets in pieces(column):
        hashes, _, firsts = word_hashes(data, offsets)
        yield first, *distinct_sets(*shingles(hashes, firsts, words))


def _signatures(batches, words: int, chunks: int, width: int):
    """doc_id, set size, a 128-bit name of the set, the keys to join on, and
    the odd sketch of the set."""
    places = chunks * width
    rng = _random_words(21, places)
    factor, shift = (rng >> np.uint64(32)).astype(np.uint32) | np.uint32(1), rng.astype(np.uint32)
    salt = _random_words(22, places)
    for batch in batches:
        n = batch.num_rows
        size = np.zeros(n, np.int64)
        name = np.zeros((n, 2), np.uint64)
        keys = np.zeros((n, places), np.uint64)
        sketch = np.zeros((n, SKETCH_BITS // 64), np.int64)
        for first, values, bounds in _sets(batch.column("text"), words):
            rows = first + np.arange(len(bounds) - 1)
            size[rows] = np.diff(bounds)
            full = np.flatnonzero(np.diff(bounds))
            if not len(full):
                continue
            bucket = np.repeat(np.arange(len(rows)) * SKETCH_BITS, np.diff(bounds)) + (values % np.uint64(SKETCH_BITS)).astype(np.int64)
            odd = (np.bincount(bucket, minlength=len(rows) * SKETCH_BITS) & 1).astype(np.uint8)
            sketch[rows] = np.packbits(odd).view(np.int64).reshape(len(rows), -1)
            at, rows = bounds[:-1][full], rows[full]
            name[rows, 0] = np.add.reduceat(values, at)
            name[rows, 1] = np.add.reduceat(mix(values), at)
            short = (values >> np.uint64(32)).astype(np.uint32) ^ values.astype(np.uint32)
            low = np.empty((len(full), places), np.uint64)
            for k in range(places):
                low[:, k] = np.minimum.reduceat(short * factor[k] + shift[k], at)
            code = mix(low * np.uint64(0x9E3779B97F4A7C15) + salt)
            total = code.reshape(-1, chunks, width).sum(axis=2, dtype=np.uint64)
            keys[rows] = mix(np.repeat(total, width, axis=1) - code + salt)
        used = np.flatnonzero(size)
        offsets = np.concatenate(([0], np.cumsum(np.where(size > 0, places, 0)))).astype(np.int32)
        yield pa.record_batch([
            batch.column("doc_id"), pa.array(size),
            pa.array([name[i].tobytes() for i in range(n)], pa.binary()),
            pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys[used].ravel().view(np.int64))),
            pa.array(list(sketch), pa.list_(pa.int64()))],
            names=["doc_id", "n_shingles", "set_name", "keys", "sketch"])


def _confirmed(batches, words: int, percent: int):
    """The links (a, b) whose full sets are similar enough."""
    last_text, last = None, None
    for batch in batches:
        left, right = batch.column("text_a"), batch.column("text_b")
        keep = np.zeros(batch.num_rows, bool)
        for first, values, bounds in _sets(right, words):
            for i in range(len(bounds) - 1):
                text = left[first + i].as_py() or ""
                if text != last_text:
                    last_text, last = text, next(_sets(pa.array([text]), words))[1]
                mine = values[bounds[i]:bounds[i + 1]]
                # both sides are sorted and free of repeats
                both = np.sort(np.concatenate((last, mine)), kind="stable")
                same = int((both[1:] == both[:-1]).sum())
                keep[first + i] = 100 * same >= percent * (len(both) - same) and same > 0
        yield pa.record_batch([batch.column("a"), batch.column("b")], names=["a", "b"]).filter(pa.array(keep))


def _may_link(percent: int):
    """Whether the sketches leave room for the similarity asked for."""
    differing = sum((F.bit_count(F.col(f"s{i}").bitwiseXOR(F.col(f"t{i}"))) for i in range(SKETCH_BITS // 64)), F.lit(0))
    return (100 + percent) * differing <= (100 - percent) * (F.col("n_shingles") + F.col("n_other"))


def _divided(shared: DataFrame, groups: DataFrame, nodes: DataFrame) -> DataFrame:
    """The members of the keys under which more than one group meets."""
    member = shared.select("key", "node").join(groups, "node", "left").select(
        "key", "node", F.coalesce("component", "node").alias("component"))
    mixed = member.groupBy("key").agg(F.min("component").alias("c"), F.max("component").alias("d")).where("c < d").select("key")
    return member.join(mixed, "key").join(nodes.select("node", "n_shingles", *[F.col("sketch")[i].alias(f"s{i}") for i in range(SKETCH_BITS // 64)]), "node")


def _some_members(member: DataFrame, count: int = 4) -> DataFrame:
    """Up to ``count`` members of each key, chosen by hash."""
    picks = [F.min(F.struct(F.xxhash64("node", F.lit(i)), "node"))["node"] for i in range(count)]
    return member.groupBy("key").agg(F.array_distinct(F.array(*picks)).alias("picked")).select("key", F.explode("picked").alias("node"))


def near_duplicate_classes(docs: DataFrame, words: int = 5, percent: int = 80, chunks: int = 10, width: int = 6) -> DataFrame:
    """Group ``docs`` (doc_id, text) by similarity of their word shingles.

    Returns one row per input row: ``doc_id``, ``n_shingles`` (size of its
    shingle set), ``component_id`` (the smallest doc_id it is linked with,
    directly or over others, itself included) and ``kept`` (whether that is
    its own).  Texts are linked when 100 * common shingles >= ``percent`` *
    all shingles of both.  A text of fewer than ``words`` words has one
    shingle; null texts and texts without words have none and are linked with
    nothing.  A row without doc_id stays alone, with a null component.  Other
    columns of ``docs`` are not looked at.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sets = stored(docs.mapInArrow(partial(_signatures, words=words, chunks=chunks, width=width),
                                  "doc_id long, n_shingles long, set_name binary, keys array<long>, sketch array<long>"), "signatures")
    named = sets.where("n_shingles > 0 and doc_id is not null")
    first = named.groupBy("set_name").agg(F.min("doc_id").alias("node"))
    nodes = sets.join(first, "set_name").where("doc_id = node")
    keyed = nodes.select("node", F.explode("keys").alias("key"))
    ends = keyed.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    shared = stored(keyed.join(ends.select("key", "low"), "key"), "buckets")
    star = stored(shared.where("node > low").select(F.col("low").alias("a"), F.col("node").alias("b")).distinct(), "pairs")
    groups = connected_components(_confirm(star, docs, words, percent))
    tried = star
    for everyone in (False, True):
        member = stored(_divided(shared, groups, nodes), "divided")
        other = member if everyone else member.join(_some_members(member), ["key", "node"])
        other = other.select("key", F.col("node").alias("b"), F.col("component").alias("theirs"),
                             F.col("n_shingles").alias("n_other"), *[F.col(f"s{i}").alias(f"t{i}") for i in range(SKETCH_BITS // 64)])
        more = member.join(other, "key").where("component < theirs" if everyone else "component != theirs").where(_may_link(percent)).select(
            F.least("node", "b").alias("a"), F.greatest("node", "b").alias("b")).distinct()
        more = stored(more.join(tried, ["a", "b"], "left_anti"), "pairs")
        tried = tried.unionByName(more)
        # the groups found so far stand for the links that made them
        known = groups.select(F.col("component").alias("a"), F.col("node").alias("b"))
        groups = connected_components(known.unionByName(_confirm(more, docs, words, percent)))
    classes = first.join(groups, first["node"] == groups["node"], "left").select(
        "set_name", F.coalesce("component", first["node"]).alias("component"))
    return sets.drop("keys", "sketch").join(classes, "set_name", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id")).alias("component_id")).withColumn(
        "kept", F.col("component_id").eqNullSafe(F.col("doc_id")))


def _confirm(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    texts = docs.where("doc_id is not null")
    both = pairs.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b").join(
        texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
    return both.select("a", "b", "text_a", "text_b").mapInArrow(partial(_confirmed, words=words, percent=percent), "a long, b long")
