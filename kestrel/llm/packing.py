"""Packing texts into training sequences of several permitted lengths.

Documents are dealt to blocks by hash, and each block is packed on its own,
longest piece first: a piece goes into the open sequence that it fills best,
or opens one of the permitted length whose cost per token, given what is left
to fill it with, is least.  In the end each sequence shrinks to the smallest
permitted length that holds its contents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_DOCS = 50_000


def best_fit(sizes: np.ndarray, capacities: tuple[int, ...], cost) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack ``sizes`` (descending, none above the largest capacity).

    Returns each piece's sequence number and offset, and each sequence's final
    length.  ``cost`` gives the cost of a sequence of a given length.
    """
    prices = [(c, cost(c)) for c in capacities]
    rooms: dict[int, list[int]] = {}
    open_rooms = 0  # bit r is set while some sequence has room for r more
    length, used = [], []
    bin_of, offset = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    left = int(sizes.sum())
    for i, size in enumerate(sizes.tolist()):
        left -= size
        fitting = open_rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            b = rooms[room].pop()
            if not rooms[room]:
                open_rooms &= ~(1 << room)
        else:
            room = min((p / min(c, size + left), c) for c, p in prices if c >= size)[1]
            b = len(length)
            length.append(room)
            used.append(0)
        bin_of[i], offset[i] = b, used[b]
        used[b] += size
        if room > size:
            rooms.setdefault(room - size, []).append(b)
            open_rooms |= 1 << (room - size)
    ordered = np.sort(np.array(capacities))
    return bin_of, offset, ordered[np.searchsorted(ordered, np.array(used, np.int64))] if used else np.zeros(0, np.int64)


def _pack_block(table: pa.Table, capacities: tuple[int, ...], overhead: int, attention: int) -> pa.Table:
    rows = table.sort_by([("n_tokens", "descending"), ("doc_id", "ascending"), ("start", "ascending")])
    # attention compares all tokens of a sequence, so its cost grows with the square of the length
    bins, offset, length = best_fit(rows.column("n_tokens").to_numpy(), capacities, lambda c: overhead + c + c * c / attention)
    return pa.table({
        "doc_id": rows.column("doc_id"), "start": rows.column("start"), "n_tokens": rows.column("n_tokens"),
        "sequence_id": pa.array((rows.column("block").to_numpy() << 32) + bins, pa.int64()),
        "offset": pa.array(offset, pa.int64()), "sequence_length": pa.array(length[bins], pa.int64())})


def count_tokens(text) -> F.Column:
    """The number of runs of characters other than white space."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def pack_sequences(docs: DataFrame, capacities: tuple[int, ...] = (512, 1024, 2048, 4096), overhead: int = 64,
                   attention: int = 32_768, tokens=count_tokens) -> DataFrame:
    """Place the whole texts of ``docs`` (doc_id, text) in sequences.

    A text longer than the largest capacity is cut into pieces of that length
    and a rest.  Returns one row per piece: ``doc_id``, ``start`` (its first
    token in the text), ``n_tokens``, ``sequence_id``, ``offset`` in the
    sequence and ``sequence_length`` (one of ``capacities``).  ``tokens``
    counts the tokens of a text column.  A sequence of c tokens costs ``overhead``
    + c + c * c / ``attention``, so neither the shortest nor the longest is always
    the cheapest to open.  Pieces of texts without doc_id have none either.  Null texts and texts without tokens have no piece.
    Repeated rows are packed as often as they occur.
    """
    largest = max(capacities)
    counted = docs.select(F.col("doc_id").cast("long").alias("doc_id"), tokens(F.col("text").cast("string")).alias("n"))
    blocks = -(-counted.count() // BLOCK_DOCS) or 1
    cut = counted.where("n > 0").select(
        "doc_id", "n", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("n") - 1) / largest))).alias("k"))
    cut = cut.select("doc_id", (F.col("k") * largest).alias("start"), F.least(F.col("n") - F.col("k") * largest, F.lit(largest)).alias("n_tokens"),
                     F.pmod(F.xxhash64("doc_id", "k"), F.lit(blocks)).alias("block"))
    return cut.groupBy("block").applyInArrow(
        lambda table: _pack_block(table, tuple(capacities), overhead, attention),
        "doc_id long, start long, n_tokens long, sequence_id long, offset long, sequence_length long")
