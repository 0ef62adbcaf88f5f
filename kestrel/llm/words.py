"""Vectorised word hashing over Arrow string columns.

The functions here run inside Spark tasks on one Arrow batch.  A batch is cut
into pieces of a few megabytes of UTF-8 so that the temporary arrays stay
small, whatever the number of rows in a batch; one text is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 20
WHITE_SPACE = b" \t\n\x0b\x0c\r"


def _random_words(seed: int, n: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(1, 1 << 63, n, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


_BYTE_CODES = _random_words(11, 256)
_FOLDED_CODES = _BYTE_CODES.copy()
_FOLDED_CODES[65:91] = _BYTE_CODES[97:123]
_POSITION = _random_words(12, 4096)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(WHITE_SPACE)] = True


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (a fixed bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def string_column(column) -> pa.Array:
    """One contiguous large_string array; null counts as the empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return pc.fill_null(column.cast(pa.large_string()), "")


def pieces(column, limit: int = PIECE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) of consecutive runs of whole texts."""
    texts = string_column(column)
    n = len(texts)
    if n == 0:
        return
    _, offs, data = texts.buffers()
    offsets = np.frombuffer(offs, np.int64, n + 1 + texts.offset)[texts.offset:]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        end = int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1
        end = min(max(end, row + 1), n)
        yield row, raw[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def word_hashes(data: np.ndarray, offsets: np.ndarray, fold_case: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words are runs of bytes other than ASCII white space.

    Returns the 64-bit hash of every word, the byte where each starts, and
    for each text the index of its first word (one more entry at the end).
    """
    n = len(data)
    if n == 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    space = _IS_SPACE[data]
    start = np.empty(n + 1, bool)
    start[0] = True
    start[1:] = space
    start[offsets] = True
    start = start[:n] & ~space
    starts = np.flatnonzero(start)
    firsts = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.zeros(0, np.uint64), starts, firsts
    at = np.arange(n, dtype=np.int32)
    at -= np.repeat(starts.astype(np.int32), np.diff(np.append(starts, n))) if starts[0] == 0 else \
        np.repeat(np.concatenate(([0], starts)).astype(np.int32), np.diff(np.concatenate(([0], starts, [n]))))
    codes = (_FOLDED_CODES if fold_case else _BYTE_CODES)[data]
    codes *= _POSITION[at & 4095]
    codes[space] = 0
    return mix(np.add.reduceat(codes, starts)), starts, firsts


def shingles(hashes: np.ndarray, firsts: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words of each text, and for each text the
    index of its first run.  A text of fewer words has one run: all of it."""
    counts = np.diff(firsts)
    runs = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    bounds = np.concatenate(([0], np.cumsum(runs)))
    begin = np.repeat(firsts[:-1] - bounds[:-1], runs) + np.arange(bounds[-1])
    length = np.minimum(np.repeat(counts, runs), n)
    padded = np.concatenate((hashes, np.zeros(n, np.uint64)))
    out = length.astype(np.uint64)
    for k in range(n):
        step = mix(out * np.uint64(0x9E3779B97F4A7C15) + padded[begin + k])
        out = step if k == 0 or length.min(initial=n) > k else np.where(length > k, step, out)
    return out, bounds


def distinct_sets(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's values sorted and without repeats, with new bounds."""
    parts = []
    sizes = np.zeros(len(bounds), np.int64)
    for i in range(len(bounds) - 1):
        part = np.sort(values[bounds[i]:bounds[i + 1]])
        if len(part) > 1:
            part = part[np.concatenate(([True], part[1:] != part[:-1]))]
        parts.append(part)
        sizes[i + 1] = len(part)
    return (np.concatenate(parts) if parts else values), np.cumsum(sizes)
