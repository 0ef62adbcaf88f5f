"""Removal of passages that an earlier document has, by sorted suffixes.

A byte goes if a string of ``LENGTH`` bytes over it also starts in a document
with a smaller doc_id.  Sorting every suffix of a corpus would exchange each
byte fifty times, so only some suffixes take part, chosen by content: every
string of ``LENGTH`` bytes holds an anchor (the run of ``GRAM`` bytes with the
least hash), and equal strings have theirs at the same place.

1. Anchors are exchanged as hashes, to find those that occur more than once.
2. The suffixes at these anchors, with the few bytes before them, are sorted
   within each block of documents; equal ones are settled there and then, and
   the rest is exchanged as front-coded sorted runs.
3. The runs are merged with a tree of losers that remembers common prefixes:
   most comparisons look at two numbers, and no byte known to be equal is read
   again.  The common prefixes of neighbours then tell which strings around
   each anchor occur in an earlier document.
4. The covered bytes are cut from the documents.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.words import _BYTE_CODES, mix, pieces

LENGTH, GRAM = 50, 24
REACH = LENGTH - GRAM  # how far before its anchor a string may begin
BLOCK_BYTES = 16 << 20
LAST = (1 << 63) - 1  # rank of a null doc_id
CODEC = "zstd"


def _pack(*arrays: np.ndarray) -> bytes:
    raw = b"".join(np.ascontiguousarray(a).tobytes() for a in arrays)
    head = np.array([len(raw), *(a.nbytes for a in arrays)], np.int64).tobytes()
    return head + pa.compress(raw, codec=CODEC, asbytes=True)


def _unpack(blob: bytes, *kinds) -> list[np.ndarray]:
    head = np.frombuffer(blob, np.int64, len(kinds) + 1)
    raw = pa.decompress(blob[head.nbytes:], decompressed_size=int(head[0]), codec=CODEC, asbytes=True)
    ends = np.cumsum(head[1:])
    return [np.frombuffer(raw[end - size:end], kind) for kind, size, end in zip(kinds, head[1:], ends)]


def _slide(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over each run of ``width`` values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the anchors in ``data`` and their 48-bit hashes."""
    n = len(data)
    if n < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    eight = _BYTE_CODES[data]
    for step, factor in ((1, 0x9E3779B97F4A7C15), (2, 0xC2B2AE3D27D4EB4F), (4, 0x165667B19E3779F9)):
        eight = eight[:-step] * np.uint64(factor) + eight[step:]
    size = n - GRAM + 1
    gram = (eight[:size] * np.uint64(0xD6E8FEB86659FD93) + eight[8:size + 8]) * np.uint64(0xA0761D6478BD642F) + eight[16:size + 16]
    gram = (mix(gram) >> np.uint64(16)) + np.uint64(1)
    least = _slide(gram, REACH + 1, np.minimum)
    ends = np.zeros(n + 1, bool)
    ends[offsets[1:]] = True
    at = np.flatnonzero(ends)
    for end in at[at < n]:  # strings across two texts have no anchor
        least[max(end - LENGTH + 1, 0):end] = 0
    least = np.concatenate([np.zeros(REACH, np.uint64), least, np.zeros(REACH, np.uint64)])
    chosen = np.flatnonzero(_slide(least, REACH + 1, np.maximum) == gram)
    return chosen, gram[chosen]


def _ids(docs) -> tuple[np.ndarray, np.ndarray]:
    """The number by which each row is told of its spans, and whether it has no
    doc_id.  Such a row is known by a digest of its text: equal texts have equal
    spans, and the number is the same whenever the rows are read again."""
    column = docs.column("doc_id")
    missing = np.asarray(column.is_null())
    ids = np.asarray(column.fill_null(0))
    if missing.any():
        ids = ids.copy()
        texts = pc.filter(docs.column("text"), pa.array(missing)).to_pylist()
        ids[missing] = [int.from_bytes(blake2b((t or "").encode(), digest_size=8).digest(), "little", signed=True) for t in texts]
    return ids, missing


def _ask(batches, parts: int):
    """For each part of the hash range, who has which anchors.  Anchors of
    several documents of one batch are known to repeat: they are named once,
    and their owners are told directly."""
    for batch in batches:
        ids, found = _ids(batch)[0], []
        for first, data, offsets in pieces(batch.column("text")):
            at, name = anchors(data, offsets)
            found.append((first + np.searchsorted(offsets, at, "right") - 1, name))
        row = np.concatenate([x for x, _ in found]) if found else np.zeros(0, np.int64)
        name = np.concatenate([x for _, x in found]) if found else np.zeros(0, np.uint64)
        order = np.lexsort((row, name))
        row, name = row[order], name[order]
        first = np.append(True, (name[1:] != name[:-1]) | (row[1:] != row[:-1]))[:len(name)]
        row, name = row[first], name[first]
        start = np.append(True, name[1:] != name[:-1])[:len(name)]
        group = np.cumsum(start) - 1
        shared = np.bincount(group)[group] > 1 if len(name) else np.zeros(0, bool)
        part = (name % np.uint64(parts)).astype(np.int64)
        owner = np.where(shared, -1, row)
        send = ~shared | start
        out = []
        order = np.flatnonzero(send)[np.lexsort((owner[send], part[send]))]
        for piece in np.split(order, np.flatnonzero(np.diff(part[order])) + 1) if len(order) else ():
            rows, counts = np.unique(owner[piece], return_counts=True)
            names = name[piece].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :7]
            out.append((int(part[piece[0]]), False, _pack(ids[rows], rows < 0, counts.astype(np.int32), names)))
        if shared.any():
            out.append((int(ids[0] % parts), True, _pack(ids[row[shared]], name[shared])))
        yield pa.record_batch([pa.array([x[j] for x in out], kind) for j, kind in enumerate((pa.int64(), pa.bool_(), pa.binary()))],
                              names=["part", "known", "anchors"])


def _by_block(ids: np.ndarray, blocks: int, *arrays: np.ndarray) -> pa.Table:
    """Rows (block, told) with the values for the documents of each block."""
    block = _block(ids, blocks)
    order = np.argsort(block, kind="stable")
    out = [(int(block[piece[0]]), _pack(ids[piece], *(a[piece] for a in arrays)))
           for piece in np.split(order, np.flatnonzero(np.diff(block[order])) + 1) if len(piece)]
    return pa.table([pa.array([x[0] for x in out], pa.int64()), pa.array([x[1] for x in out], pa.binary())], names=["block", "told"])


def _block(ids: np.ndarray, blocks: int) -> np.ndarray:
    return (ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)).astype(np.int64) % blocks


def _repeated(table: pa.Table, blocks: int) -> pa.Table:
    """Tell the documents which of their anchors others have as well."""
    ids, names, marks, told = [], [], [], []
    for known, blob in zip(table.column("known").to_pylist(), table.column("anchors").to_pylist()):
        if known:
            told.append(_unpack(blob, np.int64, np.uint64))
        else:
            owner, shared, counts, short = _unpack(blob, np.int64, np.bool_, np.int32, np.uint8)
            full = np.zeros((len(short) // 7, 8), np.uint8)
            full[:, :7] = short.reshape(-1, 7)
            ids.append(np.repeat(owner, counts))
            marks.append(np.repeat(shared, counts))
            names.append(full.view("<u8").ravel())
    if ids:
        owner, name, shared = np.concatenate(ids), np.concatenate(names), np.concatenate(marks)
        order = np.argsort(name, kind="stable")
        owner, name, shared = owner[order], name[order], shared[order]
        group = np.cumsum(np.append(True, name[1:] != name[:-1])) - 1
        often = (np.bincount(group) > 1) | (np.bincount(group, weights=shared) > 0)
        keep = often[group] & ~shared
        told.append([owner[keep], name[keep]])
    return _by_block(np.concatenate([x for x, _ in told]), blocks, np.concatenate([x for _, x in told]))


def _suffix_runs(docs: pa.Table, told: pa.Table, parts: int, blocks: int) -> pa.Table:
    """Sorted runs of the suffixes at repeated anchors of one block."""
    pairs = [_unpack(x, np.int64, np.uint64) for x in told.column("told").to_pylist()]
    if not pairs or not docs.num_rows:
        return _runs_table([])
    owner, name = np.concatenate([x for x, _ in pairs]), np.concatenate([x for _, x in pairs])
    wanted = np.unique(mix(owner.astype(np.uint64)) + name)
    (ids, missing), found = _ids(docs), []
    for first, data, offsets in pieces(docs.column("text")):
        at, name = anchors(data, offsets)
        text = np.searchsorted(offsets, at, "right") - 1
        key = mix(ids[first + text].astype(np.uint64)) + name
        hit = wanted[np.minimum(np.searchsorted(wanted, key), len(wanted) - 1)] == key
        at, name, text = at[hit], name[hit], text[hit]
        padded = np.concatenate([np.zeros(REACH, np.uint8), data, np.zeros(LENGTH + 6, np.uint8)])
        before, after = np.minimum(at - offsets[text], REACH), np.minimum(offsets[text + 1] - at, LENGTH)
        left = padded[at[:, None] + np.arange(REACH)] * (np.arange(REACH) >= REACH - before[:, None])
        right = padded[at[:, None] + REACH + np.arange(LENGTH + 6)] * (np.arange(LENGTH + 6) < after[:, None])
        found.append((left.astype(np.uint8), right.astype(np.uint8), before, after, ids[first + text], missing[first + text], at - offsets[text], name))
    left, right, before, after, owner, last, at, name = (np.concatenate(x) for x in zip(*found))
    if not len(at):
        return _runs_table([])
    part = (name % np.uint64(parts)).astype(np.int64)
    words = right.view(">u8").astype(np.uint64)
    side = np.zeros(len(at), np.uint64)
    for i in range(REACH):
        side = mix(side + left[:, i] + np.uint64(1))
    side = side + before.astype(np.uint64) * np.uint64(64) + after.astype(np.uint64)
    rank = np.where(last, LAST, owner)
    order = np.lexsort((rank, side, *words.T[::-1], part))
    left, right, before, after, owner, last, rank, at, part, words, side = (
        x[order] for x in (left, right, before, after, owner, last, rank, at, part, words, side))
    new = np.append(True, (words[1:] != words[:-1]).any(axis=1) | (side[1:] != side[:-1]) | (part[1:] != part[:-1]))
    least = rank[np.flatnonzero(new)][np.cumsum(new) - 1]
    settled = (rank > least) & (before + after >= LENGTH)
    out = []
    if settled.any():
        out.append((int(part[0]), True, _pack(owner[settled], (at - before)[settled].astype(np.int64), (at + after)[settled].astype(np.int64))))
    keep = np.flatnonzero(~settled)
    for rows in np.split(keep, np.flatnonzero(np.diff(part[keep])) + 1) if len(keep) else ():
        body = right[rows, :LENGTH]
        common = np.zeros(len(rows), np.int64)
        common[1:] = _common(body[1:], body[:-1])
        common = np.minimum(common, after[rows])
        tails = body[(np.arange(LENGTH) >= common[:, None]) & (np.arange(LENGTH) < after[rows][:, None])]
        out.append((int(part[rows[0]]), False, _pack(common.astype(np.uint8), after[rows].astype(np.uint8), tails, left[rows],
                                                     before[rows].astype(np.uint8), owner[rows], last[rows], at[rows].astype(np.int64))))
    return _runs_table(out)


def _runs_table(out: list) -> pa.Table:
    return pa.table([pa.array([x[j] for x in out], kind) for j, kind in enumerate((pa.int64(), pa.bool_(), pa.binary()))],
                    names=["part", "settled", "run"])


def _common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the common prefix of each pair of rows."""
    differs = a != b
    return np.where(differs.any(axis=1), differs.argmax(axis=1), a.shape[1])


def merge_runs(runs: list[tuple[list[bytes], list[int]]]) -> tuple[list[tuple[int, int]], list[int]]:
    """Merge sorted runs of strings with a tree of losers.

    A run is its strings and the length of the prefix each shares with the one
    before it.  Every loser remembers the prefix it shares with the string that
    beat it; of two strings held against the same winner, the one that shares
    more comes first, and only if both share as much are bytes read, from there
    on.  Returns (run, place) in order and the common prefix with the previous.
    """
    count = 1
    while count < len(runs):
        count *= 2
    place = [0] * count
    size = [len(runs[r][0]) if r < len(runs) else 0 for r in range(count)]
    head = [runs[r][0][0] if size[r] else None for r in range(count)]
    shared = [0] * count

    def first(a: int, b: int) -> tuple[int, int]:
        """(winner, loser); sets what the loser shares with the winner."""
        x, y = head[a], head[b]
        if x is None or y is None:
            return (b, a) if x is None else (a, b)
        h, g = shared[a], shared[b]
        if h != g:
            return (a, b) if h > g else (b, a)
        if x[h:] == y[h:]:
            shared[b] = len(x)
            return a, b
        while x[h:h + 8] == y[h:h + 8]:
            h += 8
        while x[h:h + 1] == y[h:h + 1]:
            h += 1
        if x[h:h + 1] < y[h:h + 1]:
            shared[b] = h
            return a, b
        shared[a] = h
        return b, a

    losers = [0] * count
    players = list(range(count))
    level = count
    while level > 1:
        winners = []
        for i in range(0, level, 2):
            w, lost = first(players[i], players[i + 1])
            losers[level // 2 + i // 2] = lost
            winners.append(w)
        players, level = winners, level // 2
    top = players[0]
    order, common = [], []
    while head[top] is not None:
        order.append((top, place[top]))
        common.append(shared[top])
        place[top] += 1
        i = place[top]
        if i < size[top]:
            head[top], shared[top] = runs[top][0][i], runs[top][1][i]
        else:
            head[top] = None
        node = (count + top) // 2
        while node:
            other = losers[node]
            h, g = shared[top], shared[other]
            if h > g and head[top] is not None:  # the common case, decided by numbers alone
                pass
            else:
                top, losers[node] = first(top, other)
            node //= 2
    return order, common


def _earlier(table: pa.Table, blocks: int) -> pa.Table:
    """Merge the runs of one part and report the covered spans."""
    spans, runs, records = [], [], []
    for settled, blob in zip(table.column("settled").to_pylist(), table.column("run").to_pylist()):
        if settled:
            spans.append(_unpack(blob, np.int64, np.int64, np.int64))
            continue
        common, after, tails, left, before, owner, missing, at = _unpack(
            blob, np.uint8, np.uint8, np.uint8, np.uint8, np.uint8, np.int64, np.bool_, np.int64)
        ends = np.cumsum(after.astype(np.int64) - common).tolist()
        tails, strings, last, begin = tails.tobytes(), [], b"", 0
        for shared, end in zip(common.tolist(), ends):
            last = last[:shared] + tails[begin:end]
            strings.append(last)
            begin = end
        runs.append((strings, common.tolist()))
        records.append((left.reshape(-1, REACH), before, after, owner, missing, at))
    if runs:
        order, common = merge_runs(runs)
        base = np.cumsum([0] + [len(x[0]) for x in runs])
        index = np.array([base[r] + i for r, i in order])
        left, before, after, owner, missing, at = (np.concatenate(x)[index] for x in zip(*records))
        spans.extend(covered(np.array(common), left, before, after, owner, np.where(missing, LAST, owner), at))
    if not spans:
        return _by_block(np.zeros(0, np.int64), blocks)
    owner, begin, end = (np.concatenate(x) for x in zip(*spans))
    return _by_block(owner, blocks, begin, end)


def covered(common, left, before, after, owner, rank, at):
    """Spans of the strings around each anchor that a document of less rank has.

    The string that begins ``k`` bytes before the anchor is the same for two
    suffixes if they share ``LENGTH - k`` bytes and the ``k`` bytes before.
    """
    side = np.zeros(len(at), np.uint64)
    hit = np.zeros((len(at), REACH + 2), bool)
    for k in range(REACH + 1):
        if k:
            side = mix(side * np.uint64(3) + left[:, REACH - k] + np.uint64(1))
        rows = np.flatnonzero((before >= k) & (after >= LENGTH - k))
        if not len(rows):
            continue
        key = mix((np.cumsum(common < LENGTH - k).astype(np.uint64)[rows]) * np.uint64(0x9E3779B97F4A7C15) + side[rows])
        order = np.argsort(key)
        start = np.flatnonzero(np.append(True, np.diff(key[order].view(np.int64)) != 0))
        least = np.repeat(np.minimum.reduceat(rank[rows][order], start), np.diff(np.append(start, len(order))))
        hit[rows[order], k] = rank[rows][order] > least
    # runs of neighbouring strings become one span
    change = np.diff(hit.astype(np.int8), axis=1, prepend=0)
    row, first = np.nonzero(change == 1)
    _, stop = np.nonzero(change == -1)
    yield owner[row], at[row] - stop + 1, at[row] - first + LENGTH


def _cut(docs: pa.Table, told: pa.Table, whole_characters: bool) -> pa.Table:
    """Cut the told spans out of the documents of one block."""
    spans = [_unpack(x, np.int64, np.int64, np.int64) for x in told.column("told").to_pylist()]
    owner, begin, end = (np.concatenate(x) for x in zip(*spans)) if spans else [np.zeros(0, np.int64)] * 3
    order = np.argsort(owner, kind="stable")
    owner, begin, end = owner[order], begin[order], end[order]
    ids, out = _ids(docs)[0], []
    for first, data, offsets in pieces(docs.column("text")):
        sizes = np.diff(offsets)
        own = ids[first:first + len(sizes)]
        low, high = np.searchsorted(owner, own), np.searchsorted(owner, own, "right")
        row = np.repeat(np.arange(len(own)), high - low)
        pick = np.arange(len(row)) + np.repeat(low - (np.cumsum(high - low) - (high - low)), high - low)
        edges = np.bincount(offsets[row] + np.minimum(begin[pick], sizes[row]), minlength=len(data) + 1) - np.bincount(
            offsets[row] + np.minimum(end[pick], sizes[row]), minlength=len(data) + 1)
        gone = np.cumsum(edges[:-1]) > 0
        if whole_characters and len(data):
            start = np.flatnonzero((data & 0xC0) != 0x80)
            if len(start):
                gone = np.repeat(np.logical_and.reduceat(gone, start), np.diff(np.append(start, len(data))))
        total = np.concatenate([[0], np.cumsum(gone)])
        begins = gone & ~np.concatenate([[False], gone[:-1]])[:len(gone)]
        begins[offsets[:-1][sizes > 0]] = gone[offsets[:-1][sizes > 0]]
        begins = np.concatenate([[0], np.cumsum(begins)])
        kept = offsets - total[offsets]
        body = pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(kept.astype(np.int64).tobytes()), pa.py_buffer(data[~gone].tobytes())])
        out.append(pa.table([docs.column("doc_id").combine_chunks()[first:first + len(sizes)], pa.array(sizes), pa.array(np.diff(total[offsets])),
                             pa.array(np.diff(begins[offsets])), body.cast(pa.binary())], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]))
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
    return pa.concat_tables(out) if out else pa.table([pa.array([], k) for k in kinds], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(docs: DataFrame, whole_characters: bool = False) -> DataFrame:
    """Cut from ``docs`` (doc_id, text) what a smaller doc_id has already.

    Returns one row per input row: ``doc_id``, ``n_bytes`` (of the UTF-8
    text), ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept`` (the
    remaining bytes joined).  With ``whole_characters`` a character is only
    removed if all its bytes are covered, so that ``kept`` is valid UTF-8.
    Matches never cross documents, and all are judged on the input texts.  A
    null text counts as empty; a null doc_id counts as the largest.  Rows that
    share a doc_id should hold the same text; none makes the others lose
    anything.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = parts = int(total // BLOCK_BYTES) + 1
    asked = docs.mapInArrow(lambda batches: _ask(batches, parts), "part long, known boolean, anchors binary")
    told = asked.groupBy("part").applyInArrow(lambda table: _repeated(table, blocks), "block long, told binary")
    placed = docs.mapInArrow(lambda batches: _placed(batches, blocks), "block long, doc_id long, text string")
    runs = placed.groupBy("block").cogroup(told.groupBy("block")).applyInArrow(
        lambda a, b: _suffix_runs(a, b, parts, blocks), "part long, settled boolean, run binary")
    spans = runs.groupBy("part").applyInArrow(lambda table: _earlier(table, blocks), "block long, told binary")
    return placed.groupBy("block").cogroup(spans.groupBy("block")).applyInArrow(
        lambda a, b: _cut(a, b, whole_characters), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def _placed(batches, blocks: int):
    for batch in batches:
        block = _block(_ids(batch)[0], blocks)
        yield pa.record_batch([pa.array(block), *batch.columns], names=["block", *batch.schema.names])
