"""Document fingerprints that tell which paragraphs differ.

A document is the set of digests of its paragraphs, cut at sentence ends and,
in long sentences, after certain characters.  These places move with the text,
so that a word put in changes only the pieces near it.  Its fingerprint is an invertible Bloom lookup table: each digest
is added to one cell of each of three rows, and a cell keeps the number of its
digests, their exclusive or, and that of their check values.  Subtracting two
fingerprints cancels what both have.  A cell left with a single digest gives it
away; taking that digest out of its other cells frees more, until all
differing digests are known.  If some remain locked, the digests are dealt to
several larger tables and compared again.

Everything here is a Spark SQL expression.
"""

from __future__ import annotations

import re
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.storage import stored

ROUNDS = 7
#: A sentence or, from 128 characters on, a part of it up to one of some characters that are common in any text.
PIECE = r"[^\n.!?。！？]{1,128}+[^\n.!?。！？,;:kpwy37，、]*+[,;:kpwy37，、]?+[.!?。！？]*+|[.!?。！？]++"
#: The same for texts without these characters; matching is about ten times faster when no class names them.
WIDE = "。！？，、"
NARROW_PIECE = re.sub(f"[{WIDE}]", "", PIECE)
NO_ID = -(1 << 63)


def _let(value: str, name: str, body: str) -> str:
    """SQL that evaluates ``value`` once and uses it by ``name``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _cells(digests: str, bits: str, cell: str) -> str:
    """Rows of eight cells, one row per entry s of ``bits``: it takes three bits of a digest
    from bit s on.  Mask m covers them, and the cell holds the digests f that read w there."""
    held = _let(f"filter({digests}, d -> (d & m) = w)", "f", cell)
    return (f"flatten(transform(array({bits}), s -> " + _let("shiftleft(7L, s)", "m", "transform(array(0L, 1L, 2L, 3L, 4L, 5L, 6L, 7L), v -> "
            + _let("shiftleft(v, s)", "w", held) + ")") + "))")


_KEYS = "if(size(f) = 1, f[0], aggregate(f, 0L, (t, d) -> t ^ d))"
_CHECKS = "if(size(f) = 1, xxhash64(f[0]), aggregate(f, 0L, (t, d) -> t ^ xxhash64(d)))"


def table_sql(digests: str, bits: str = "0, 20, 40") -> str:
    """The cells of a set of digests: n, k and c are their number, their
    exclusive or, and that of their check values."""
    return _cells(digests, bits, "if(size(f) = 0, named_struct('n', 0, 'k', 0L, 'c', 0L, 'm', m, 'w', w), "
                  f"named_struct('n', size(f), 'k', {_KEYS}, 'c', {_CHECKS}, 'm', m, 'w', w))")


def _minus(a: str, b: str) -> str:
    """The cells in which two tables differ."""
    return f"filter(zip_with({a}, {b}, (x, y) -> named_struct('k', x.k ^ y.k, 'c', x.c ^ y.c, 'm', x.m, 'w', x.w)), x -> x.k != 0L or x.c != 0L)"


def _joint(digests: str, bits: str = "0, 20, 40") -> str:
    """The same for the tables of two sets, from the digests of both in one
    array: those that are there twice cancel."""
    return f"filter({_cells(digests, bits, f"if(size(f) = 0, null, named_struct('k', {_KEYS}, 'c', {_CHECKS}, 'm', m, 'w', w))")}, x -> x.k != 0L or x.c != 0L)"


def _peel(cells: str) -> str:
    """The digests in a difference of two tables, or null if it cannot be taken
    apart.  Cells that come out empty are left behind, so that each round has less to do."""
    single = "array_distinct(transform(filter(t.cells, x -> x.c = xxhash64(x.k)), x -> x.k))"
    taken = _let("filter(single, d -> (d & x.m) = x.w)", "f",
                 f"if(size(f) = 0, x, named_struct('k', x.k ^ {_KEYS}, 'c', x.c ^ {_CHECKS}, 'm', x.m, 'w', x.w))")
    rest = f"filter(transform(t.cells, x -> {taken}), x -> x.k != 0L or x.c != 0L)"
    step = _let(single, "single", "if(size(single) = 0, named_struct('cells', t.cells, 'found', t.found, 'ended', true), "
                f"named_struct('cells', {rest}, 'found', concat(t.found, single), 'ended', false))")
    start = f"named_struct('cells', {cells}, 'found', cast(array() as array<bigint>), 'ended', false)"
    return _let(f"aggregate(sequence(1, {ROUNDS}), {start}, (t, r) -> if(t.ended, t, {step}))", "t", "if(size(t.cells) > 0, null, t.found)")


def difference_sql(a: str, b: str, table_a: str, table_b: str) -> str:
    """The digests that only one of two documents has, from their tables; on
    failure from as many tables as the digests need, and where one of these
    fails, from one of twice its size.  Where nothing cancels, because the documents
    have no digest in common, larger tables would only give back all of them.

    Digest d belongs to the table pmod(d, g * h).  Digests are first dealt to g groups and
    these to h tables each, so that long documents are not read once per table.  Both
    numbers are odd, which keeps the low bits of a table's digests mixed."""
    plain = "filter(array_distinct(u), x -> size(filter(u, y -> y = x)) = 1)"
    each = f"coalesce({_peel(_joint('u'))}, {_peel(_joint('u', '5, 15, 25, 35, 45, 55'))}, {plain})"
    tables = f"flatten(transform(sequence(0, h - 1), j -> {_let('filter(group, d -> pmod(d, g * h) = i + g * j)', 'u', each)}))"
    groups = f"flatten(transform(sequence(0, g - 1), i -> {_let('filter(both, d -> pmod(d, g) = i)', 'group', tables)}))"
    larger = _let(f"concat({a}, {b})", "both", _let("2 * cast(sqrt(size(both) / 40) as int) + 1", "g", _let(
        "2 * cast(size(both) / (20 * g) as int) + 1", "h", groups)))
    return f"coalesce({_peel(_minus(table_a, table_b))}, if(arrays_overlap({a}, {b}), {larger}, concat({a}, {b})))"


def digests(text: Column) -> Column:
    """The set of digests of the pieces of a text's paragraphs."""
    wide = reduce(or_, [text.contains(c) for c in WIDE])
    pieces = F.when(wide, F.regexp_extract_all(text, F.lit(PIECE), F.lit(0))).otherwise(F.regexp_extract_all(text, F.lit(NARROW_PIECE), F.lit(0)))
    return F.array_distinct(F.transform(pieces, lambda x: F.xxhash64(x)))


def fingerprint(table: str) -> Column:
    """A table as text."""
    return F.expr(f"array_join(transform({table}, x -> concat(hex(x.n), ':', hex(x.k))), ' ')")


def likeness(a: str, b: str, differing: str) -> Column:
    """Common digests over all digests; two empty documents are alike."""
    total = f"(size({a}) + size({b}))"
    return F.expr(f"if({total} = 0, 1D, cast({total} - {differing} as double) / ({total} + {differing}))")


def next_ids(ids: DataFrame) -> DataFrame:
    """(doc_id, next_id) in ascending order, the last followed by the first.

    The ids are sorted in ranges; the last of a range is followed by the first
    of the next one, found in a table of one row per range.
    """
    parts = int(ids.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = stored(ids.where("doc_id is not null").distinct().repartitionByRange(parts, "doc_id").withColumn("range", F.spark_partition_id()), "ids")
    firsts = ranged.groupBy("range").agg(F.min("doc_id").alias("first"))
    following = firsts.select("range", F.lead("first").over(Window.orderBy("range")).alias("following"))
    start = ranged.agg(F.min("doc_id").alias("start"))
    after = F.lead("doc_id").over(Window.partitionBy("range").orderBy("doc_id"))
    linked = ranged.withColumn("after", after).join(F.broadcast(following), "range").withColumn("one", F.lit(1)).join(
        F.broadcast(start.withColumn("one", F.lit(1))), "one")
    return linked.select("doc_id", F.coalesce("after", "following", "start").alias("next_id"))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint ``docs`` (doc_id, text), their edited texts, and compare.

    The edited text has its last quarter replaced by as many first characters
    of the next document (ascending doc_id; the last is followed by the
    first).  Returns one row per input row: ``doc_id``, ``n_chars``,
    ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``,
    ``near_edited`` and ``near_next`` (shares of common pieces with the
    edited text and with the next document), and ``changed`` (the differing
    digests ``k``, with ``n`` 1 for those of the text and -1 for those of the
    edited text).  A null text counts as empty.  Of rows that share a doc_id,
    the one with the alphabetically first beginning stands for the next document; a row without
    doc_id is followed by an empty document.
    """
    # a key that is never null lets both joins below share one shuffle of the texts and their digests
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("key"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    docs = docs.withColumn("a", digests(F.col("text")))
    lengths = docs.where(F.col("key") != NO_ID).groupBy("key").agg(F.max(F.length("text")).alias("n"))
    links = next_ids(lengths.select(F.col("key").alias("doc_id"))).join(lengths.withColumnRenamed("key", "doc_id"), "doc_id").select(
        F.col("doc_id").alias("before"), F.col("next_id").alias("key"), F.expr("n div 4").alias("take"))
    heads = docs.join(links, "key").select(F.col("before").alias("key"), F.struct(
        F.expr("left(text, cast(take as int))").alias("head"), F.col("a").alias("following")).alias("next"))
    heads = heads.groupBy("key").agg(F.min("next").alias("next")).select("key", "next.head", "next.following")
    rows = docs.join(heads, "key", "left").withColumn("n_chars", F.length("text").cast("long")).withColumn(
        "doc_id", F.when(F.col("key") != NO_ID, F.col("key")))
    rows = rows.withColumn("edited", F.expr("concat(left(text, cast(n_chars - n_chars div 4 as int)), left(coalesce(head, ''), cast(n_chars div 4 as int)))"))
    rows = rows.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "a",
                       digests(F.col("edited")).alias("e"), F.coalesce("following", F.expr("cast(array() as array<bigint>)")).alias("f"))
    rows = rows.select("*", F.expr(table_sql("a")).alias("ta"), F.expr(table_sql("e")).alias("te"), F.expr(table_sql("f")).alias("tf"))
    rows = rows.select("*", F.expr(difference_sql("a", "e", "ta", "te")).alias("changes"), F.expr(f"size({difference_sql('a', 'f', 'ta', 'tf')})").alias("apart"))
    return rows.select("doc_id", "n_chars", "edited_sha256", fingerprint("ta").alias("fingerprint"), fingerprint("te").alias("edited_fingerprint"),
                       likeness("a", "e", "size(changes)").alias("near_edited"), likeness("a", "f", "apart").alias("near_next"),
                       F.expr("transform(changes, d -> named_struct('n', if(array_contains(a, d), 1, -1), 'k', d))").alias("changed"))
