"""Conversations as training text with a loss mask, in windows of limited length.

A turn is written ``<|im_start|>role<|im_sep|>text<|im_end|>``.  Control strings
inside roles and texts are broken up by an escape character after their first
character, so they can neither end a turn nor be read as a special token;
``unescaped`` restores them.

Running totals of the turns' tokens choose where a window begins and ends,
always between turns.  A window after the first one repeats the system turn and
some of the turns before it; what an assistant says there is context only, so
every answer is learned once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.packing import count_tokens

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: Strings that tokenizers and templates give a meaning of their own.
CONTROLS = (START, SEPARATOR, END, "<|endoftext|>", "<|eot_id|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
ESCAPE = "␛"
#: Tokens of a turn besides its text: three control strings and the role.
TURN_TOKENS = 4


def _literal(text: str) -> str:
    return "\\Q" + text + "\\E"


def escaped(text: Column) -> Column:
    """``text`` without any control string; ordinary text stays as it is."""
    first = "|".join(f"{_literal(c[0])}(?={_literal(c[1:])})" for c in CONTROLS)
    return F.regexp_replace(F.replace(text, F.lit(ESCAPE), F.lit(ESCAPE * 2)), first, f"$0{ESCAPE}")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, f"(?s){ESCAPE}(.)", "$1")


def chat_windows(turns: DataFrame, budget: int = 2048, history: int = 512, history_turns: int = 8, tokens=count_tokens) -> DataFrame:
    """Format ``turns`` (conv_id, turn, role, text), ordered by turn, null first.

    A window has at most ``budget`` tokens, counted by ``tokens``, unless the
    system turn and one more turn alone are longer: turns are never cut.  Up to
    ``history`` of them, in at most ``history_turns`` turns, are repeated from
    before.  Null roles and texts are empty; repeated rows are turns of their
    own; turns of one number are ordered by role and text.  Returns one row per
    window, none for a conversation without rows:

    * ``conv_id``, ``window`` (from 0) and ``text``;
    * ``loss``: where the texts of new assistant turns lie in ``text``, as
      ``start`` (from 0) and ``length`` in characters;
    * ``new_turns``: the last so many turns of the window are not repeated (in the
      first window, all);
    * ``n_tokens``.

    A conversation is put together in one task and has to fit in its memory.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    head = F.concat(F.lit(START), escaped(role), F.lit(SEPARATOR))
    rows = turns.select("conv_id", "turn", role.alias("role"), F.length(head).alias("head"), (tokens(text) + TURN_TOKENS).alias("n"),
                        F.concat(head, escaped(text), F.lit(END)).alias("line"))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "line")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    length = F.length("line")
    numbered = rows.select("conv_id", F.struct(
        (F.row_number().over(order) - 1).alias("pos"), F.sum("n").over(so_far).alias("upto"), F.sum(length).over(so_far).alias("chars"),
        "n", "head", length.alias("length"), (F.col("role") == "assistant").alias("target"), (F.col("role") == "system").alias("system"), "line").alias("t"))
    whole = numbered.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    # the system turn is in every window, so only what follows it is divided
    whole = whole.select("conv_id", "turns", F.expr("if(turns[0].system, 1, 0)").alias("kept"), F.expr("if(turns[0].system, turns[0].n, 0L)").alias("kept_n"),
                         F.expr("if(turns[0].system, turns[0].length, 0)").alias("kept_length"))
    starts = whole.withColumn("starts", F.expr(f"""
        aggregate(turns, array(struct(kept as first, kept_n as base)), (found, t) -> if(
            t.pos > element_at(found, -1).first and t.upto - element_at(found, -1).base > {budget - history} - kept_n,
            concat(found, array(struct(t.pos as first, t.upto - t.n as base))), found))"""))
    spans = starts.withColumn("spans", F.expr("""
        transform(starts, (s, i) -> struct(i as window, s.first as first, s.base as base,
            coalesce(get(starts, i + 1).first, size(turns)) as stop, coalesce(get(starts, i + 1).base, element_at(turns, -1).upto) as upto))"""))
    # turns before the window, as far back as the running totals allow
    spans = spans.withColumn("spans", F.expr(f"""
        transform(spans, s -> struct(s as s, s.first - size(filter(
            slice(turns, greatest(kept, s.first - {history_turns}) + 1, least(s.first - kept, {history_turns})),
            t -> s.base - t.upto + t.n <= least({history}L, {budget}L - kept_n - s.upto + s.base))) as begin))"""))
    windows = spans.select("conv_id", F.explode(F.expr("""
        transform(spans, w -> struct(
            w.s.window as window,
            concat(if(kept = 1, turns[0].line, ''), array_join(transform(slice(turns, w.begin + 1, w.s.stop - w.begin), t -> t.line), '')) as text,
            transform(filter(slice(turns, w.s.first + 1, w.s.stop - w.s.first), t -> t.target), t -> struct(
                cast(kept_length + t.chars - t.length + t.head - if(w.begin = 0, 0, turns[w.begin - 1].chars) as int) as start,
                t.length - t.head - """ + str(len(END)) + """ as length)) as loss,
            w.s.stop - w.s.first + if(w.s.window = 0, kept, 0) as new_turns,
            kept_n + w.s.upto - if(w.begin = 0, 0L, turns[w.begin - 1].upto) as n_tokens))""")).alias("w"))
    return windows.select("conv_id", "w.*")


def read_turns(text: Column) -> Column:
    """The turns of a formatted text: an array of (role, text)."""
    lines = F.split(text, _literal(END), -1)
    parts = F.transform(F.slice(lines, F.lit(1), F.size(lines) - 1), lambda line: F.split(F.substr(line, F.lit(len(START) + 1)), _literal(SEPARATOR), -1))
    return F.transform(parts, lambda p: F.struct(unescaped(p[0]).alias("role"), unescaped(p[1]).alias("text")))


def read_targets(text: Column, loss: Column) -> Column:
    """The texts under the loss mask: an array of strings."""
    return F.transform(loss, lambda s: unescaped(F.substring(text, s["start"] + 1, s["length"])))
