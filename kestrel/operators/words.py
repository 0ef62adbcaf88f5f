"""Words of a sentence feed: tokens, sliding-window counts and top words."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions.text import split_fields
from kestrel.operators.ranking import rank_within


def word_tokens(feed: DataFrame, text_col: str = "sentence", dedupe: bool = True) -> DataFrame:
    """One row per token (split on single spaces) with its 0-based position;
    case, punctuation and tabs stay as they are."""
    msgs = feed.dropDuplicates(["msg_offset"]) if dedupe else feed
    return (msgs.select("msg_offset", "received_at",
                        F.posexplode(split_fields(F.col(text_col), " ")).alias("position", "word"))
            .select("msg_offset", "received_at", F.col("position").cast("int").alias("position"), "word"))


def sliding_word_counts(tokens: DataFrame, ts_col: str = "received_at", size: str = "10 seconds",
                        slide: str = "3 seconds", watermark: str | None = None) -> DataFrame:
    """Tokens per word and epoch-aligned sliding window ``[start, end)``.
    On a stream, ``watermark`` bounds how late a token may arrive and lets
    closed windows leave the state store."""
    if watermark is not None:
        tokens = tokens.withWatermark(ts_col, watermark)
    return (tokens.groupBy(F.window(ts_col, size, slide).alias("w"), "word")
            .agg(F.count(F.lit(1)).alias("word_count"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "word", "word_count"))


def top_words(counts: DataFrame, k: int = 5) -> DataFrame:
    """The k most frequent words of each window (ties by word)."""
    return (rank_within(counts, ["window_end"], [F.desc("word_count"), F.asc("word")], k)
            .select("window_end", "rank", "word", "word_count"))


def running_word_counts(tokens: DataFrame) -> DataFrame:
    """All-time tokens per word."""
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("word_count"))


def message_word_counts(messages: DataFrame, size: str = "5 minutes", watermark: str | None = None) -> DataFrame:
    """(window_end, word, word_count) for windows that follow one another, empty
    tokens left out.  The row with a null word counts the messages, so a window
    is known to have had some even if they held no word."""
    if watermark is not None:
        messages = messages.withWatermark("received_at", watermark)
    words = F.filter(split_fields(F.col("sentence"), " "), lambda w: w != "")
    found = messages.select("received_at", F.explode(F.array_append(words, F.lit(None))).alias("word"))
    return (found.groupBy(F.window("received_at", size).alias("w"), "word").agg(F.count(F.lit(1)).alias("word_count"))
            .select(F.col("w.end").alias("window_end"), "word", "word_count"))


def gaining_words(counts: DataFrame, after: datetime.datetime, size: str = "5 minutes", k: int = 5) -> DataFrame:
    """The k words of each window that gained most on the window just before
    (ties by word), for the windows that end later than ``after``."""
    before = counts.select((F.col("window_end") + F.expr(f"INTERVAL {size}")).alias("window_end"), "word", F.col("word_count").alias("previous_count"))
    both = counts.where(F.col("word").isNotNull() & (F.col("window_end") > F.lit(after))).join(before, ["window_end", "word"], "left")
    gained = both.withColumn("previous_count", F.coalesce("previous_count", F.lit(0))).where("word_count > previous_count")
    order = [F.desc(F.col("word_count") - F.col("previous_count")), F.asc("word")]
    return rank_within(gained, ["window_end"], order, k).select("window_end", "rank", "word", "word_count", "previous_count")
