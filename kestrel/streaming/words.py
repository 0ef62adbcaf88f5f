"""Word-feed streaming jobs: the all-time word counter and the sliding
top-words leaderboard.

Redelivered messages are dropped in the stream by offset (state bounded by a
watermark on arrival time).  Results are written per micro-batch, tagged
with the batch id so a replay changes nothing.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import words as Wd
from kestrel.sources.keyed_table import ChangeLog
from kestrel.streaming.runner import dedupe_stage, run_to_end, start_foreach_batch


def run_word_counter(spark: SparkSession, feed: DataFrame, table_path: str, checkpoint: str,
                     dedupe_delay: str = "10 minutes", available_now: bool = True) -> ChangeLog:
    """All-time tokens per word, published as absolute totals keyed by word.

    Redelivered messages are dropped in a first stage; the second stage
    counts tokens per word in Spark's state store and appends the words whose
    totals changed to a change log.
    """
    messages = f"{table_path}_messages"
    dedupe_stage(feed, "msg_offset", "received_at", dedupe_delay, messages, f"{checkpoint}/dedupe", available_now)
    distinct = spark.readStream.schema(feed.schema).parquet(messages)
    totals = Wd.running_word_counts(Wd.word_tokens(distinct, dedupe=False))
    table = ChangeLog(spark, table_path, ["word"])
    query = start_foreach_batch(totals, table.write, f"{checkpoint}/counts", "update", available_now)
    if available_now:
        run_to_end(query)
    return table


class TopWordsJob:
    """Five most frequent words per sliding window, kept in a board keyed by
    (window_end, rank).

    Redelivered messages are dropped in a first stage.  The second stage
    counts words per window in Spark's state store in append mode: a window
    is emitted once, with all its words, when the watermark (newest arrival
    time less ``lateness``) passes its end, so only complete windows are
    ranked and each is ranked exactly once; its ranks are appended to the
    board, a change log.  ``results()`` adds the windows that are still open,
    ranked from the distinct messages received so far.
    """

    def __init__(self, spark: SparkSession, table_path: str, checkpoint: str, size: str = "10 seconds",
                 slide: str = "3 seconds", k: int = 5, lateness: str = "10 minutes",
                 dedupe_delay: str = "10 minutes"):
        self.spark = spark
        self.checkpoint = checkpoint
        self.size, self.slide, self.k = size, slide, k
        self.lateness, self.dedupe_delay = lateness, dedupe_delay
        self.messages = f"{table_path}_messages"
        self.board = ChangeLog(spark, table_path, ["window_end", "rank"])
        self._schema = None

    def _handle(self, batch: DataFrame, batch_id: int) -> None:
        self.board.write(Wd.top_words(batch, self.k), batch_id)

    def run(self, feed: DataFrame, available_now: bool = True) -> None:
        self._schema = feed.schema
        dedupe_stage(feed, "msg_offset", "received_at", self.dedupe_delay, self.messages,
                     f"{self.checkpoint}/dedupe", available_now)
        distinct = self.spark.readStream.schema(feed.schema).parquet(self.messages)
        tokens = Wd.word_tokens(distinct, dedupe=False)
        counts = Wd.sliding_word_counts(tokens, "received_at", self.size, self.slide, watermark=self.lateness)
        query = start_foreach_batch(counts, self._handle, f"{self.checkpoint}/windows", "append", available_now)
        if available_now:
            run_to_end(query)

    def results(self) -> DataFrame:
        """The top words of every window so far.

        Complete windows come from the board.  Those still open (every window
        that ends after the newest ranked one) are ranked from the messages
        received up to now; they are not stored, so a later run completes them.
        """
        board = self.board.current()
        last_end = board.agg(F.max("window_end")).first()[0] if board is not None else None
        reader = self.spark.read.schema(self._schema) if self._schema else self.spark.read
        messages = reader.parquet(self.messages)
        if last_end is not None:
            messages = messages.where(F.col("received_at") > F.lit(last_end) - F.expr(f"INTERVAL {self.size}"))
        counts = Wd.sliding_word_counts(Wd.word_tokens(messages, dedupe=False), "received_at", self.size, self.slide)
        if last_end is None:
            return Wd.top_words(counts, self.k)
        still_open = Wd.top_words(counts.where(F.col("window_end") > F.lit(last_end)), self.k)
        return board.unionByName(still_open.select(board.columns))

    def leaderboard(self) -> DataFrame:
        """The current leaderboard: the top words of the newest window."""
        ranked = self.results()
        newest = ranked.agg(F.max("window_end").alias("window_end"))
        return ranked.join(newest, "window_end", "left_semi").select("rank", "word", "word_count")


class TrendingWordsJob:
    """The words that gained most on the window before, for windows that follow
    one another.

    Redelivered messages are dropped in a first stage.  The second counts words
    per window in Spark's state store, which gives out a window once, when the
    watermark has passed its end.  Its counts are stored and carried into the
    window after it, which may come in the same micro-batch, in a later one or
    after a restart.  ``results()`` adds the windows that are still open, as they
    stand.
    """

    def __init__(self, spark: SparkSession, table_path: str, checkpoint: str, size: str = "5 minutes", k: int = 5,
                 lateness: str = "10 minutes"):
        self.spark, self.checkpoint, self.size, self.k, self.lateness = spark, checkpoint, size, k, lateness
        self.messages = f"{table_path}_messages"
        self.counts = ChangeLog(spark, f"{table_path}_counts", ["window_end", "word"])
        self.board = ChangeLog(spark, table_path, ["window_end", "rank"])

    def _handle(self, batch: DataFrame, batch_id: int) -> None:
        self.counts.write(batch, batch_id)
        begin, end = batch.agg(F.min("window_end"), F.max("window_end")).first()
        known = self.counts.current(before=batch_id + 1)
        first = known.agg(F.min("window_end")).first()[0]
        carried = known.where(F.col("window_end").between(F.lit(begin) - F.expr(f"INTERVAL {self.size}"), F.lit(end)))
        just_before = begin - datetime.timedelta(microseconds=1)
        self.board.write(Wd.gaining_words(carried, max(first, just_before), self.size, self.k), batch_id)

    def run(self, feed: DataFrame, available_now: bool = True) -> None:
        dedupe_stage(feed, "msg_offset", "received_at", self.lateness, self.messages, f"{self.checkpoint}/dedupe", available_now)
        distinct = self.spark.readStream.schema(feed.schema).parquet(self.messages)
        counts = Wd.message_word_counts(distinct, self.size, watermark=self.lateness)
        query = start_foreach_batch(counts, self._handle, f"{self.checkpoint}/windows", "append", available_now)
        if available_now:
            run_to_end(query)

    def results(self) -> DataFrame:
        """The gaining words of all windows, the last of which count as complete."""
        messages, known = self.spark.read.parquet(self.messages), self.counts.current()
        if known is None:
            counts = Wd.message_word_counts(messages, self.size)
            return Wd.gaining_words(counts, counts.agg(F.min("window_end")).first()[0], self.size, self.k)
        last = known.agg(F.max("window_end")).first()[0]
        recent = Wd.message_word_counts(messages.where(F.col("received_at") >= F.lit(last) - F.expr(f"INTERVAL {self.size}")), self.size)
        still_open = Wd.gaining_words(recent, last, self.size, self.k)
        board = self.board.current()
        return still_open if board is None else board.select(still_open.columns).unionByName(still_open)
