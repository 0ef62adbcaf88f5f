"""Streaming jobs run over a table folder: each reads its table as a
stream of rows, runs to the end of what has arrived and returns the final
content of its output table.  Outputs and checkpoints go to a fresh folder
under the shared checkpoint folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from kestrel.session import new_work_dir
from kestrel.sources.tables import stream_table
from kestrel.streaming import turbines as ST
from kestrel.streaming import weblogs as SW
from kestrel.streaming import words as SWd


def _dirs(spark: SparkSession, job: str) -> tuple[str, str]:
    root = new_work_dir(spark, job)
    return os.path.join(root, "table"), os.path.join(root, "checkpoint")


def _final(spark: SparkSession, table, schema: str) -> DataFrame:
    """The table's content, or no rows of ``schema`` when nothing was written."""
    current = table.current()
    if current is None:
        return spark.createDataFrame([], schema)
    return current.select(*[c.strip().split(" ")[0] for c in schema.split(",")])


def turbine_monitor(spark: SparkSession, base_dir: str) -> DataFrame:
    """The monitoring job over the turbine feed: final alert store."""
    table, checkpoint = _dirs(spark, "turbine_monitor")
    store = ST.run_turbine_monitor(spark, stream_table(spark, base_dir, "turbine_feed"), table, checkpoint)
    return _final(spark, store, "id INT, fan_no STRING, call_time TIMESTAMP, call_count BIGINT")


def running_word_counts_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The all-time word counter over the word feed: final table."""
    table, checkpoint = _dirs(spark, "word_counter")
    counter = SWd.run_word_counter(spark, stream_table(spark, base_dir, "word_feed"), table, checkpoint)
    return _final(spark, counter, "word STRING, word_count BIGINT")


def sliding_top_words_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The top-words job over the word feed: final leaderboard table."""
    table, checkpoint = _dirs(spark, "top_words")
    job = SWd.TopWordsJob(spark, table, checkpoint)
    job.run(stream_table(spark, base_dir, "word_feed"))
    return job.results().select("window_end", "rank", "word", "word_count")


def trending_words_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The trending-words job over the word feed: gaining words per window."""
    table, checkpoint = _dirs(spark, "trending_words")
    job = SWd.TrendingWordsJob(spark, table, checkpoint)
    job.run(stream_table(spark, base_dir, "word_feed"))
    return job.results()


def user_agent_counts_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running user-agent counts over the streamed log lines: final table."""
    table, checkpoint = _dirs(spark, "user_agents")
    out = SW.run_keyed_counter(spark, stream_table(spark, base_dir, "log_lines"), SW.user_agent_running_counts,
                               ["user_agent"], table, checkpoint)
    return _final(spark, out, "user_agent STRING, line_count BIGINT")


def visit_counts_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running (url, ip) visit counts over the streamed log lines: final table."""
    table, checkpoint = _dirs(spark, "visit_counts")
    out = SW.run_keyed_counter(spark, stream_table(spark, base_dir, "log_lines"), SW.visit_running_counts,
                               ["url", "ip"], table, checkpoint)
    return _final(spark, out, "url STRING, ip STRING, visits BIGINT")
