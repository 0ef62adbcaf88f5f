"""Streaming jobs give the batch result, also when input arrives in several
files, the job stops and restarts from its checkpoint, and batches replay."""

from __future__ import annotations

import datetime as dt
import gzip
import os
import time

from pyspark.sql import Window
from pyspark.sql import functions as F
from kestrel.plans import turbines, words
from kestrel.sources.tables import load_table, stream_table
from kestrel.streaming.turbines import run_turbine_monitor
from kestrel.streaming.words import TopWordsJob, TrendingWordsJob, run_word_counter


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def _land_in_parts(spark, base, name, folder, order_col, parts=3):
    """Write table ``name`` under ``folder`` as files that arrive in
    ``order_col`` order, one call per part."""
    table = load_table(spark, base, name)
    ranked = table.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    target = os.path.join(folder, f"{name}.parquet")
    for p in range(1, parts + 1):
        yield lambda p=p: ranked.where(F.col("_part") == p).drop("_part").coalesce(1).write.mode("append").parquet(target)


def test_turbine_monitor_equals_batch_across_restarts(spark, sf, scratch):
    base = sf("sf0.01")
    store_path, checkpoint = os.path.join(scratch, "alerts"), os.path.join(scratch, "cp")
    landing = _land_in_parts(spark, base, "turbine_feed", scratch, "received_at")
    next(landing)()
    next(landing)()
    run_turbine_monitor(spark, stream_table(spark, scratch, "turbine_feed"), store_path, checkpoint)
    next(landing)()
    store = run_turbine_monitor(spark, stream_table(spark, scratch, "turbine_feed"), store_path, checkpoint)
    got = store.current()
    cols = ["fan_no", "call_time", "call_count"]
    assert _rows(got, cols) == _rows(turbines.overheat_alerts(spark, base), cols)
    ids = [r[0] for r in got.select("id").collect()]
    assert len(ids) == len(set(ids)) and None not in ids


def test_word_counter_and_top_words_equal_batch(spark, sf, scratch):
    base = sf("sf0.01")
    landing = _land_in_parts(spark, base, "word_feed", scratch, "received_at")
    counter_path, board_path = os.path.join(scratch, "counts"), os.path.join(scratch, "board")
    job = TopWordsJob(spark, board_path, os.path.join(scratch, "cp_top"))
    for step in landing:
        step()
        counter = run_word_counter(spark, stream_table(spark, scratch, "word_feed"), counter_path,
                                   os.path.join(scratch, "cp_counts"))
        job.run(stream_table(spark, scratch, "word_feed"))
    assert _rows(counter.current(), ["word", "word_count"]) == _rows(
        words.running_word_counts(spark, base), ["word", "word_count"])
    cols = ["window_end", "rank", "word", "word_count"]
    assert _rows(job.results(), cols) == _rows(words.sliding_top_words(spark, base), cols)
    assert _rows(job.leaderboard(), cols[1:]) == _rows(words.top_words_leaderboard(spark, base), cols[1:])


def test_reading_the_leaderboard_between_arrivals_changes_nothing(spark, sf, scratch):
    """Windows still open when the board is read are completed by later runs."""
    base = sf("sf0.001")
    job = TopWordsJob(spark, os.path.join(scratch, "board"), os.path.join(scratch, "cp"), lateness="10 seconds")
    for step in _land_in_parts(spark, base, "word_feed", scratch, "received_at", parts=5):
        step()
        job.run(stream_table(spark, scratch, "word_feed"))
        assert job.leaderboard().count() and job.results().count()
    cols = ["window_end", "rank", "word", "word_count"]
    assert job.board.current() is not None
    assert _rows(job.results(), cols) == _rows(words.sliding_top_words(spark, base), cols)


def test_trending_words_equal_batch_after_several_stops(spark, sf, scratch):
    base = sf("sf0.001")
    job = lambda: TrendingWordsJob(spark, os.path.join(scratch, "board"), os.path.join(scratch, "cp"))
    for step in _land_in_parts(spark, base, "word_feed", scratch, "received_at", parts=4):
        step()
        job().run(stream_table(spark, scratch, "word_feed"))
        job().results().collect()
    cols = ["window_end", "rank", "word", "word_count", "previous_count"]
    got = _rows(job().results(), cols)
    assert got and got == _rows(words.trending_words(spark, base), cols)
    assert job().board.current().count() > 0


def test_words_start_from_nothing_after_a_window_without_messages(spark, scratch):
    """Made-up messages; minute 0 has one without words, minutes 10 to 14 none."""
    start = dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc)
    feed = [(0, " "), (5, "b a a"), (6, "a"), (15, "a b"), (20, "a b b c"), (60, "end"), (75, "end of  it")]
    job = TrendingWordsJob(spark, os.path.join(scratch, "board"), os.path.join(scratch, "cp"), lateness="5 minutes")
    folder = os.path.join(scratch, "word_feed.parquet")
    for i, (minute, sentence) in enumerate(feed):
        rows = [(i, start + dt.timedelta(minutes=minute), sentence)] * 2
        spark.createDataFrame(rows, "msg_offset long, received_at timestamp, sentence string").coalesce(1).write.mode("append").parquet(folder)
        job.run(stream_table(spark, scratch, "word_feed"))
    got = [(round((r.window_end.astimezone(dt.timezone.utc) - start).total_seconds() / 60), *r[1:]) for r in job.results().collect()]
    assert sorted(got) == [(10, 1, "a", 3, 0), (10, 2, "b", 1, 0), (20, 1, "a", 1, 0), (20, 2, "b", 1, 0), (25, 1, "b", 2, 1), (25, 2, "c", 1, 0),
                           (65, 1, "end", 1, 0), (80, 1, "end", 1, 0), (80, 2, "it", 1, 0), (80, 3, "of", 1, 0)]


def _write(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    data = ("\n".join(lines) + "\n").encode()
    if path.endswith(".gz"):
        with gzip.open(path, "wb") as fh:
            fh.write(data)
    else:
        with open(path, "wb") as fh:
            fh.write(data)


# Made-up access-log lines for the test.
LINE_A = '192.0.2.1 - - [01/Jan/2024:00:00:07 +0000] "GET /view/9 HTTP/1.1" 200 512 "-" "Agent/1.0 (test)"'
LINE_B = '192.0.2.2 - - [01/Jan/2024:00:00:09 +0000] "GET /view/9 HTTP/1.1" 200 512 "-" "-"'
LINE_C = '2001:db8::1 - - [01/Jan/2024:00:01:00 +0000] "GET /index.html HTTP/1.1" 200 1 "-" "abc"'


def test_turbine_monitor_on_arrival_time_equals_batch(spark, sf, scratch):
    base = sf("sf0.01")
    for step in _land_in_parts(spark, base, "turbine_feed", scratch, "received_at", parts=2):
        step()
        store = run_turbine_monitor(spark, stream_table(spark, scratch, "turbine_feed"), os.path.join(scratch, "a"),
                                    os.path.join(scratch, "cp"), time_col="received_at")
    cols = ["fan_no", "call_time", "call_count"]
    assert _rows(store.current(), cols) == _rows(turbines.overheat_alerts_by_arrival(spark, base), cols)

