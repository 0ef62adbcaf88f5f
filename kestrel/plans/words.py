"""Word-feed jobs: tokens, sliding-window counts and top words."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import words as Wd
from kestrel.sources.tables import load_table


def _tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    return Wd.word_tokens(load_table(spark, base_dir, "word_feed"))


def word_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per word of each distinct message, with its position."""
    return _tokens(spark, base_dir)


_TOKENS_SQL = """
SELECT msg_offset, received_at, CAST(generate_subscripts(f, 1) - 1 AS INTEGER) AS position,
       unnest(f) AS word
FROM (SELECT DISTINCT msg_offset, received_at,
        (CASE WHEN sentence = '' THEN [''] WHEN regexp_replace(sentence, ' +$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(sentence, ' +$', ''), ' ') END) AS f
      FROM word_feed)
"""
WORD_TOKENS_SQL = _TOKENS_SQL


def sliding_word_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens per word in 10-second windows sliding every 3 seconds."""
    return Wd.sliding_word_counts(_tokens(spark, base_dir))


SLIDING_WORD_COUNTS_SQL = f"""
WITH t AS (SELECT word, epoch_us(received_at) AS us FROM ({_TOKENS_SQL})),
w AS (SELECT word, (floor(us / 3000000)::BIGINT - i) * 3000000 AS s, us
      FROM t, range(4) r(i))
SELECT make_timestamp(s) AS window_start, make_timestamp(s + 10000000) AS window_end, word,
       CAST(count(*) AS BIGINT) AS word_count
FROM w WHERE s > us - 10000000 GROUP BY s, word
"""


def sliding_top_words(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The five most frequent words of every sliding window."""
    return Wd.top_words(Wd.sliding_word_counts(_tokens(spark, base_dir)), k)


SLIDING_TOP_WORDS_SQL = f"""
SELECT window_end, CAST(rk AS INTEGER) AS rank, word, word_count FROM (
  SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY word_count DESC, word) AS rk
  FROM ({SLIDING_WORD_COUNTS_SQL}))
WHERE rk <= 5
"""


def top_words_leaderboard(spark: SparkSession, base_dir: str, k: int = 5,
                          size_seconds: int = 10, slide_seconds: int = 3) -> DataFrame:
    """The current leaderboard: the top words of the newest window.

    Only tokens of the last window can reach it, so the feed is cut to the
    final ``size`` seconds (one aggregate finds the newest token time)
    before windows are counted.
    """
    tokens = _tokens(spark, base_dir)
    newest = tokens.agg(F.max("received_at")).first()[0]
    if newest is None:
        return Wd.top_words(Wd.sliding_word_counts(tokens), k).select("rank", "word", "word_count").limit(0)
    tail = tokens.where(F.col("received_at") >= F.lit(newest) - F.expr(f"INTERVAL {size_seconds} SECONDS"))
    counts = Wd.sliding_word_counts(tail, size=f"{size_seconds} seconds", slide=f"{slide_seconds} seconds")
    last_end = counts.agg(F.max("window_end").alias("window_end"))
    top = Wd.top_words(counts.join(last_end, "window_end", "left_semi"), k)
    return top.select("rank", "word", "word_count")


TOP_WORDS_LEADERBOARD_SQL = f"""
SELECT rank, word, word_count FROM ({SLIDING_TOP_WORDS_SQL}) s
WHERE window_end = (SELECT max(window_end) FROM ({SLIDING_WORD_COUNTS_SQL}))
"""


def running_word_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """All-time tokens per word (batch form of the streaming counter)."""
    return Wd.running_word_counts(_tokens(spark, base_dir))


RUNNING_WORD_COUNTS_SQL = f"""
SELECT word, CAST(count(*) AS BIGINT) AS word_count FROM ({_TOKENS_SQL}) GROUP BY word
"""


def trending_words(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The words that gained most on the five minutes before (batch form of the
    streaming job).  Nothing comes before the first window, so it has no rows."""
    counts = Wd.message_word_counts(load_table(spark, base_dir, "word_feed").dropDuplicates(["msg_offset"]))
    first = counts.agg(F.min("window_end")).first()[0]
    return Wd.gaining_words(counts, first, k=k)


TRENDING_WORDS_SQL = """
WITH m AS (SELECT DISTINCT msg_offset, sentence, (epoch_us(received_at) // 300000000 + 1) * 300000000 AS e FROM word_feed),
c AS (SELECT e, word, count(*) AS n FROM (SELECT e, unnest(string_split(sentence, ' ')) AS word FROM m) WHERE word <> '' GROUP BY e, word),
g AS (SELECT c.e, c.word, c.n, coalesce(p.n, 0) AS b FROM c LEFT JOIN c p ON p.word = c.word AND p.e = c.e - 300000000),
r AS (SELECT *, row_number() OVER (PARTITION BY e ORDER BY n - b DESC, word) AS k FROM g
      WHERE n > b AND e > (SELECT min(e) FROM m))
SELECT make_timestamp(e) AS window_end, CAST(k AS INTEGER) AS rank, word, CAST(n AS BIGINT) AS word_count,
       CAST(b AS BIGINT) AS previous_count
FROM r WHERE k <= 5
"""
