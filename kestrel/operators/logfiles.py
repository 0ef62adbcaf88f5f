"""Search and network logs: last-field counters and typed search clicks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.functions.text import field, last_field, split_fields
from kestrel.operators.ranking import top_k

INTEGER_TEXT = "^\\s*[+-]?[0-9]+\\s*$"


def count_by_last_field(lines: DataFrame, sep: str, line_col: str = "line") -> DataFrame:
    """Lines per last ``sep``-separated field; lines without fields are skipped."""
    value = last_field(split_fields(F.col(line_col), sep))
    return (lines.select(value.alias("value")).where(F.col("value").isNotNull())
            .groupBy("value").agg(F.count(F.lit(1)).alias("line_count")))


def top_repeated_values(lines: DataFrame, sep: str = "\t", k: int = 10, line_col: str = "line") -> DataFrame:
    """The k most frequent last fields, leaving out values seen once."""
    counts = count_by_last_field(lines, sep, line_col).where(F.col("line_count") > 1)
    return top_k(counts, [F.desc("line_count"), F.asc("value")], k).select("rank", "value", "line_count")


def parse_search_clicks(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Tab-separated search clicks with exactly six fields: time, session,
    [query], result rank, click order and clicked url."""
    fields = split_fields(F.col(line_col), "\t")
    keep = [c for c in lines.columns if c != line_col]

    def as_int(i: int):
        txt = field(F.col("_f"), i)
        return F.when(txt.rlike(INTEGER_TEXT), F.trim(txt).try_cast("int"))

    return (lines.select(*keep, fields.alias("_f")).where(F.size("_f") == 6)
            .select(*keep,
                    field(F.col("_f"), 0).alias("query_time"), field(F.col("_f"), 1).alias("session"),
                    field(F.col("_f"), 2).alias("query"), as_int(3).alias("result_rank"),
                    as_int(4).alias("click_order"), field(F.col("_f"), 5).alias("url")))


def query_report(clicks: DataFrame) -> DataFrame:
    """Per search query: clicks, sessions, mean clicked rank and the url clicked
    most (the smallest one, if several were).  A query loses one leading '['
    and one trailing ']'.

    Clicks are counted per url first, so a frequent query brings one row per url
    and one per session to its final count.
    """
    asked = clicks.withColumn("query", F.regexp_replace("query", "^\\[|\\]\\z", ""))
    urls = asked.groupBy("query", "url").agg(F.count(F.lit(1)).alias("n"), F.sum("result_rank").alias("ranks"), F.count("result_rank").alias("ranked"))
    totals = urls.groupBy("query").agg(F.sum("n").alias("clicks"), (F.sum("ranks") / F.nullif(F.sum("ranked"), F.lit(0))).alias("mean_rank"),
                                       F.min(F.struct((-F.col("n")).alias("n"), "url")).alias("top"))
    sessions = asked.select("query", "session").distinct().groupBy("query").agg(F.count(F.lit(1)).alias("sessions"))
    return totals.join(sessions, "query").select("query", "clicks", "sessions", "mean_rank", F.col("top.url").alias("top_url"),
                                                 (-F.col("top.n")).alias("top_url_clicks"))


def _median_of_others(ordered: Column, own: Column) -> Column:
    """The median of a sorted array without one entry equal to ``own``."""
    others = F.size(ordered) - 1
    place = F.array_position(ordered, own) - 1

    def entry(i: Column) -> Column:
        return F.get(ordered, (i + (i >= place).cast("int")).cast("int")).cast("double")

    return F.when(others > 0, (entry(F.floor((others - 1) / 2)) + entry(F.floor(others / 2))) / 2)


def daily_senders(lines: DataFrame) -> DataFrame:
    """Bytes and different targets of every network address and UTC day, beside
    the medians of its other days.

    A flow line reads time in Unix seconds, source, target, port, bytes and
    application; lines without one of the first three or the bytes are left
    out.  Flows are summed per target first, so a scanning or busy address
    reaches its daily row in parts.  A day whose bytes exceed a long has null.
    """
    f = F.col("_f")
    flows = lines.select(split_fields(F.col("line"), ",").alias("_f")).where(F.size(f) >= 5).select(
        field(f, 0).alias("time"), field(f, 1).alias("source"), field(f, 2).alias("target"), field(f, 4).alias("bytes")).where(
        (F.col("source") != "") & (F.col("target") != "") & F.col("time").rlike(r"\A[0-9]{1,10}\z") & F.col("bytes").rlike(r"\A[0-9]{1,18}\z"))
    day = F.to_date(F.timestamp_seconds(F.col("time").try_cast("long")))
    days = flows.groupBy("source", day.alias("day"), "target").agg(F.try_sum(F.col("bytes").try_cast("long")).alias("bytes")).groupBy(
        "source", "day").agg(F.try_sum("bytes").alias("bytes"), F.count(F.lit(1)).alias("targets"))
    # one short entry per day of the calendar, however busy the source
    history = days.groupBy("source").agg(F.collect_list(F.struct("day", "bytes", "targets")).alias("days")).select(
        "source", F.explode("days").alias("d"), F.sort_array("days.bytes").alias("all_bytes"), F.sort_array("days.targets").alias("all_targets"))
    return history.select("source", "d.day", "d.bytes", "d.targets", _median_of_others(F.col("all_bytes"), F.col("d.bytes")).alias("usual_bytes"),
                          _median_of_others(F.col("all_targets"), F.col("d.targets")).alias("usual_targets"))
