"""Web traffic from access-log lines: visits, counters and visitor sets.

Access lines are split on single spaces (IP is field 0, URL field 6) and on
double quotes (user agent is field 5).  A crawler address and the home page
are far more frequent than anything else, so distinct counts deduplicate
(url, ip) pairs before grouping by url, and the running visitor count is
computed per (url, file) rather than per url.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions.text import field, split_fields

LOG_FILE_SUFFIX = ".log"


def access_lines(lines: DataFrame, suffix: str = LOG_FILE_SUFFIX) -> DataFrame:
    """Rows of access-log files (base name ends with ``.log``)."""
    return lines.where(F.col("file_name").endswith(suffix))


def extract_visits(lines: DataFrame, line_col: str = "line", min_fields: int = 7) -> DataFrame:
    """(url, ip) per access line with at least 7 space-separated fields; other
    columns of ``lines`` are kept in front."""
    fields = split_fields(F.col(line_col), " ")
    keep = [c for c in lines.columns if c != line_col]
    return (lines.select(*keep, fields.alias("_f"))
            .where(F.size("_f") >= min_fields)
            .select(*keep, field(F.col("_f"), 6).alias("url"), field(F.col("_f"), 0).alias("ip")))


def extract_user_agents(lines: DataFrame, line_col: str = "line", min_length: int = 4) -> DataFrame:
    """The quoted user-agent field (field 5 when split on '"'), when it exists
    and has more than 3 characters; the whole string is the key."""
    fields = split_fields(F.col(line_col), '"')
    agent = field(fields, 5)
    return (lines.select(agent.alias("user_agent"))
            .where(F.col("user_agent").isNotNull() & (F.length("user_agent") >= min_length)))


def visit_counts(visits: DataFrame) -> DataFrame:
    """Visits per (url, ip)."""
    return visits.groupBy("url", "ip").agg(F.count(F.lit(1)).alias("visits"))


def page_views(visits: DataFrame) -> DataFrame:
    """Visits per url."""
    return visits.groupBy("url").agg(F.count(F.lit(1)).alias("page_views"))


def user_agent_counts(agents: DataFrame) -> DataFrame:
    """Lines per user-agent string."""
    return agents.groupBy("user_agent").agg(F.count(F.lit(1)).alias("line_count"))


def unique_visitors(visits: DataFrame, with_members: bool = True) -> DataFrame:
    """Exact distinct ips per url and, optionally, the sorted set of them.

    (url, ip) pairs are deduplicated first, by a shuffle on both columns, so
    a very frequent url only receives its distinct visitors.
    """
    pairs = visits.select("url", "ip").distinct()
    aggs = [F.count(F.lit(1)).alias("unique_visitors")]
    if with_members:
        aggs.append(F.array_sort(F.collect_list("ip")).alias("visitors"))
    return pairs.groupBy("url").agg(*aggs)


def approx_unique_visitors(visits: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct ips per url: fixed memory per url
    whatever its traffic; small counts are exact through linear counting."""
    return (visits.groupBy("url")
            .agg(F.approx_count_distinct("ip", rsd).cast("double").alias("est_unique_visitors")))


def distinct_urls_per_visitor(visits: DataFrame) -> DataFrame:
    """Number of different urls per ip."""
    return (visits.select("ip", "url").distinct()
            .groupBy("ip").agg(F.count(F.lit(1)).alias("distinct_urls")))


def visitor_profiles(visits: DataFrame) -> DataFrame:
    """Per ip, a map of url -> visits over all input."""
    return profiles_from_counts(visit_counts(visits))


def profiles_from_counts(per_pair: DataFrame) -> DataFrame:
    """Per ip, a map of url -> visits from (url, ip, visits) counts, such as
    the table of a running visit counter."""
    return (per_pair.groupBy("ip")
            .agg(F.map_from_entries(F.array_sort(F.collect_list(F.struct("url", "visits"))))
                 .alias("url_counts")))


def cumulative_unique_visitors(visits: DataFrame) -> DataFrame:
    """For each visit, the distinct ips seen so far on its url, in
    (file_name, line_no) order, this visit included.

    Each (url, ip) pair is first reduced to its first position.  The count of
    first positions before a visit is then the total over earlier files of
    the url (a running sum over per-(url, file) totals, one row per file)
    plus a running sum inside the visit's own (url, file).  No window is
    partitioned by url alone, so a hot url spreads over its files.
    """
    firsts = (visits.groupBy("url", "ip")
              .agg(F.min(F.struct("file_name", "line_no")).alias("_p"))
              .select("url", F.col("_p.file_name").alias("file_name"),
                      F.col("_p.line_no").alias("line_no")))
    marks = firsts.select("url", "file_name", "line_no", F.lit(None).cast("string").alias("ip"),
                          F.lit(1).alias("_flag"), F.lit(0).alias("_kind"))
    rows = visits.select("url", "file_name", "line_no", "ip", F.lit(0).alias("_flag"), F.lit(1).alias("_kind"))
    both = marks.unionByName(rows)
    per_file = both.groupBy("url", "file_name").agg(F.sum("_flag").alias("_n"))
    earlier = Window.partitionBy("url").orderBy("file_name").rowsBetween(Window.unboundedPreceding, -1)
    prior = per_file.select("url", "file_name",
                            F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_prior"))
    in_file = (Window.partitionBy("url", "file_name").orderBy("line_no", "_kind")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    running = (both.withColumn("_cum", F.sum("_flag").over(in_file))
               .where(F.col("_kind") == 1))
    return (running.join(prior, ["url", "file_name"], "inner")
            .select("file_name", "line_no", "url", "ip",
                    (F.col("_prior") + F.col("_cum")).cast("bigint").alias("unique_so_far")))


def lookup_counts(requests: DataFrame, counts: DataFrame, keys: list[str]) -> DataFrame:
    """The current count for each requested key; misses are dropped."""
    return requests.select(*keys).join(counts, keys, "inner")


def sum_lookup_counts(hits: DataFrame, request_col: str, count_col: str = "visits",
                      total_col: str = "total_visits") -> DataFrame:
    """Total of the counts found for each request."""
    return hits.groupBy(request_col).agg(F.sum(count_col).cast("bigint").alias(total_col))


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per line of a file, however often it was delivered."""
    return lines.dropDuplicates(["file_name", "line_no"])


def timed_visits(lines: DataFrame) -> DataFrame:
    """(file_name, line_no, url, ip, time) of access lines; visits whose time,
    ``[01/May/2024:10:00:00 +0000]`` in fields 3 and 4, cannot be read are left out."""
    f = F.col("_f")
    stamp, offset = field(f, 3), field(f, 4)
    readable = stamp.rlike("^\\[[0-9]{2}/[A-Z][a-z]{2}/[0-9]{4}(:[0-9]{2}){3}$") & offset.rlike("^[+-][0-9]{4}\\]$")
    text = F.when(readable, F.concat(F.substring(stamp, 2, 20), F.substring(offset, 1, 5)))
    return (lines.select("file_name", "line_no", split_fields(F.col("line"), " ").alias("_f")).where(F.size("_f") >= 7)
            .select("file_name", "line_no", field(f, 6).alias("url"), field(f, 0).alias("ip"),
                    F.try_to_timestamp(text, F.lit("dd/MMM/yyyy:HH:mm:ssZ")).alias("time"))
            .where(F.col("time").isNotNull()))


def visitor_sessions(visits: DataFrame, gap: str = "30 minutes") -> DataFrame:
    """Sessions of each ip: a visit more than ``gap`` after the one before it, in
    (time, file_name, line_no) order, starts a new one.

    Visits are only sorted within an hour of an ip.  What an hour has to know of
    the hours before it, the last visit and the last start of a session, comes
    from one row per ip and hour, so a crawler's visits spread over many tasks.
    """
    hours = visits.withColumn("hour", F.date_trunc("hour", "time"))
    before = Window.partitionBy("ip").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    last_visit = hours.groupBy("ip", "hour").agg(F.max("time").alias("t")).select(
        "ip", "hour", F.last("t").over(before).alias("last_visit"))
    in_hour = Window.partitionBy("ip", "hour").orderBy("time", "file_name", "line_no")
    previous = F.coalesce(F.lag("time").over(in_hour), F.col("last_visit"))
    starts = previous.isNull() | (F.col("time") > previous + F.expr(f"INTERVAL {gap}"))
    marked = hours.join(last_visit, ["ip", "hour"]).withColumn("start", F.when(starts, F.col("time"))).withColumn(
        "start", F.max("start").over(in_hour.rowsBetween(Window.unboundedPreceding, 0)))
    last_start = marked.groupBy("ip", "hour").agg(F.max("start").alias("s")).select(
        "ip", "hour", F.last("s", ignorenulls=True).over(before).alias("last_start"))
    place = F.struct("time", "file_name", "line_no", "url")
    # per url first, so that counting urls needs no list of them
    urls = marked.join(last_start, ["ip", "hour"]).groupBy("ip", F.coalesce("start", "last_start").alias("session_start"), "url").agg(
        F.count(F.lit(1)).alias("n"), F.min(place).alias("first"), F.max(place).alias("last"))
    return urls.groupBy("ip", "session_start").agg(
        F.max("last").alias("last"), F.sum("n").alias("page_views"), F.count(F.lit(1)).alias("distinct_urls"), F.min("first").alias("first")).select(
        "ip", "session_start", F.col("last.time").alias("session_end"), "page_views", "distinct_urls",
        F.col("first.url").alias("entry_url"), F.col("last.url").alias("exit_url"))


def visitor_retention(visits: DataFrame) -> DataFrame:
    """Per day of first visits and number of days later: the new visitors of
    that day and how many of them came on the later day.

    ``visits`` (ip, time) are first reduced to one row per ip and day, which
    also makes repeated lines harmless.
    """
    days = visits.select("ip", F.to_date("time").alias("day")).distinct()
    later = F.date_diff("day", "first_day").alias("days_later")
    cohorts = days.withColumn("first_day", F.min("day").over(Window.partitionBy("ip"))).groupBy("first_day", later).agg(
        F.count(F.lit(1)).alias("returned"))
    new = F.max(F.when(F.col("days_later") == 0, F.col("returned"))).over(Window.partitionBy("first_day"))
    return cohorts.select("first_day", "days_later", new.alias("new_visitors"), "returned")
