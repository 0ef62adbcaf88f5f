"""Web, search and network log jobs over the landing-folder line table.

``log_lines`` holds one row per line of each landed file: access logs
(``*.log``), gzip search logs (``search/``) and gzip network flow logs
(``net/``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import logfiles as L
from kestrel.operators import weblogs as W
from kestrel.sources.tables import load_table

NEVER_SEEN_IP = "198.18.0.1"
MISSING_PAGE = "/no-such-page"


def _visits(spark: SparkSession, base_dir: str) -> DataFrame:
    return W.extract_visits(W.access_lines(load_table(spark, base_dir, "log_lines")))


# DuckDB statement of the field split: trailing empty fields dropped, a line of
# only separators has none, an empty line has one empty field.
def _split_sql(col: str, sep_sql: str, sep_re: str) -> str:
    stripped = f"regexp_replace({col}, '({sep_re})+$', '')"
    return (f"(CASE WHEN {col} = '' THEN [''] WHEN {stripped} = '' THEN []::VARCHAR[] "
            f"ELSE string_split({stripped}, {sep_sql}) END)")


_VISITS_SQL = f"""
SELECT file_name, line_no, f[7] AS url, f[1] AS ip FROM (
  SELECT file_name, line_no, {_split_sql('line', "' '", ' ')} AS f
  FROM log_lines WHERE file_name LIKE '%.log')
WHERE len(f) >= 7
"""


def access_visits(spark: SparkSession, base_dir: str) -> DataFrame:
    """(url, ip) visits of access-log lines."""
    return _visits(spark, base_dir).select("file_name", "line_no", "url", "ip")


ACCESS_VISITS_SQL = _VISITS_SQL


def visit_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visits per (url, ip)."""
    return W.visit_counts(_visits(spark, base_dir))


VISIT_COUNTS_SQL = f"""
SELECT url, ip, CAST(count(*) AS BIGINT) AS visits FROM ({_VISITS_SQL}) GROUP BY url, ip
"""


def page_views_per_url(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visits per url, the figure the traffic counter serves."""
    return W.page_views(_visits(spark, base_dir))


PAGE_VIEWS_PER_URL_SQL = f"""
SELECT url, CAST(count(*) AS BIGINT) AS page_views FROM ({_VISITS_SQL}) GROUP BY url
"""


def unique_visitors_per_url(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact distinct visitor ips per url with the sorted visitor set."""
    return W.unique_visitors(_visits(spark, base_dir), with_members=True)


UNIQUE_VISITORS_PER_URL_SQL = f"""
SELECT url, CAST(count(DISTINCT ip) AS BIGINT) AS unique_visitors,
       list(DISTINCT ip ORDER BY ip) AS visitors
FROM ({_VISITS_SQL}) GROUP BY url
"""


def approx_unique_visitors_per_url(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct visitor ips per url at bounded memory."""
    return W.approx_unique_visitors(_visits(spark, base_dir))


def distinct_urls_per_visitor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of different urls each ip requested."""
    return W.distinct_urls_per_visitor(_visits(spark, base_dir))


DISTINCT_URLS_PER_VISITOR_SQL = f"""
SELECT ip, CAST(count(DISTINCT url) AS BIGINT) AS distinct_urls FROM ({_VISITS_SQL}) GROUP BY ip
"""


def visitor_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per ip, the visits to each url as a map."""
    return W.visitor_profiles(_visits(spark, base_dir))


VISITOR_PROFILES_SQL = f"""
SELECT ip, map_from_entries(list({{'k': url, 'v': visits}} ORDER BY url)) AS url_counts
FROM ({VISIT_COUNTS_SQL}) GROUP BY ip
"""


def cumulative_unique_visitors(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each visit, the distinct ips seen so far on its url."""
    return W.cumulative_unique_visitors(_visits(spark, base_dir))


CUMULATIVE_UNIQUE_VISITORS_SQL = f"""
WITH v AS ({_VISITS_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY url, ip ORDER BY file_name, line_no) AS rn FROM v)
SELECT file_name, line_no, url, ip,
       CAST(sum(CASE WHEN rn = 1 THEN 1 ELSE 0 END)
            OVER (PARTITION BY url ORDER BY file_name, line_no
                  RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS unique_so_far
FROM r
"""


def visit_count_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Point lookups of (url, ip) visit counts.  The requests are derived
    from the visits: per url its smallest ip (a hit) and an address that
    never occurs (a miss)."""
    visits = _visits(spark, base_dir)
    counts = W.visit_counts(visits)
    first_ip = visits.groupBy("url").agg(F.min("ip").alias("ip"))
    requests = first_ip.unionByName(first_ip.select("url", F.lit(NEVER_SEEN_IP).alias("ip")))
    return W.lookup_counts(requests, counts, ["url", "ip"]).select("url", "ip", "visits")


VISIT_COUNT_LOOKUP_SQL = f"""
WITH c AS ({VISIT_COUNTS_SQL})
SELECT c.url, c.ip, c.visits FROM c
JOIN (SELECT url, min(ip) AS ip FROM ({_VISITS_SQL}) GROUP BY url) q ON c.url = q.url AND c.ip = q.ip
"""


def url_lookup_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """For url lookup requests (every visited url and one missing page), the
    visit counts found across all ips, totalled."""
    visits = _visits(spark, base_dir)
    counts = W.visit_counts(visits)
    urls = visits.select("url").distinct()
    requests = urls.unionByName(visits.sparkSession.range(1).select(F.lit(MISSING_PAGE).alias("url")))
    hits = W.lookup_counts(requests, counts, ["url"])
    return W.sum_lookup_counts(hits, "url")


URL_LOOKUP_TOTALS_SQL = f"""
SELECT url, CAST(sum(visits) AS BIGINT) AS total_visits FROM ({VISIT_COUNTS_SQL}) GROUP BY url
"""


def user_agent_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Access-log lines per user-agent string."""
    lines = W.distinct_lines(W.access_lines(load_table(spark, base_dir, "log_lines")))
    return W.user_agent_counts(W.extract_user_agents(lines))


USER_AGENT_COUNTS_SQL = f"""
SELECT f[6] AS user_agent, CAST(count(*) AS BIGINT) AS line_count FROM (
  SELECT {_split_sql('line', "'\"'", '"')} AS f
  FROM (SELECT DISTINCT ON (file_name, line_no) line FROM log_lines WHERE file_name LIKE '%.log'))
WHERE len(f) >= 6 AND length(f[6]) > 3
GROUP BY f[6]
"""


def _prefixed(spark: SparkSession, base_dir: str, prefix: str) -> DataFrame:
    return load_table(spark, base_dir, "log_lines").where(F.col("file_name").startswith(prefix))


def search_top_clicked_urls(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Ten most frequent clicked urls (last tab field) of the search logs,
    leaving out values seen once."""
    return L.top_repeated_values(_prefixed(spark, base_dir, "search/"), "\t", k)


SEARCH_TOP_CLICKED_URLS_SQL = f"""
WITH c AS (
  SELECT f[len(f)] AS value, count(*) AS line_count FROM (
    SELECT {_split_sql('line', 'chr(9)', chr(9))} AS f FROM log_lines WHERE file_name LIKE 'search/%')
  WHERE len(f) > 0 GROUP BY 1 HAVING count(*) <> 1)
SELECT CAST(row_number() OVER (ORDER BY line_count DESC, value) AS INTEGER) AS rank, value,
       CAST(line_count AS BIGINT) AS line_count
FROM c ORDER BY line_count DESC, value LIMIT 10
"""


def net_app_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Network flow lines per last comma field."""
    return L.count_by_last_field(_prefixed(spark, base_dir, "net/"), ",")


NET_APP_COUNTS_SQL = f"""
SELECT f[len(f)] AS value, CAST(count(*) AS BIGINT) AS line_count FROM (
  SELECT {_split_sql('line', "','", ',')} AS f FROM log_lines WHERE file_name LIKE 'net/%')
WHERE len(f) > 0 GROUP BY 1
"""


def search_clicks_parsed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Search-log lines of exactly six tab fields as typed clicks."""
    return L.parse_search_clicks(_prefixed(spark, base_dir, "search/"))


SEARCH_CLICKS_PARSED_SQL = f"""
SELECT file_name, line_no, f[1] AS query_time, f[2] AS session, f[3] AS query,
       CASE WHEN regexp_matches(f[4], '^\\s*[+-]?[0-9]+\\s*$') THEN TRY_CAST(trim(f[4]) AS INTEGER) END AS result_rank,
       CASE WHEN regexp_matches(f[5], '^\\s*[+-]?[0-9]+\\s*$') THEN TRY_CAST(trim(f[5]) AS INTEGER) END AS click_order,
       f[6] AS url
FROM (SELECT file_name, line_no, {_split_sql('line', 'chr(9)', chr(9))} AS f
      FROM log_lines WHERE file_name LIKE 'search/%')
WHERE len(f) = 6
"""


def search_query_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """What people search for and what they click: one row per query."""
    return L.query_report(L.parse_search_clicks(W.distinct_lines(_prefixed(spark, base_dir, "search/"))))


SEARCH_QUERY_REPORT_SQL = f"""
WITH c AS (
  SELECT regexp_replace(regexp_replace(query, '^\\[', ''), '\\]$', '') AS query, session, result_rank, url
  FROM (SELECT DISTINCT ON (file_name, line_no) * FROM ({SEARCH_CLICKS_PARSED_SQL}))),
u AS (SELECT query, url, count(*) AS n FROM c GROUP BY query, url),
t AS (SELECT query, url, n, row_number() OVER (PARTITION BY query ORDER BY n DESC, url) AS k FROM u)
SELECT c.query, CAST(count(*) AS BIGINT) AS clicks, CAST(count(DISTINCT session) AS BIGINT) AS sessions,
       avg(result_rank) AS mean_rank, any_value(t.url) AS top_url, CAST(any_value(t.n) AS BIGINT) AS top_url_clicks
FROM c JOIN t ON c.query = t.query AND t.k = 1 GROUP BY c.query
"""


def visitor_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sessions of every visitor address over all files and servers."""
    lines = W.distinct_lines(W.access_lines(load_table(spark, base_dir, "log_lines")))
    return W.visitor_sessions(W.timed_visits(lines))


_TIMED_VISITS_SQL = f"""
  SELECT file_name, line_no, f[7] AS url, f[1] AS ip,
         try_strptime(substr(f[4], 2), '%d/%b/%Y:%H:%M:%S') - to_minutes(
           CAST(f[5][1] || '1' AS INTEGER) * (60 * CAST(f[5][2:3] AS INTEGER) + CAST(f[5][4:5] AS INTEGER))) AS t
  FROM (SELECT DISTINCT ON (file_name, line_no) file_name, line_no, {_split_sql('line', "' '", ' ')} AS f
        FROM log_lines WHERE file_name LIKE '%.log')
  WHERE len(f) >= 7 AND regexp_matches(f[4], '^\\[[0-9]{{2}}/[A-Z][a-z]{{2}}/[0-9]{{4}}(:[0-9]{{2}}){{3}}$')
    AND regexp_matches(f[5], '^[+-][0-9]{{4}}\\]$')
"""

VISITOR_SESSIONS_SQL = f"""
WITH v AS ({_TIMED_VISITS_SQL}),
s AS (
  SELECT *, sum(CASE WHEN t <= p + INTERVAL 30 MINUTE THEN 0 ELSE 1 END)
              OVER (PARTITION BY ip ORDER BY t, file_name, line_no ROWS UNBOUNDED PRECEDING) AS k
  FROM (SELECT *, lag(t) OVER (PARTITION BY ip ORDER BY t, file_name, line_no) AS p FROM v WHERE t IS NOT NULL))
SELECT ip, min(t) AS session_start, max(t) AS session_end, CAST(count(*) AS BIGINT) AS page_views,
       CAST(count(DISTINCT url) AS BIGINT) AS distinct_urls,
       first(url ORDER BY t, file_name, line_no) AS entry_url, last(url ORDER BY t, file_name, line_no) AS exit_url
FROM s GROUP BY ip, k
"""


def visitor_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many of each day's new visitors come back, and after how many days."""
    return W.visitor_retention(W.timed_visits(W.access_lines(load_table(spark, base_dir, "log_lines"))))


VISITOR_RETENTION_SQL = f"""
WITH d AS (SELECT DISTINCT ip, CAST(t AS DATE) AS day FROM ({_TIMED_VISITS_SQL}) WHERE t IS NOT NULL),
f AS (SELECT ip, min(day) AS first_day FROM d GROUP BY ip),
n AS (SELECT first_day, count(*) AS new_visitors FROM f GROUP BY first_day)
SELECT f.first_day, CAST(d.day - f.first_day AS INTEGER) AS days_later, CAST(any_value(new_visitors) AS BIGINT) AS new_visitors,
       CAST(count(*) AS BIGINT) AS returned
FROM d JOIN f ON d.ip = f.ip JOIN n ON n.first_day = f.first_day GROUP BY f.first_day, days_later
"""


def unusual_senders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily traffic and targets of every network address beside its other
    days, to expose data leaks and scans."""
    return L.daily_senders(W.distinct_lines(_prefixed(spark, base_dir, "net/")))


UNUSUAL_SENDERS_SQL = f"""
WITH d AS (
  SELECT f[2] AS source, CAST(make_timestamp(CAST(f[1] AS BIGINT) * 1000000) AS DATE) AS day,
         CAST(sum(CAST(f[5] AS BIGINT)) AS BIGINT) AS bytes, CAST(count(DISTINCT f[3]) AS BIGINT) AS targets
  FROM (SELECT DISTINCT ON (file_name, line_no) {_split_sql('line', "','", ',')} AS f FROM log_lines WHERE file_name LIKE 'net/%')
  WHERE len(f) >= 5 AND f[2] <> '' AND f[3] <> '' AND regexp_full_match(f[1], '[0-9]{{1,10}}') AND regexp_full_match(f[5], '[0-9]{{1,18}}')
  GROUP BY ALL)
SELECT d.source, d.day, d.bytes, d.targets, CAST(median(o.bytes) AS DOUBLE) AS usual_bytes, CAST(median(o.targets) AS DOUBLE) AS usual_targets
FROM d LEFT JOIN d o ON o.source = d.source AND o.day <> d.day GROUP BY ALL
"""
