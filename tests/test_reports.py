"""Report jobs on small rows with their results worked out by hand.  All log
lines, names and adverts are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from kestrel.operators import logfiles as L
from kestrel.operators import postings as P
from kestrel.operators import ratings as R
from kestrel.operators import telemetry as T
from kestrel.operators import weblogs as W

UTC = dt.timezone.utc


def at(day, hour, minute, second=0):
    return dt.datetime(2024, 5, day, hour, minute, second, tzinfo=UTC)


def seen(value):
    """A timestamp as collected (local time without a zone) in UTC."""
    return value.astimezone(UTC)


def access_line(ip, time, url, offset="+0000"):
    return f'{ip} - - [{time} {offset}] "GET {url} HTTP/1.1" 200 1 "-" "x"'


def test_sessions_cross_files_and_midnight_and_split_after_thirty_minutes(spark):
    lines = [
        ("a/2.log", 1, access_line("192.0.2.1", "01/May/2024:23:50:00", "/in")),
        ("a/1.log", 9, access_line("192.0.2.1", "02/May/2024:00:20:00", "/b")),  # exactly 30 minutes later
        ("a/1.log", 9, access_line("192.0.2.1", "02/May/2024:00:20:00", "/b")),  # delivered twice
        ("a/1.log", 10, access_line("192.0.2.1", "02/May/2024:02:49:59", "/in", "+0200")),
        ("a/1.log", 11, access_line("192.0.2.1", "02/May/2024:01:20:00", "/next")),  # a second more than 30 minutes
        ("a/3.log", 1, access_line("192.0.2.1", "02/May/2024:09:00:00", "/z")),
        ("a/3.log", 2, access_line("192.0.2.1", "02/May/2024:09:00:00", "/a")),
        ("a/3.log", 3, access_line("192.0.2.2", "02/Mai/2024:09:00:00", "/a")),
        ("a/3.log", 4, access_line("192.0.2.2", "02/May/2024:09:00:00", "/a", "0000")),
        ("a/3.log", 5, "short line"),
    ]
    visits = W.timed_visits(W.distinct_lines(spark.createDataFrame(lines, "file_name string, line_no long, line string")))
    got = sorted((r.ip, seen(r.session_start), seen(r.session_end), *r[3:]) for r in W.visitor_sessions(visits).collect())
    assert got == [
        ("192.0.2.1", at(1, 23, 50), at(2, 0, 49, 59), 3, 2, "/in", "/in"),
        ("192.0.2.1", at(2, 1, 20), at(2, 1, 20), 1, 1, "/next", "/next"),
        ("192.0.2.1", at(2, 9, 0), at(2, 9, 0), 2, 2, "/z", "/a")]


def reading(seconds, temp=30.0, fan="WT1", status="Normal"):
    return (fan, at(1, 10, 0) + dt.timedelta(seconds=seconds), temp, status)


def test_touching_alerts_are_one_episode(spark):
    alerts = [("WT1", at(1, 10, 1), 6), ("WT1", at(1, 10, 1, 30), 7), ("WT1", at(1, 10, 2, 5), 6), ("WT2", at(1, 10, 1), 9)]
    hot = [reading(29), reading(30, 31.5), reading(89), reading(90, 99.0), reading(95, 40.0), reading(124), reading(125, 77.0), reading(40, 26.0, "WT2")]
    got = T.overheat_episodes(spark.createDataFrame(alerts, "fan_no string, call_time timestamp, call_count long"),
                              spark.createDataFrame(hot, "fan_no string, ts timestamp, temp double, status string")).collect()
    assert sorted((r.fan_no, seen(r.episode_start), seen(r.episode_end), *r[3:]) for r in got) == [
        ("WT1", at(1, 10, 0, 30), at(1, 10, 1, 30), 2, 2, 31.5), ("WT1", at(1, 10, 1, 35), at(1, 10, 2, 5), 1, 2, 40.0),
        ("WT2", at(1, 10, 0, 30), at(1, 10, 1), 1, 1, 26.0)]


@pytest.mark.parametrize("dates,want", [(None, ["Normal", "Normal"]), (["2024/5/1"], ["Normal", "Abnormal"]),
                                        (["2024-05-02", dt.date(2024, 5, 1)], ["Normal", "Normal"]), ([], ["Abnormal", "Abnormal"])])
def test_only_allowed_days_are_normal(spark, dates, want):
    rows = spark.createDataFrame([(at(1, 23, 59), 5.0, 10.0), (at(2, 0, 0), 5.0, 10.0)], "ts timestamp, wind_speed double, power double")
    assert [r.status for r in T.route_status(rows, dates=dates).orderBy("ts").collect()] == want


def test_reposts_change_no_pay(spark):
    schema = "post_id long, slry string, title string, expr string, cate string, dscr string"
    posts = [(1, "1-1万/月", "a", "1年", "开发", None), (2, "2-2万/月", "a", "1年", "开发", "x"), (3, "10-10万/年", "a", "1年", "开发", "x"),
             (4, "30-30万/年", "a", "1年", "开发", "x"), (5, "面议", "a", "1年", "开发", "x"), (6, "面议", None, None, None, None)]
    reposts = [(100 + i, *p[1:]) for i, p in enumerate(posts)] + posts
    want = [("None", "None", 1, 0, None, None, None), ("开发", "1年", 5, 4, 18.0, 10.0, 30.0)]
    for rows in (posts, posts + reposts):
        got = P.pay_by_category(spark.createDataFrame(rows, schema)).collect()
        assert sorted((str(r.cate), str(r.expr), *r[2:]) for r in got) == want


def test_query_report_counts_and_breaks_ties_by_url(spark):
    rows = [("s1", "[tea]", 1, "/b"), ("s1", "[tea]", 4, "/b"), ("s2", "tea", None, "/a"), ("s3", "[tea", 1, "/a"), ("s3", "[[tea]]", None, "/z"),
            ("s3", " tea", 2, "/z"), ("s3", "[]", 2, "")]
    clicks = spark.createDataFrame(rows, "session string, query string, result_rank int, url string")
    assert sorted(tuple(r) for r in L.query_report(clicks).collect()) == [
        ("", 1, 1, 2.0, "", 1), (" tea", 1, 1, 2.0, "/z", 1), ("[tea]", 1, 1, None, "/z", 1), ("tea", 4, 3, 2.0, "/a", 2)]


def test_cohort_rankings_count_pairs_and_keep_the_age_range(spark):
    viewers = [("1", "F", 25), ("1", "F", 25), ("2", "M", 30), ("3", " F", 30), ("4", "F", 18), ("5", None, 30), ("6", "F", None)]
    nan = float("nan")
    ratings = [("1", "a", 5.0), ("1", "a", 4.0), ("1", "a", 3.0), ("1", "b", nan), ("1", "b", None), ("1", "x", 5.0), ("2", "b", 1.0), ("3", "b", 1.0),
               ("4", "a", 1.0), ("5", "b", 2.0), ("6", "b", 2.0)]
    tables = [spark.createDataFrame(ratings, "user_id string, movie_id string, rating double"),
              spark.createDataFrame(viewers, "user_id string, gender string, age int"),
              spark.createDataFrame([("a", "Same"), ("b", "Same")], "movie_id string, title string")]
    got = sorted(tuple(r) for r in R.cohort_rankings(*tables, gender="F", age_range=(25, 34)).collect())
    assert got == [("active_users", 1, "1", None, 12.0), ("cohort_popular", 1, "a", "Same", 6.0), ("cohort_popular", 2, "b", "Same", 4.0),
                   ("men_popular", 1, "b", "Same", 1.0), ("top_rated", 1, "a", "Same", 4.0),
                   ("women_popular", 1, "a", "Same", 6.0), ("women_popular", 2, "b", "Same", 4.0)]
    everyone = {tuple(r)[:3]: r.value for r in R.cohort_rankings(*tables).collect()}
    assert everyone["cohort_popular", 1, "b"] == 8.0 and everyone["cohort_popular", 2, "a"] == 7.0


def test_power_curve_rounds_wind_down(spark):
    rows = [("A", 7.5, 100.0, "Normal"), ("A", 7.99, 300.0, "Normal"), ("A", 8.0, 10.0, "Normal"), ("B", 7.6, 500.0, "Normal"), ("B", 7.6, 9e9, "Abnormal")]
    got = T.power_curve(spark.createDataFrame(rows, "fan_no string, wind_speed double, power double, status string")).collect()
    assert sorted(tuple(r) for r in got) == [("A", 7.5, 2, 200.0, 300.0), ("A", 8.0, 1, 10.0, 10.0), ("B", 7.5, 1, 500.0, 300.0)]


def test_terms_that_set_a_category_apart(spark):
    posts = [(1, "开发", "Java java SQL"), (2, "开发", "Java java SQL"), (3, "开发", "java the"), (4, "数据", "sql etl"), (5, "数据", ""), (6, None, "java"),
             (7, "数据", None)]
    table = spark.createDataFrame([(i, None, None, None, c, d) for i, c, d in posts],
                                  "post_id long, slry string, title string, expr string, cate string, dscr string")
    assert sorted(tuple(r) for r in P.category_requirements(table).collect()) == [
        ("开发", 1, "java", 2, 1.0, 0.0), ("数据", 1, "etl", 1, 1.0, 0.0), ("数据", 2, "sql", 1, 1.0, 0.5)]
    alone = P.category_requirements(table.where("cate = '开发'")).collect()
    assert [(r.term, r.other_share) for r in sorted(alone, key=lambda r: r["rank"])] == [("java", 0.0), ("sql", 0.0)]


def test_returning_visitors(spark):
    visits = [("x", at(1, 23, 59)), ("x", at(2, 0, 0)), ("x", at(2, 9, 0)), ("y", at(1, 8, 0)), ("y", at(5, 8, 0)), ("z", at(2, 8, 0))]
    got = W.visitor_retention(spark.createDataFrame(visits, "ip string, time timestamp")).collect()
    first, second = dt.date(2024, 5, 1), dt.date(2024, 5, 2)
    assert sorted(tuple(r) for r in got) == [(first, 0, 2, 2), (first, 1, 2, 1), (first, 4, 2, 1), (second, 0, 1, 1)]


def test_days_of_a_sender_beside_its_others(spark):
    day = 86_400
    lines = [f"{d * day},s,{target},80,{size},web" for d, target, size in ((0, "a", 10), (0, "a", 5), (0, "b", 5), (1, "a", 20), (2, "a", 90), (3, "c", 40))]
    lines += ["5,one,a,80,7", "5,one,a,80,", "5,,a,80,7,web", "5,one,,80,7,web", "12345678901,one,a,80,7,web", "5,one,a,80,-7,web", "5,one,a,80,7\n,web", "", ",,,"]
    got = L.daily_senders(spark.createDataFrame([(x,) for x in lines], "line string")).collect()
    assert sorted((r.source, r.day.day, *r[2:]) for r in got) == [
        ("one", 1, 7, 1, None, None), ("s", 1, 20, 2, 40.0, 1.0), ("s", 2, 20, 1, 40.0, 1.0), ("s", 3, 90, 1, 20.0, 1.0), ("s", 4, 40, 1, 20.0, 1.0)]
