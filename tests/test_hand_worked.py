"""Jobs on a few rows whose results were worked out by hand.  All users, lines
and adverts are made up for the tests."""

from __future__ import annotations

import datetime as dt
from kestrel.operators import logfiles as L
from kestrel.operators import postings as P
from kestrel.operators import ratings as R
from kestrel.operators import weblogs as W


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_movies_by_audience_and_active_raters(spark):
    viewers = spark.createDataFrame([("1", "M", 18), ("2", "F", 25), ("3", "M", 25), ("3", "M", 35), ("4", "m", 18), ("5", None, None)],
                                    "user_id string, gender string, age int")
    rated = [("1", "2116"), ("1", "2116"), ("2", "2116"), ("3", "2116"), ("4", "2116"), ("5", "2116"), ("9", "2116"),
             ("1", "20"), ("3", "20"), ("2", "10"), ("9", "10"), ("9", "20"), ("2", "30")]
    ratings = spark.createDataFrame([(*r, 3.0, None) for r in rated], "user_id string, movie_id string, rating double, rated_at timestamp")
    films = spark.createDataFrame([("2116", "A"), ("10", "B"), ("20", "C")], "movie_id string, title string")
    assert rows(R.audience_breakdown(ratings, viewers)) == rows(spark.createDataFrame(
        [("F", 25, 1), ("M", 18, 2), ("M", 25, 1), ("M", 35, 1), ("m", 18, 1), (None, None, 1)], "g string, a int, n long"))
    assert rows(R.top_movies_by_gender(ratings, viewers, films, k=2)) == [
        ("F", 1, "10", "B", 1), ("F", 2, "2116", "A", 1), ("M", 1, "2116", "A", 4), ("M", 2, "20", "C", 3)]
    assert rows(R.top_active_raters(ratings, k=3)) == [(1, "1", 3), (2, "2", 3), (3, "9", 3)]


def test_keyword_postings(spark):
    posts = [(1, "1-2万/月", "大数据工程师", None), (2, "大", "数据", "工程师"), (3, None, "数据工程师", "1年"), (4, None, "大数", "据工程师"), (5, None, None, None)]
    got = P.filter_keywords(spark.createDataFrame(posts, "post_id long, slry string, title string, expr string"))
    assert [r.post_id for r in got.orderBy("post_id").collect()] == [1, 2]


def test_search_clicks_have_six_fields(spark):
    lines = ["t\ts\t[q]\t1\t2\tu", "t\ts\t[q]\tx\t 3 \tu\t\t", "t\ts\t[q]\t1\t2\t", "a\tb", "", "\t\t", "t\ts\tq\t99999999999\t-1\tu", "t\ts\tq\t1\t2\tu\tmore"]
    got = L.parse_search_clicks(spark.createDataFrame(list(enumerate(lines)), "line_no long, line string"))
    assert rows(got) == [(0, "t", "s", "[q]", 1, 2, "u"), (1, "t", "s", "[q]", None, 3, "u"), (6, "t", "s", "q", None, -1, "u")]


def test_count_lookups_and_totals(spark):
    counts = spark.createDataFrame([("/a", "x", 2), ("/a", "y", 5), ("/b", "x", 1)], "url string, ip string, visits long")
    asked = spark.createDataFrame([("/a", "y"), ("/b", "y"), ("/c", "x")], "url string, ip string")
    assert rows(W.lookup_counts(asked, counts, ["url", "ip"]).select("url", "ip", "visits")) == [("/a", "y", 5)]
    assert rows(W.sum_lookup_counts(W.lookup_counts(asked.select("url"), counts, ["url"]), "url")) == [("/a", 7), ("/b", 1)]
