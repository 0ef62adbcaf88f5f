"""Boundary cases of the operators on small rows built here, and
brute-force checks of the distributed algorithms."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F
from kestrel.operators import ratings as R
from kestrel.operators import telemetry as T
from kestrel.operators import weblogs as W
from kestrel.operators import words as Wd
from kestrel.operators.logfiles import top_repeated_values
from kestrel.operators.ranking import dense_ids

UTC = dt.timezone.utc


def _ts(seconds):
    return dt.datetime.fromtimestamp(seconds, UTC)


def _rows(df, cols=None):
    cols = cols or df.columns
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def test_mean_ratings_need_six_and_titles_before_limit(spark):
    rows = [("u", "m5", 5.0, _ts(0))] * 5 + [("u", "m6", 4.0, _ts(0))] * 6 + [("u", "best", 5.0, _ts(0))] * 7
    ratings = spark.createDataFrame(rows, "user_id string, movie_id string, rating double, rated_at timestamp")
    films = spark.createDataFrame([("m5", "Five"), ("m6", "Six")], "movie_id string, title string")
    assert _rows(R.mean_ratings(ratings), ["movie_id"]) == [("best",), ("m6",)]
    top = R.top_rated_movies(ratings, films, k=1)
    assert _rows(top, ["rank", "movie_id", "title"]) == [(1, "m6", "Six")]


def test_cohort_bounds_and_exact_gender(spark):
    viewers = spark.createDataFrame([("1", "M", 17), ("2", "M", 18), ("3", "M", 24), ("4", "M", 25),
                                     ("5", "m", 20), ("6", " M", 20), ("7", "M", None)],
                                    "user_id string, gender string, age int")
    assert _rows(R.filter_cohort(viewers, "M", (18, 24)), ["user_id"]) == [("2",), ("3",)]


def test_top_repeated_values_drop_singletons(spark):
    lines = spark.createDataFrame([("x\ta",), ("y\ta",), ("z\tb",), ("\t\t",)], "line string")
    assert _rows(top_repeated_values(lines, "\t", 10), ["value", "line_count"]) == [("a", 2)]


def test_visits_and_user_agents_from_an_access_line(spark):
    # Made-up access-log lines for the test.
    line = '192.0.2.1 - - [01/Jan/2024:00:00:07 +0000] "GET /view/9 HTTP/1.1" 200 512 "-" "Agent/1.0 (test)"'
    lines = spark.createDataFrame([(line,), ("a b c d e f",), ('a "b" c "d" "-"',), ('a "b" c "d" "abc"',)],
                                  "line string")
    assert _rows(W.extract_visits(lines), ["url", "ip"]) == [("/view/9", "192.0.2.1")]
    assert _rows(W.extract_user_agents(lines)) == [("Agent/1.0 (test)",)]


def test_visitor_counts_a_a_b(spark):
    visits = spark.createDataFrame([("f", 1, "/u", "A"), ("f", 2, "/u", "A"), ("f", 3, "/u", "B")],
                                   "file_name string, line_no long, url string, ip string")
    cum = W.cumulative_unique_visitors(visits)
    assert _rows(cum, ["line_no", "unique_so_far"]) == [(1, 1), (2, 1), (3, 2)]
    assert _rows(W.unique_visitors(visits), ["url", "unique_visitors", "visitors"]) == [("/u", 2, ["A", "B"])]
    assert _rows(W.page_views(visits)) == [("/u", 3)]


def test_cumulative_visitors_match_brute_force(spark):
    rnd = random.Random(5)
    rows = []
    for f in ["a.log", "b.log", "c.log"]:
        for ln in range(1, 80):
            url = "/hot" if rnd.random() < 0.5 else f"/p{rnd.randrange(4)}"
            rows.append((f, ln, url, f"ip{rnd.randrange(12)}"))
    rows += rows[:20]  # repeated rows
    visits = spark.createDataFrame(rows, "file_name string, line_no long, url string, ip string")
    expected = []
    for f, ln, url, ip in rows:
        seen = {r[3] for r in rows if r[2] == url and (r[0], r[1]) <= (f, ln)}
        expected.append((f, ln, url, ip, len(seen)))
    assert _rows(W.cumulative_unique_visitors(visits)) == sorted(expected)


def test_approx_visitors_exact_for_one_and_close_for_many(spark):
    rows = [("/one", "1.1.1.1")] * 5 + [("/many", f"10.0.{i // 250}.{i % 250}") for i in range(20000)]
    visits = spark.createDataFrame(rows, "url string, ip string")
    got = dict(W.approx_unique_visitors(visits).collect())
    assert got["/one"] == 1.0
    assert abs(got["/many"] - 20000) / 20000 < 0.05


def test_turbine_parsing_drops_malformed(spark):
    good = ",".join(["F0", "WT7", "2016/1/1 0:10", "0", "5"] + ["1"] * 8 + ["30"] + ["1"] * 7 + ["100"])
    short = ",".join(good.split(",")[:21])
    bad_temp = good.replace(",30,", ",ERR,")
    no_time = good.replace("2016/1/1 0:10", "2016/1/1")
    feed = spark.createDataFrame([(1, _ts(0), good), (2, _ts(0), short), (3, _ts(0), bad_temp),
                                  (4, _ts(0), no_time), (1, _ts(0), good)],
                                 "msg_offset long, received_at timestamp, line string")
    out = T.parse_readings(feed).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.key, r.fan_no, r.date, r.ts, r.wind_speed, r.temp, r.power) == (
        "2016/1/1_0:10_WT7", "WT7", "2016/1/1", dt.datetime(2016, 1, 1, 0, 10), 5.0, 30.0, 100.0)


def test_routing_bounds(spark):
    cases = [(3.0, -750.0), (12.0, 3000.0), (2.99, 0.0), (12.01, 0.0), (-902.0, 0.0), (float("nan"), 0.0),
             (5.0, -750.01), (5.0, 3000.01), (5.0, -902.0), (None, 0.0)]
    df = spark.createDataFrame(cases, "wind_speed double, power double")
    got = [r.status for r in T.route_status(df).collect()]
    assert got == ["Normal", "Normal"] + ["Abnormal"] * 8


def test_overheat_alerts_in_sliding_windows(spark):
    def readings(temps):
        rows = [("WT1", _ts(60 + i), t, "Normal") for i, t in enumerate(temps)]
        return spark.createDataFrame(rows, "fan_no string, ts timestamp, temp double, status string")

    got = _rows(T.overheat_alerts(readings([26.0] * 6)), ["call_time", "call_count"])
    assert got == [(_ts(e).replace(tzinfo=None), 6) for e in (70, 75, 80, 85, 90)]
    assert T.overheat_alerts(readings([26.0] * 5 + [25.0])).count() == 0
    assert T.overheat_alerts(readings([26.0] * 5 + [float("nan")])).count() == 0


def test_sliding_windows_and_top_words(spark):
    one = spark.createDataFrame([(1, _ts(30), 0, "w")], "msg_offset long, received_at timestamp, position int, word string")
    ends = sorted(r.window_end for r in Wd.sliding_word_counts(one).collect())
    assert ends == [_ts(e).replace(tzinfo=None) for e in (31, 34, 37, 40)]
    feed = spark.createDataFrame([(1, _ts(1), "b a a"), (2, _ts(2), "c b a"), (3, _ts(2), "d e f")],
                                 "msg_offset long, received_at timestamp, sentence string")
    counts = Wd.sliding_word_counts(Wd.word_tokens(feed), size="10 seconds", slide="10 seconds")
    assert _rows(Wd.top_words(counts), ["rank", "word", "word_count"]) == [
        (1, "a", 3), (2, "b", 2), (3, "c", 1), (4, "d", 1), (5, "e", 1)]


def test_word_tokens_positions(spark):
    feed = spark.createDataFrame([(1, _ts(0), " a  b\tc "), (2, _ts(0), "   "), (3, _ts(0), "")],
                                 "msg_offset long, received_at timestamp, sentence string")
    got = _rows(Wd.word_tokens(feed), ["msg_offset", "position", "word"])
    assert got == [(1, 0, ""), (1, 1, "a"), (1, 2, ""), (1, 3, "b\tc"), (3, 0, "")]


def test_dense_ids_follow_the_order(spark):
    rnd = random.Random(1)
    rows = [(rnd.randrange(100), f"k{rnd.randrange(50)}") for _ in range(500)]
    df = spark.createDataFrame(rows, "t int, k string")
    got = [r.id for r in dense_ids(df, ["t", "k"], F.floor(F.col("t") / 7), "id").orderBy("t", "k", "id").collect()]
    assert got == list(range(1, 501))


def test_turbine_status_summary(spark):
    routed = spark.createDataFrame([("WT1", "Normal"), ("WT1", "Abnormal"), ("WT1", "Normal"), ("WT2", "Normal")],
                                   "fan_no string, status string")
    got = _rows(T.status_summary(routed))
    assert got == [("WT1", 3, 2, 1, 1 / 3), ("WT2", 1, 1, 0, 0.0)]


def test_approx_visitors_against_exact_counts_on_the_tables(spark, sf):
    from kestrel.plans import weblogs
    base = sf("sf0.1")
    exact = {r.url: r.unique_visitors for r in weblogs.unique_visitors_per_url(spark, base).collect()}
    approx = {r.url: r.est_unique_visitors for r in weblogs.approx_unique_visitors_per_url(spark, base).collect()}
    assert set(exact) == set(approx)
    close = sum(1 for u, n in exact.items() if abs(approx[u] - n) <= 0.05 * n)
    assert close >= 0.95 * len(exact)
    assert all(approx[u] == n for u, n in exact.items() if n <= 1)


def test_postings_without_pay_are_ranked_in_many_buckets(spark):
    from kestrel.operators.postings import rank_salaries
    rows = [(i, None if i % 9 else "10-20万/年") for i in range(200, 0, -1)] + [(7, None)]
    ranked = rank_salaries(spark.createDataFrame(rows, "post_id long, slry string"), ids_per_bucket=10)
    got = [(r.post_id, r.annual_salary) for r in ranked.orderBy("rank").collect()]
    assert got == sorted(got, key=lambda r: (-r[1], r[0])) and len(got) == 201
    assert sorted(r.rank for r in ranked.collect()) == list(range(1, 202))


def test_wind_index_reaches_the_readings_without_a_shuffle(spark, sf):
    from kestrel.operators.air_quality import complete_rows, feature_rows
    from kestrel.sources.tables import load_table
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = feature_rows(complete_rows(load_table(spark, sf("sf0.001"), "air_readings")))
        plan = rows._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
