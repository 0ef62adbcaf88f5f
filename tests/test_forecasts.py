"""Forecasts: what they may know, what counts as their outcome, and how good
they are."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from kestrel.ml import forecasts as M
from kestrel.operators import telemetry as T
from kestrel.plans import air, turbines

UTC = dt.timezone.utc
START = dt.datetime(2024, 6, 1, tzinfo=UTC)


def heat(spark, change_after=None):
    """Made-up readings, one every five seconds for four hours: turbine A warms
    up and cools down every hour, turbine B stays cool."""
    rows = []
    for i in range(0, 4 * 3600, 5):
        warm = 24 + 6 * math.sin(2 * math.pi * i / 3600)
        if change_after is not None and i >= change_after:
            warm = 99.0
        rows += [("A", START + dt.timedelta(seconds=i), warm, "Normal"), ("B", START + dt.timedelta(seconds=i), 15.0, "Normal")]
    return spark.createDataFrame(rows, "fan_no string, ts timestamp, temp double, status string")


def overheat(spark, routed, cutoff):
    examples = M.overheat_examples(routed, T.overheat_alerts(routed))
    found = M.forecast_overheating(examples, cutoff).collect()
    return {(r.fan_no, int((r.forecast_time.astimezone(UTC) - START).total_seconds()) // 60): (r.probability, r.overheats) for r in found}


def test_later_readings_do_not_change_a_forecast(spark):
    cutoff = "2024-06-01 03:00:00"
    as_is = overheat(spark, heat(spark), cutoff)
    changed = overheat(spark, heat(spark, change_after=200 * 60), cutoff)
    assert set(as_is) == {(fan, m) for fan in "AB" for m in range(180, 241)}
    assert all(abs(as_is[k][0] - changed[k][0]) < 1e-9 for k in as_is if k[1] <= 200)
    assert any(abs(as_is[k][0] - changed[k][0]) > 0.1 for k in as_is if k[1] > 201)


def test_outcome_is_an_alert_within_ten_minutes(spark):
    routed = heat(spark)
    calls = [r.call_time.astimezone(UTC) for r in T.overheat_alerts(routed).collect()]
    for (fan, minute), (probability, overheats) in overheat(spark, routed, "2024-06-01 02:00:00").items():
        at = START + dt.timedelta(minutes=minute)
        due = any(at + dt.timedelta(seconds=30) <= c <= at + dt.timedelta(minutes=10) for c in calls) and fan == "A"
        assert overheats == (due if minute + 10 < 240 else None) and 0 <= probability <= 1


def test_turbines_without_a_history(spark):
    assert {p for p, _ in overheat(spark, heat(spark), "2024-06-01 00:00:00").values()} == {0.0}
    assert overheat(spark, heat(spark).limit(0), None) == {}


def test_overheating_is_foreseen(spark, sf, scratch):
    assert turbines.overheat_forecast(spark, sf("sf0.1"), output_dir=f"{scratch}/out").where("probability < 0 or probability > 1").count() == 0
    assert spark.read.parquet(f"{scratch}/out/quality").first().auc > 0.9


def readings(spark, rows):
    schema = "row_no long, station string, year int, month int, day int, hour int, pm double, TEMP double, DEWP double, PRES double, Iws double"
    return spark.createDataFrame([(*r, 1.0, None, float("nan"), -3.0) for r in rows], schema)


def test_pollution_of_the_next_day(spark):
    rows = [(1, "s", 2014, 1, 1, 5, 10.0), (2, "s", 2014, 1, 2, 5, 30.0), (2, "s", 2014, 1, 2, 5, 30.0), (3, "s", 2014, 1, 2, 5, 50.0),
            (4, "t", 2014, 1, 2, 5, 900.0), (5, "s", 2014, 2, 30, 5, 1.0), (6, "s", 2014, 1, 3, 5, float("nan")), (7, "s", 2014, 1, 3, 24, 1.0)]
    examples = {r.row_no: (r.pm, r.actual_pm, r.pm_month) for r in M.pollution_examples(readings(spark, rows)).collect()}
    assert examples == {1: (10.0, 40.0, None), 2: (30.0, None, 10.0), 3: (50.0, None, 10.0), 4: (900.0, None, None), 6: (None, None, 30.0)}
    got = M.forecast_pollution(M.pollution_examples(readings(spark, rows)), "2014-01-02 05:00:00").collect()
    assert sorted((r.row_no, r.predicted_pm, r.predicted_level) for r in got) == [(i, 10.0, 0) for i in (2, 3, 4, 6)]
    assert M.forecast_pollution(M.pollution_examples(readings(spark, rows).limit(0))).count() == 0


def test_pollution_forecasts_beat_simple_guesses(spark, sf, scratch):
    result = air.pollution_forecast(spark, sf("sf0.1"), output_dir=f"{scratch}/out")
    assert result.where(F.isnan("predicted_pm") | F.col("predicted_pm").isNull() | (F.col("predicted_pm") < 0)).count() == 0
    quality = spark.read.parquet(f"{scratch}/out/quality").first()
    assert quality.rmse < min(quality.rmse_repeated, quality.rmse_mean)
