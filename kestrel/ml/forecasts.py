"""Forecasts learned from a table's own history: which turbines will overheat,
and the PM2.5 concentration of the next day.

Both first turn the history into examples: what was known at a time, and what
came of it.  A model learns only from examples whose outcome was known before a
cutoff, and forecasts those from the cutoff on.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions.pollution import pollution_level
from kestrel.ml.evaluation import exact_auc

MINUTE = 60_000_000
#: Minutes of history that a turbine's state is summed up over.
SPANS = (1, 5, 15, 30)
TURBINE_FEATURES = [f"{name}_{m}" for m in SPANS for name in ("temp", "peak", "hot_share")]
AIR_FEATURES = ["pm_now", "pm_month", "year_sin", "year_cos", "hour_sin", "hour_cos", "temp", "dew_point", "pressure", "wind"]


def cutoff_time(examples: DataFrame, first: str, last: str, cutoff: str | None = None) -> Column:
    """``cutoff`` as a timestamp, or the time four fifths of the way from the
    earliest ``first`` to the latest ``last``."""
    if cutoff is not None:
        return F.lit(cutoff).cast("timestamp")
    low, high = examples.agg(F.unix_micros(F.min(first)), F.unix_micros(F.max(last))).first()
    return F.timestamp_micros(F.lit(None if low is None else low + (high - low) * 4 // 5).cast("long"))


def _vectors(rows: DataFrame, features: list[str], means) -> DataFrame:
    """Add ``features`` as a vector; what is missing becomes its mean in training."""
    return rows.withColumn("features", array_to_vector(F.array(*[F.coalesce(F.col(f), F.lit(means[f] or 0.0)) for f in features])))


def _summary(training: DataFrame, features: list[str], label: str):
    return training.agg(F.count(F.lit(1)).alias("n"), F.avg(label).alias("label"), *[F.avg(f).alias(f) for f in features]).first()


def overheat_examples(routed: DataFrame, alerts: DataFrame, threshold: float = 25.0) -> DataFrame:
    """One row per turbine and full minute that a reading came in the minute
    before: its temperatures up to then, and ``alert``, whether an alert follows
    30 seconds to 10 minutes later.

    Readings are summed up per minute first, so the windows over the history of
    a turbine hold one row per minute, however often it reports.
    """
    temp = F.when(~F.isnan("temp"), F.col("temp"))
    hot = (F.col("status") == "Normal") & (temp > threshold)
    minutes = routed.groupBy("fan_no", (F.floor(F.unix_micros("ts") / MINUTE) + 1).alias("minute")).agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("n"), F.count(F.when(hot, F.lit(1))).alias("hot"),
        F.sum(temp).alias("warmth"), F.count(temp).alias("known"), F.max(temp).alias("peak"))
    features = []
    for m in SPANS:
        span = Window.partitionBy("fan_no").orderBy("minute").rangeBetween(1 - m, 0)
        features += [(F.sum("warmth").over(span) / F.nullif(F.sum("known").over(span), F.lit(0))).alias(f"temp_{m}"),
                     F.max("peak").over(span).alias(f"peak_{m}"), (F.sum("hot").over(span) / F.sum("n").over(span)).alias(f"hot_share_{m}")]
    call = F.unix_micros("call_time")
    ahead = alerts.select("fan_no", F.explode(F.sequence(F.ceil((call - 10 * MINUTE) / MINUTE), F.floor((call - MINUTE // 2) / MINUTE))).alias("minute"))
    return minutes.select("fan_no", "minute", "first_ts", "last_ts", *features).join(
        ahead.distinct().withColumn("alert", F.lit(True)), ["fan_no", "minute"], "left").select(
        "fan_no", F.timestamp_micros(F.col("minute") * MINUTE).alias("forecast_time"), "first_ts", "last_ts", *TURBINE_FEATURES,
        F.coalesce("alert", F.lit(False)).alias("alert"))


def forecast_overheating(examples: DataFrame, cutoff: str | None = None) -> DataFrame:
    """(fan_no, forecast_time, probability, overheats) from the cutoff on.

    ``overheats`` is null where the feed ends before the ten minutes are over.
    Without both outcomes before the cutoff there is nothing to tell turbines
    apart by, and all get the share of alerts seen so far.
    """
    start = cutoff_time(examples, "first_ts", "last_ts", cutoff)
    ten = F.expr("INTERVAL 10 MINUTES")
    training = examples.where(F.col("forecast_time") + ten <= start).withColumn("label", F.col("alert").cast("double"))
    seen = _summary(training, TURBINE_FEATURES, "label")
    rows = _vectors(examples.where(F.col("forecast_time") >= start), TURBINE_FEATURES, seen)
    if seen.n and 0 < seen.label < 1:
        model = LogisticRegression(regParam=0.001, maxIter=100).fit(_vectors(training, TURBINE_FEATURES, seen))
        rows = model.transform(rows).withColumn("probability", vector_to_array("probability")[1])
    else:
        rows = rows.withColumn("probability", F.lit(seen.label or 0.0))
    latest = examples.agg(F.unix_micros(F.max("last_ts"))).first()[0]
    return rows.select("fan_no", "forecast_time", "probability",
                       F.when(F.unix_micros("forecast_time") + 10 * MINUTE <= F.lit(latest), F.col("alert")).alias("overheats"))


def overheat_quality(forecasts: DataFrame) -> DataFrame:
    """Area under the ROC curve over forecasts whose outcome is known."""
    known = forecasts.where("overheats is not null").select("probability", F.col("overheats").cast("int").alias("label"))
    return exact_auc(known, "probability", "label")


def _known(col: str) -> Column:
    return F.when(~F.isnan(col), F.col(col))


def pollution_examples(readings: DataFrame) -> DataFrame:
    """What is known at each reading, and ``actual_pm``, the station's mean
    concentration 24 hours later.  Each row_no counts once; readings without a
    valid time are left out.

    The month before a reading is taken from one row per station and day.
    """
    timed = readings.dropDuplicates(["row_no"]).withColumn(
        "time", F.try_make_timestamp("year", "month", "day", "hour", F.lit(0), F.lit(0))).where("time is not null").select(
        "row_no", "station", "time", F.datediff("time", F.lit("1970-01-01")).alias("day"), "hour", F.dayofyear("time").alias("of_year"),
        _known("pm").alias("pm"), _known("TEMP").alias("temp"), _known("DEWP").alias("dew_point"), _known("PRES").alias("pressure"),
        F.log1p(F.greatest(_known("Iws"), F.lit(0.0))).alias("wind"))
    month = Window.partitionBy("station").orderBy("day").rangeBetween(-30, -1)
    days = timed.groupBy("station", "day").agg(F.sum("pm").alias("total"), F.count("pm").alias("n")).select(
        "station", "day", (F.sum("total").over(month) / F.nullif(F.sum("n").over(month), F.lit(0))).alias("pm_month"))
    hours = timed.groupBy("station", F.col("time").alias("forecast_for")).agg(F.avg("pm").alias("actual_pm"))
    rows = timed.withColumn("forecast_for", F.col("time") + F.expr("INTERVAL 24 HOURS")).join(days, ["station", "day"]).join(
        hours, ["station", "forecast_for"], "left")
    year, hour = F.col("of_year") * (2 * math.pi / 365.25), F.col("hour") * (2 * math.pi / 24)
    return rows.select("row_no", "station", "time", "forecast_for", "pm", "actual_pm", F.coalesce("pm", "pm_month").alias("pm_now"), "pm_month",
                       F.sin(year).alias("year_sin"), F.cos(year).alias("year_cos"), F.sin(hour).alias("hour_sin"), F.cos(hour).alias("hour_cos"),
                       "temp", "dew_point", "pressure", "wind")


def forecast_pollution(examples: DataFrame, cutoff: str | None = None) -> DataFrame:
    """(row_no, station, forecast_for, predicted_pm, predicted_level,
    actual_pm, pm, mean_pm) for each reading from the cutoff on; ``pm`` is that
    of the reading, ``mean_pm`` the mean before the cutoff.  Without known
    outcomes before the cutoff, ``mean_pm`` or 0 is the forecast."""
    start = cutoff_time(examples, "time", "time", cutoff)
    training = examples.where((F.col("forecast_for") < start) & F.col("actual_pm").isNotNull())
    seen = _summary(training, AIR_FEATURES, "actual_pm")
    mean = examples.where(F.col("time") < start).agg(F.avg("pm")).first()[0]
    rows = _vectors(examples.where(F.col("time") >= start), AIR_FEATURES, seen)
    if seen.n:
        model = LinearRegression(labelCol="actual_pm", regParam=1.0, predictionCol="predicted").fit(_vectors(training, AIR_FEATURES, seen))
        rows = model.transform(rows)
    else:
        rows = rows.withColumn("predicted", F.lit(mean or 0.0))
    return rows.withColumn("predicted_pm", F.greatest("predicted", F.lit(0.0))).select(
        "row_no", "station", "forecast_for", "predicted_pm", pollution_level("predicted_pm").alias("predicted_level"), "actual_pm", "pm",
        F.lit(mean).cast("double").alias("mean_pm"))


def pollution_quality(forecasts: DataFrame) -> DataFrame:
    """Root mean squared errors of the forecasts, of repeating the reading and
    of always giving the mean, over rows where all are known."""
    def rmse(guess: str) -> Column:
        return F.sqrt(F.avg(F.pow(F.col(guess) - F.col("actual_pm"), 2)))

    return forecasts.where("pm is not null and actual_pm is not null").agg(
        F.count(F.lit(1)).alias("known"), rmse("predicted_pm").alias("rmse"), rmse("pm").alias("rmse_repeated"), rmse("mean_pm").alias("rmse_mean"))
