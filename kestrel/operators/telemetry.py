"""Wind-turbine telemetry: parsing, validation and overheating alerts.

A message is one comma-separated reading of 22 fields: 1 turbine (fan_no),
2 local reading time ``yyyy/M/d H:mm[:ss]``, 4 wind speed, 13 winding
temperature and 21 power.  Redelivered messages repeat their offset and are
the same reading.
"""

from __future__ import annotations

import datetime
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions.text import field

READING_TIME_FORMAT = "yyyy/M/d H:mm[:ss]"
MIN_FIELDS = 22
FAN_FIELD, TIME_FIELD, WIND_FIELD, TEMP_FIELD, POWER_FIELD = 1, 2, 4, 13, 21
SENTINEL = -902.0


def parse_readings(feed: DataFrame, time_format: str = READING_TIME_FORMAT,
                   dedupe: bool = True) -> DataFrame:
    """Typed readings from raw messages; malformed messages are dropped.

    Keeps messages with at least 22 fields whose time, wind speed,
    temperature and power all parse ('NaN' parses as NaN).  ``key`` is
    ``date_time_fan``; ``value`` is the raw line.
    """
    f = F.col("_f")
    stamp = field(f, TIME_FIELD)
    parts = F.split(stamp, " ", -1)
    # Spark's split keeps trailing empty fields.  That cannot change the
    # result: a kept message needs field 21 to parse as a number, so it has
    # at least 22 fields with or without them.  The plain split is much
    # cheaper, and the filters below each re-evaluate it.
    parsed = (feed.select("msg_offset", "received_at", F.col("line").alias("value"),
                          F.split(F.col("line"), ",", -1).alias("_f"))
              .where(F.size(f) >= MIN_FIELDS)
              .select("msg_offset", "received_at", "value",
                      field(f, FAN_FIELD).alias("fan_no"),
                      F.when(F.size(parts) == 2, F.get(parts, 0)).alias("date"),
                      F.when(F.size(parts) == 2, F.get(parts, 1)).alias("_time"),
                      F.try_to_timestamp(stamp, F.lit(time_format)).alias("ts"),
                      field(f, WIND_FIELD).try_cast("double").alias("wind_speed"),
                      field(f, TEMP_FIELD).try_cast("double").alias("temp"),
                      field(f, POWER_FIELD).try_cast("double").alias("power"))
              .where(F.col("ts").isNotNull() & F.col("date").isNotNull()
                     & F.col("wind_speed").isNotNull() & F.col("temp").isNotNull()
                     & F.col("power").isNotNull()))
    out = parsed.select("msg_offset", "received_at",
                        F.concat_ws("_", "date", "_time", "fan_no").alias("key"),
                        "fan_no", "date", "ts", "wind_speed", "temp", "power", "value")
    return out.dropDuplicates(["msg_offset"]) if dedupe else out


def _inside(c: Column, low: float, high: float, sentinel: float) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (c != F.lit(sentinel)) & c.between(low, high)


def route_status(readings: DataFrame, wind: tuple[float, float] = (3.0, 12.0),
                 power: tuple[float, float] = (-750.0, 3000.0), sentinel: float = SENTINEL,
                 dates: Sequence[str | datetime.date] | None = None) -> DataFrame:
    """Add ``status``: 'Normal' when wind speed and power lie in their
    inclusive ranges and neither is the sentinel; NaN or NULL is abnormal.
    With ``dates``, such as '2024/6/1' or '2024-06-01', readings of other days
    are abnormal too."""
    ok = (_inside(F.col("wind_speed"), *wind, sentinel) & _inside(F.col("power"), *power, sentinel))
    if dates is not None:
        days = [d if isinstance(d, datetime.date) else datetime.date(*map(int, re.split("[-/]", d))) for d in dates]
        ok = ok & F.to_date("ts").isin(days)
    return readings.withColumn("status", F.when(ok, F.lit("Normal")).otherwise(F.lit("Abnormal")))


def hot_readings(routed: DataFrame, threshold: float = 25.0) -> DataFrame:
    """Normal readings hotter than ``threshold``; NaN is not hot."""
    return routed.where((F.col("status") == "Normal") & (F.col("temp") > threshold) & ~F.isnan("temp"))


def overheat_alerts(routed: DataFrame, ts_col: str = "ts", threshold: float = 25.0, min_count: int = 6,
                    size: str = "30 seconds", slide: str = "5 seconds") -> DataFrame:
    """(fan_no, call_time, call_count): Normal readings hotter than
    ``threshold`` counted per turbine and sliding window; an alert when a
    window holds at least ``min_count`` of them.  Windows are epoch-aligned
    ``[start, end)`` and ``call_time`` is the window end."""
    counts = (hot_readings(routed, threshold).groupBy("fan_no", F.window(ts_col, size, slide).alias("w"))
              .agg(F.count(F.lit(1)).alias("call_count")))
    return (counts.where(F.col("call_count") >= min_count)
            .select("fan_no", F.col("w.end").alias("call_time"), "call_count"))


def latest_per_key(readings: DataFrame, key: str = "key", order_col: str = "msg_offset") -> DataFrame:
    """One reading per key: the one with the largest ``order_col``."""
    cols = [c for c in readings.columns if c != key]
    best = F.max_by(F.struct(*cols), F.col(order_col)).alias("_r")
    return readings.groupBy(key).agg(best).select(key, *[F.col(f"_r.{c}").alias(c) for c in cols])


def alerts_to_json(alerts: DataFrame, time_format: str = "yyyy-MM-dd HH:mm:ss") -> DataFrame:
    """One compact JSON object per alert: id, fan_no, call_time, call_count."""
    obj = F.struct("id", "fan_no", F.date_format("call_time", time_format).alias("call_time"), "call_count")
    return alerts.select(F.to_json(obj).alias("json"))


def status_summary(routed: DataFrame) -> DataFrame:
    """Readings per turbine by status, with the share that was abnormal."""
    abnormal = (F.col("status") == "Abnormal").cast("long")
    return (routed.groupBy("fan_no")
            .agg(F.count(F.lit(1)).alias("readings"), F.sum(abnormal).alias("abnormal"))
            .select("fan_no", "readings", (F.col("readings") - F.col("abnormal")).alias("normal"), "abnormal",
                    (F.col("abnormal") / F.col("readings")).alias("abnormal_share")))


def overheat_episodes(alerts: DataFrame, hot: DataFrame, size_seconds: int = 30, bucket_seconds: int = 300) -> DataFrame:
    """One row per incident: the alerts of a turbine whose spans, the
    ``size_seconds`` up to each call time, overlap or touch.

    ``hot_readings`` and ``max_temp`` come from the readings of ``hot`` from the
    start of the episode up to, not including, its end.  Readings find their
    episode through buckets of time that both sides fall into, so no turbine's
    readings are compared with all of its episodes.
    """
    span = F.expr(f"INTERVAL {size_seconds} SECONDS")
    in_order = Window.partitionBy("fan_no").orderBy("call_time")
    apart = F.coalesce(F.col("call_time") - span > F.lag("call_time").over(in_order), F.lit(True))
    runs = alerts.withColumn("apart", apart.cast("int")).withColumn("run", F.sum("apart").over(in_order))
    episodes = runs.groupBy("fan_no", "run").agg(F.min("call_time").alias("first"), F.max("call_time").alias("episode_end"),
                                                 F.count(F.lit(1)).alias("alert_count")).select(
        "fan_no", (F.col("first") - span).alias("episode_start"), "episode_end", "alert_count")

    def bucket(ts: str) -> Column:
        return F.floor(F.unix_micros(ts) / (bucket_seconds * 1_000_000))

    spread = episodes.withColumn("bucket", F.explode(F.sequence(bucket("episode_start"), bucket("episode_end"))))
    inside = spread.join(hot.select("fan_no", "ts", "temp", bucket("ts").alias("bucket")), ["fan_no", "bucket"]).where(
        "ts >= episode_start and ts < episode_end")
    return inside.groupBy("fan_no", "episode_start", "episode_end", "alert_count").agg(
        F.count(F.lit(1)).alias("hot_readings"), F.max("temp").alias("max_temp"))


def power_curve(routed: DataFrame, step: float = 0.5) -> DataFrame:
    """Mean power of each turbine's Normal readings by wind speed, rounded down
    to a multiple of ``step``, beside that of all turbines at the same wind."""
    curves = (routed.where(F.col("status") == "Normal")
              .groupBy("fan_no", (F.floor(F.col("wind_speed") / step) * step).cast("double").alias("wind_bin"))
              .agg(F.count(F.lit(1)).alias("readings"), F.sum("power").alias("power")))
    fleet = curves.groupBy("wind_bin").agg((F.sum("power") / F.sum("readings")).alias("fleet_power"))
    return curves.join(fleet, "wind_bin").select(
        "fan_no", "wind_bin", "readings", (F.col("power") / F.col("readings")).alias("mean_power"), "fleet_power")
