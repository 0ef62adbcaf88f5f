"""Wind-turbine jobs: parse, route, alert and archive telemetry."""

from __future__ import annotations

import logging
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.ml import forecasts as M
from kestrel.operators import telemetry as T
from kestrel.operators.ranking import dense_ids
from kestrel.session import new_work_dir
from kestrel.sources.files import read_parquet, write_parquet
from kestrel.sources.keyed_table import ChangeLog
from kestrel.sources.tables import load_table


def _routed(spark: SparkSession, base_dir: str) -> DataFrame:
    return T.route_status(T.parse_readings(load_table(spark, base_dir, "turbine_feed")))


def parse_turbine_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed readings, one per distinct message, malformed ones dropped."""
    return T.parse_readings(load_table(spark, base_dir, "turbine_feed"))


_SPLIT = ("(CASE WHEN line = '' THEN [''] WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[] "
          "ELSE string_split(regexp_replace(line, ',+$', ''), ',') END)")

PARSE_TURBINE_READINGS_SQL = f"""
WITH s AS (SELECT DISTINCT msg_offset, received_at, line, {_SPLIT} AS f FROM turbine_feed),
p AS (
  SELECT msg_offset, received_at, line, f[2] AS fan_no, f[3] AS stamp,
         CASE WHEN len(string_split(f[3], ' ')) = 2 THEN string_split(f[3], ' ')[1] END AS date,
         CASE WHEN len(string_split(f[3], ' ')) = 2 THEN string_split(f[3], ' ')[2] END AS time_txt,
         try_strptime(f[3], ['%Y/%-m/%-d %-H:%M:%S', '%Y/%-m/%-d %-H:%M']) AS ts,
         TRY_CAST(f[5] AS DOUBLE) AS wind_speed, TRY_CAST(f[14] AS DOUBLE) AS temp,
         TRY_CAST(f[22] AS DOUBLE) AS power
  FROM s WHERE len(f) >= 22)
SELECT msg_offset, received_at, date || '_' || time_txt || '_' || fan_no AS key, fan_no, date,
       ts, wind_speed, temp, power, line AS value
FROM p
WHERE ts IS NOT NULL AND date IS NOT NULL AND wind_speed IS NOT NULL AND temp IS NOT NULL
  AND power IS NOT NULL
"""


def route_turbine_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each parsed reading labelled Normal or Abnormal."""
    return _routed(spark, base_dir).select("msg_offset", "key", "fan_no", "ts", "wind_speed", "power",
                                           "temp", "status")


ROUTE_TURBINE_STATUS_SQL = f"""
SELECT msg_offset, key, fan_no, ts, wind_speed, power, temp,
       CASE WHEN NOT isnan(wind_speed) AND NOT isnan(power)
             AND wind_speed <> -902 AND power <> -902
             AND wind_speed BETWEEN 3 AND 12 AND power BETWEEN -750 AND 3000
            THEN 'Normal' ELSE 'Abnormal' END AS status
FROM ({PARSE_TURBINE_READINGS_SQL})
"""


def overheat_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alerts: more than five hot Normal readings of a turbine in a sliding
    30-second window (every 5 seconds) of reading time."""
    return T.overheat_alerts(_routed(spark, base_dir), "ts")


def _alerts_sql(ts_col: str) -> str:
    return f"""
WITH hot AS (
  SELECT fan_no, epoch_us({ts_col}) AS t FROM ({ROUTE_TURBINE_STATUS_SQL.replace(
        'SELECT msg_offset, key,', 'SELECT msg_offset, received_at, key,', 1)})
  WHERE status = 'Normal' AND temp > 25 AND NOT isnan(temp)),
w AS (
  SELECT fan_no, (floor(t / 5000000)::BIGINT + 1 + i) * 5000000 AS e
  FROM hot, range(6) r(i))
SELECT fan_no, make_timestamp(e) AS call_time, CAST(count(*) AS BIGINT) AS call_count
FROM w GROUP BY fan_no, e HAVING count(*) > 5
"""


OVERHEAT_ALERTS_SQL = _alerts_sql("ts")


def overheat_alerts_by_arrival(spark: SparkSession, base_dir: str) -> DataFrame:
    """The same alerts with windows placed on arrival time."""
    return T.overheat_alerts(_routed(spark, base_dir), "received_at")


OVERHEAT_ALERTS_BY_ARRIVAL_SQL = _alerts_sql("received_at")


def _numbered_alerts(alerts: DataFrame) -> DataFrame:
    return dense_ids(alerts, ["call_time", "fan_no"], F.col("call_time"), "id")


def alert_listing_json(spark: SparkSession, base_dir: str, store_dir: str | None = None,
                       jdbc_url: str | None = None, jdbc_table: str = "alerts",
                       jdbc_properties: dict[str, str] | None = None) -> DataFrame:
    """Every stored alert as one JSON object, as the alert page lists them.

    With ``jdbc_url`` the stored alert table is read from the database in
    partitions of its id.  Without one, the alerts of the feed are stored as
    a Parquet table (ids in call_time, fan_no order) and listed from there.
    """
    if jdbc_url is not None:
        from kestrel.sources.jdbc import read_jdbc
        bounds = (spark.read.jdbc(jdbc_url, f"(SELECT min(id) lo, max(id) hi FROM {jdbc_table}) b",
                                  properties=jdbc_properties or {}).first())
        stored = read_jdbc(spark, jdbc_url, jdbc_table, jdbc_properties, "id",
                           int(bounds[0] or 0), int(bounds[1] or 0) + 1,
                           spark.sparkContext.defaultParallelism)
    else:
        target = store_dir or os.path.join(new_work_dir(spark, "alert_store"), "alerts")
        alerts = _numbered_alerts(overheat_alerts(spark, base_dir))
        write_parquet(alerts.select("id", "fan_no", "call_time", "call_count"), target)
        stored = read_parquet(spark, target)
    return T.alerts_to_json(stored)


ALERT_LISTING_JSON_SQL = f"""
WITH a AS ({OVERHEAT_ALERTS_SQL})
SELECT json_object('id', CAST(row_number() OVER (ORDER BY call_time, fan_no) AS INTEGER),
                   'fan_no', fan_no, 'call_time', strftime(call_time, '%Y-%m-%d %H:%M:%S'),
                   'call_count', call_count)::VARCHAR AS json
FROM a
"""


def archive_telemetry_by_status(spark: SparkSession, base_dir: str,
                                archive_dir: str | None = None) -> DataFrame:
    """Raw readings archived by row key, Normal and Abnormal apart.

    The latest reading (largest offset) per key is appended to a keyed table
    partitioned by status.  A rerun leaves one row per key, and a reading with
    a smaller offset than the stored one never replaces it.
    """
    routed = _routed(spark, base_dir)
    latest = T.latest_per_key(routed.select("key", "msg_offset", "fan_no", "status", "temp", "value"))
    target = archive_dir or os.path.join(new_work_dir(spark, "telemetry_archive"), "archive")
    archive = ChangeLog(spark, target, ["key"], order_by="msg_offset", partition_by=["status"])
    archive.write(latest)
    return archive.current().select("key", "fan_no", "status", "temp", "value")


ARCHIVE_TELEMETRY_BY_STATUS_SQL = f"""
SELECT key, arg_max(fan_no, msg_offset) AS fan_no, arg_max(status, msg_offset) AS status,
       arg_max(temp, msg_offset) AS temp, arg_max(value, msg_offset) AS value
FROM ({ROUTE_TURBINE_STATUS_SQL.replace('SELECT msg_offset, key,', 'SELECT msg_offset, value, key,', 1)})
GROUP BY key
"""


TURBINE_MONITOR_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY call_time, fan_no) AS INTEGER) AS id, fan_no, call_time, call_count
FROM ({OVERHEAT_ALERTS_SQL})
"""


def turbine_status_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings per turbine, how many were Normal and Abnormal, and the
    abnormal share: which turbines report out-of-range wind or power."""
    return T.status_summary(_routed(spark, base_dir))


TURBINE_STATUS_SUMMARY_SQL = f"""
SELECT fan_no, CAST(count(*) AS BIGINT) AS readings,
       CAST(sum(CASE WHEN status = 'Normal' THEN 1 ELSE 0 END) AS BIGINT) AS normal,
       CAST(sum(CASE WHEN status = 'Abnormal' THEN 1 ELSE 0 END) AS BIGINT) AS abnormal,
       sum(CASE WHEN status = 'Abnormal' THEN 1 ELSE 0 END) / count(*) AS abnormal_share
FROM ({ROUTE_TURBINE_STATUS_SQL}) GROUP BY fan_no
"""


def overheat_episodes(spark: SparkSession, base_dir: str, dates: Sequence[str] | None = None) -> DataFrame:
    """Overheating incidents: alerts of a turbine that overlap or touch, as one
    row.  With ``dates``, only readings of these days count."""
    routed = T.route_status(T.parse_readings(load_table(spark, base_dir, "turbine_feed")), dates=dates)
    return T.overheat_episodes(T.overheat_alerts(routed), T.hot_readings(routed))


OVERHEAT_EPISODES_SQL = f"""
WITH a AS (SELECT *, lag(call_time) OVER (PARTITION BY fan_no ORDER BY call_time) AS p FROM ({OVERHEAT_ALERTS_SQL})),
r AS (SELECT *, sum(CASE WHEN call_time - INTERVAL 30 SECOND <= p THEN 0 ELSE 1 END)
                  OVER (PARTITION BY fan_no ORDER BY call_time) AS run FROM a),
e AS (SELECT fan_no, min(call_time) - INTERVAL 30 SECOND AS episode_start, max(call_time) AS episode_end,
             CAST(count(*) AS BIGINT) AS alert_count FROM r GROUP BY fan_no, run)
SELECT e.*, CAST(count(*) AS BIGINT) AS hot_readings, max(h.temp) AS max_temp
FROM e JOIN ({ROUTE_TURBINE_STATUS_SQL}) h ON h.fan_no = e.fan_no AND h.ts >= episode_start AND h.ts < episode_end
WHERE h.status = 'Normal' AND h.temp > 25 AND NOT isnan(h.temp) GROUP BY ALL
"""


def turbine_power_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Power of each turbine by wind speed beside the fleet's, to find turbines
    that yield too little at the same wind."""
    return T.power_curve(_routed(spark, base_dir))


TURBINE_POWER_CURVE_SQL = f"""
WITH r AS (SELECT fan_no, floor(wind_speed * 2) / 2 AS wind_bin, power FROM ({ROUTE_TURBINE_STATUS_SQL}) WHERE status = 'Normal'),
f AS (SELECT wind_bin, avg(power) AS fleet_power FROM r GROUP BY wind_bin)
SELECT fan_no, r.wind_bin, CAST(count(*) AS BIGINT) AS readings, avg(power) AS mean_power, any_value(fleet_power) AS fleet_power
FROM r JOIN f ON r.wind_bin = f.wind_bin GROUP BY fan_no, r.wind_bin
"""


def overheat_forecast(spark: SparkSession, base_dir: str, cutoff: str | None = None, output_dir: str | None = None) -> DataFrame:
    """The chance of every turbine, minute by minute, to overheat within ten
    minutes.

    The model learns from the feed before ``cutoff`` (UTC text, by default four
    fifths of the way through the feed).  The forecasts and their measured
    ``quality`` are stored side by side.
    """
    target = output_dir or new_work_dir(spark, "overheat_forecast")
    paths = {name: os.path.join(target, name) for name in ("examples", "forecasts", "quality")}
    routed = _routed(spark, base_dir)
    write_parquet(M.overheat_examples(routed, T.overheat_alerts(routed)), paths["examples"])
    write_parquet(M.forecast_overheating(read_parquet(spark, paths["examples"]), cutoff), paths["forecasts"])
    forecasts = read_parquet(spark, paths["forecasts"])
    write_parquet(M.overheat_quality(forecasts), paths["quality"])
    quality = read_parquet(spark, paths["quality"]).first()
    logging.getLogger(__name__).info("overheat forecasts: AUC %s over %s rows", quality.auc, quality.test_rows)
    return forecasts
