"""The turbine monitoring job: stream telemetry, validate, raise overheat
alerts and store them.

Two stages.  The first drops redelivered messages by offset (state bounded
by a watermark on arrival time) and appends distinct messages to a folder.
The second reads that folder as a stream, parses and routes the readings and
counts hot Normal readings per (turbine, window) in Spark's state store,
with a watermark on reading time wide enough for the feed's lateness, so no
reading is lost and window state is dropped once no late reading can reach
it.  Each micro-batch appends the windows that now exceed the threshold to
the alert store, which gives each new alert the next id; the write is tagged
with the batch id, so a replayed batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import telemetry as T
from kestrel.operators.ranking import dense_ids
from kestrel.sources.keyed_table import ChangeLog
from kestrel.streaming.runner import dedupe_stage, run_to_end, start_foreach_batch

ALERT_KEYS = ["fan_no", "call_time"]


def store_alerts(store: ChangeLog, alerts: DataFrame, version: int) -> None:
    """Store alerts by (fan_no, call_time); known alerts keep their id and
    new ones get the next ids in (call_time, fan_no) order.  A replayed version
    gives the same ids, as it starts from what was stored before it."""
    current = store.current(before=version)
    if current is None:
        known = alerts.withColumn("id", F.lit(None).cast("int"))
        top = 0
    else:
        known = alerts.join(current.select(*ALERT_KEYS, "id"), ALERT_KEYS, "left")
        top = current.agg(F.max("id")).first()[0] or 0
    fresh = dense_ids(known.where(F.col("id").isNull()).drop("id"), ["call_time", "fan_no"],
                      F.col("call_time"), "_seq")
    rows = (known.where(F.col("id").isNotNull())
            .unionByName(fresh.withColumn("id", (F.col("_seq") + F.lit(top)).cast("int")).drop("_seq")))
    store.write(rows.select("id", "fan_no", "call_time", F.col("call_count").cast("bigint")), version)


def run_turbine_monitor(spark: SparkSession, feed: DataFrame, store_path: str, checkpoint: str,
                        dedupe_delay: str = "1 hour", lateness: str = "1 hour", size: str = "30 seconds",
                        slide: str = "5 seconds", threshold: float = 25.0, min_count: int = 6,
                        available_now: bool = True, time_col: str = "ts") -> ChangeLog:
    """Run the monitor over a stream of (msg_offset, received_at, line).

    Windows follow the reading time ``ts`` by default; ``time_col=
    "received_at"`` places them on arrival time instead.
    """
    messages = f"{store_path}_messages"
    dedupe_stage(feed, "msg_offset", "received_at", dedupe_delay, messages, f"{checkpoint}/dedupe", available_now)
    distinct = spark.readStream.schema(feed.schema).parquet(messages)
    routed = T.route_status(T.parse_readings(distinct, dedupe=False)).withWatermark(time_col, lateness)
    alerts = T.overheat_alerts(routed, time_col, threshold, min_count, size, slide)
    store = ChangeLog(spark, store_path, ALERT_KEYS)

    def handle(batch: DataFrame, batch_id: int) -> None:
        store_alerts(store, batch, batch_id)

    query = start_foreach_batch(alerts, handle, f"{checkpoint}/alerts", output_mode="update",
                                available_now=available_now)
    if available_now:
        run_to_end(query)
    return store
