"""Stores: archive reruns, alert ids across batches and the alert listing."""

from __future__ import annotations

import datetime as dt
import json
import os

from kestrel.operators.telemetry import alerts_to_json
from kestrel.plans import turbines

UTC = dt.timezone.utc


def _ts(seconds):
    return dt.datetime.fromtimestamp(seconds, UTC)


def test_archive_rerun_keeps_one_row_per_key(spark, sf, scratch):
    base = sf("odd")
    target = os.path.join(scratch, "archive")
    first = sorted(tuple(r) for r in turbines.archive_telemetry_by_status(spark, base, archive_dir=target).collect())
    again = turbines.archive_telemetry_by_status(spark, base, archive_dir=target)
    assert sorted(tuple(r) for r in again.collect()) == first
    assert again.count() == again.select("key").distinct().count()
    newest = max(d for d in os.listdir(target) if d.startswith("version="))
    assert {"status=Normal", "status=Abnormal"} <= set(os.listdir(os.path.join(target, newest)))


def test_alert_json_is_compact_with_keys_in_order(spark):
    alerts = spark.createDataFrame([(1, "WT1", _ts(70), 6)], "id int, fan_no string, call_time timestamp, call_count bigint")
    text = alerts_to_json(alerts).first().json
    assert text == '{"id":1,"fan_no":"WT1","call_time":"1970-01-01 00:01:10","call_count":6}'
    assert json.loads(text)["call_count"] == 6
