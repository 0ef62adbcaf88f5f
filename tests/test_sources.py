"""File round trips and positional field projection, in fresh folders."""

from __future__ import annotations

import gzip
import os

from pyspark.sql import types as T

from kestrel.operators.records import project_fields


def test_project_fields(spark):
    lines = spark.createDataFrame([("1\tx",), ("2\ty\tz",), ("3",), ("4\t\t",)], "line string")
    got = project_fields(lines, "line", "\t", {"artist_id": 0, "name": 1}, min_fields=2, max_fields=2)
    assert sorted(tuple(r) for r in got.collect()) == [("1", "x")]
