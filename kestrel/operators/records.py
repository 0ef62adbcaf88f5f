"""Positional records: picking fields out of delimited lines."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions.text import field, split_fields


def project_fields(df: DataFrame, col: str, sep: str, fields: Mapping[str, int],
                   min_fields: int | None = None, max_fields: int | None = None) -> DataFrame:
    """Split ``col`` on ``sep`` and keep the named zero-based ``fields``;
    rows whose number of fields falls outside [min_fields, max_fields] are
    dropped.  Other columns of ``df`` are kept in front."""
    parts = split_fields(F.col(col), sep)
    keep = [c for c in df.columns if c != col]
    out = df.select(*keep, parts.alias("_f"))
    if min_fields is not None:
        out = out.where(F.size("_f") >= min_fields)
    if max_fields is not None:
        out = out.where(F.size("_f") <= max_fields)
    return out.select(*keep, *[field(F.col("_f"), i).alias(name) for name, i in fields.items()])
