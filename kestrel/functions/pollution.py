"""PM2.5 pollution levels and their names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Level names 0..5: excellent, good, light, moderate, heavy, severe pollution.
LEVEL_LABELS = ["优", "良", "轻度污染", "中度污染", "重度污染", "严重污染"]


def pollution_level(col: Column | str) -> Column:
    """0 below 50; 1 for [50, 100]; 2 for (100, 150); 3 for [150, 200];
    4 for (200, 300); 5 from 300.  NULL for NULL or NaN.

    The bounds alternate between open and closed, so a bucketizer with
    half-open splits would misplace 100 and 200.
    """
    pm = F.col(col) if isinstance(col, str) else col
    return (F.when(pm.isNull() | F.isnan(pm), F.lit(None).cast("int"))
            .when(pm < 50, F.lit(0))
            .when(pm <= 100, F.lit(1))
            .when(pm < 150, F.lit(2))
            .when(pm <= 200, F.lit(3))
            .when(pm < 300, F.lit(4))
            .otherwise(F.lit(5)))


def pollution_label(level: Column | str) -> Column:
    """The name of a level 0..5; NULL when the level is NULL or out of range."""
    lv = F.col(level) if isinstance(level, str) else level
    return F.get(F.array(*[F.lit(x) for x in LEVEL_LABELS]), lv)
