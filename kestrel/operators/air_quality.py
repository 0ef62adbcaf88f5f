"""Air-quality readings: pollution levels, complete rows and features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions.pollution import pollution_label, pollution_level
from kestrel.operators.ranking import category_index

FEATURE_COLUMNS = ["month", "day", "hour", "DEWP", "TEMP", "PRES", "cbwd_idx", "Iws", "Is", "Ir"]
#: Largest wind direction index that is sent to every task.
MAX_DIRECTIONS = 1000


def with_levels(readings: DataFrame, pm_col: str = "pm") -> DataFrame:
    lv = pollution_level(pm_col)
    return readings.withColumn("level", lv).withColumn("label", pollution_label(F.col("level")))


def complete_rows(readings: DataFrame) -> DataFrame:
    """Rows without a NULL in any column or a NaN in any floating column."""
    return readings.na.drop(how="any")


def feature_rows(complete: DataFrame) -> DataFrame:
    """Complete rows with the wind direction index and the pollution level.

    The index has one row per direction.  Up to ``MAX_DIRECTIONS`` rows it is
    sent to the readings; a larger one is joined by shuffle.
    """
    idx = category_index(complete, "cbwd").select("cbwd", F.col("idx").alias("cbwd_idx"))
    known = idx.limit(MAX_DIRECTIONS + 1).collect()
    if len(known) <= MAX_DIRECTIONS:
        idx = F.broadcast(complete.sparkSession.createDataFrame(known, idx.schema))
    return with_levels(complete.join(idx, "cbwd", "inner"))


def feature_array(rows: DataFrame) -> DataFrame:
    """(row_no, features, level) with features as an array of doubles."""
    return rows.select("row_no", F.array(*[F.col(c).cast("double") for c in FEATURE_COLUMNS]).alias("features"),
                       "level")
