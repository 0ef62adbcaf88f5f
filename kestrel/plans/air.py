"""Air-quality jobs: pollution levels, feature vectors and models."""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession

from kestrel.ml import air as M
from kestrel.ml import forecasts
from kestrel.ml.evaluation import classification_error, regression_rmse
from kestrel.operators import air_quality as A
from kestrel.operators.ranking import category_index
from kestrel.session import new_work_dir
from kestrel.sources.files import read_parquet, write_parquet
from kestrel.sources.tables import load_table


def _readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_table(spark, base_dir, "air_readings")


def pollution_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each reading's pollution level 0..5 and its name."""
    return A.with_levels(_readings(spark, base_dir)).select("row_no", "pm", "level", "label")


POLLUTION_LEVELS_SQL = """
SELECT row_no, pm, level,
       CASE level WHEN 0 THEN '优' WHEN 1 THEN '良' WHEN 2 THEN '轻度污染' WHEN 3 THEN '中度污染'
                  WHEN 4 THEN '重度污染' WHEN 5 THEN '严重污染' END AS label
FROM (SELECT row_no, pm,
        CAST(CASE WHEN pm IS NULL OR isnan(pm) THEN NULL WHEN pm < 50 THEN 0 WHEN pm <= 100 THEN 1
             WHEN pm < 150 THEN 2 WHEN pm <= 200 THEN 3 WHEN pm < 300 THEN 4 ELSE 5 END AS INTEGER) AS level
      FROM air_readings)
"""


def air_complete_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings without a missing value."""
    return A.complete_rows(_readings(spark, base_dir))


_COMPLETE_SQL = """
SELECT * FROM air_readings
WHERE row_no IS NOT NULL AND station IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL
  AND day IS NOT NULL AND hour IS NOT NULL AND pm IS NOT NULL AND NOT isnan(pm)
  AND DEWP IS NOT NULL AND NOT isnan(DEWP) AND TEMP IS NOT NULL AND NOT isnan(TEMP)
  AND PRES IS NOT NULL AND NOT isnan(PRES) AND cbwd IS NOT NULL AND Iws IS NOT NULL
  AND NOT isnan(Iws) AND "Is" IS NOT NULL AND Ir IS NOT NULL
"""
AIR_COMPLETE_ROWS_SQL = _COMPLETE_SQL


def wind_direction_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wind directions indexed by descending frequency."""
    return category_index(_readings(spark, base_dir), "cbwd")


WIND_DIRECTION_INDEX_SQL = """
SELECT cbwd, CAST(count(*) AS BIGINT) AS row_count,
       CAST(row_number() OVER (ORDER BY count(*) DESC, cbwd) - 1 AS INTEGER) AS idx
FROM air_readings WHERE cbwd IS NOT NULL GROUP BY cbwd
"""


def air_feature_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model features and level of every complete reading."""
    return A.feature_array(A.feature_rows(A.complete_rows(_readings(spark, base_dir))))


AIR_FEATURE_VECTORS_SQL = f"""
WITH c AS ({_COMPLETE_SQL}),
i AS (SELECT cbwd, row_number() OVER (ORDER BY count(*) DESC, cbwd) - 1 AS idx FROM c GROUP BY cbwd)
SELECT c.row_no,
       [CAST(month AS DOUBLE), CAST(day AS DOUBLE), CAST(hour AS DOUBLE), DEWP, TEMP, PRES,
        CAST(i.idx AS DOUBLE), Iws, CAST("Is" AS DOUBLE), CAST(Ir AS DOUBLE)] AS features,
       CAST(CASE WHEN pm < 50 THEN 0 WHEN pm <= 100 THEN 1 WHEN pm < 150 THEN 2 WHEN pm <= 200 THEN 3
                 WHEN pm < 300 THEN 4 ELSE 5 END AS INTEGER) AS level
FROM c JOIN i ON c.cbwd = i.cbwd
"""


def pollution_level_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out predictions of the pollution-level forest."""
    return M.level_classifier_predictions(_readings(spark, base_dir))


def pollution_classifier_error(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy and error rate of the level classifier on held-out rows."""
    return classification_error(pollution_level_classifier(spark, base_dir), "level", "predicted_level")


def pollution_regressor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out predictions of the PM2.5 forest regressor."""
    return M.pm_regressor_predictions(_readings(spark, base_dir))


def pollution_regressor_rmse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Root mean squared error of the regressor on held-out rows."""
    return regression_rmse(pollution_regressor(spark, base_dir), "pm", "prediction")


def pollution_forecast(spark: SparkSession, base_dir: str, cutoff: str | None = None, output_dir: str | None = None) -> DataFrame:
    """Each station's PM2.5 concentration and level 24 hours after every reading.

    The model learns from the readings before ``cutoff`` (UTC text, by default
    four fifths of the way through the series).  The forecasts and their
    measured ``quality`` are stored side by side.
    """
    target = output_dir or new_work_dir(spark, "pollution_forecast")
    paths = {name: os.path.join(target, name) for name in ("examples", "forecasts", "quality")}
    write_parquet(forecasts.pollution_examples(_readings(spark, base_dir)), paths["examples"])
    write_parquet(forecasts.forecast_pollution(read_parquet(spark, paths["examples"]), cutoff), paths["forecasts"])
    result = read_parquet(spark, paths["forecasts"])
    write_parquet(forecasts.pollution_quality(result), paths["quality"])
    quality = read_parquet(spark, paths["quality"]).first()
    logging.getLogger(__name__).info("pollution forecasts: error %s, repeating the reading %s, giving the mean %s",
                                     quality.rmse, quality.rmse_repeated, quality.rmse_mean)
    return result.drop("pm", "mean_pm")
