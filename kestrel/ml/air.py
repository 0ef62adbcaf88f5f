"""Pollution models: a level classifier and a PM2.5 regressor.

Both learn from the weather features of complete readings; the hold-out is
drawn per row number from a seed, so it does not depend on partitioning.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions.pollution import LEVEL_LABELS, pollution_label
from kestrel.ml.data import PARTITIONS, training_rows
from kestrel.ml.forest import forest_predictions
from kestrel.ml.splits import random_split_flag
from kestrel.operators.air_quality import FEATURE_COLUMNS, complete_rows, feature_rows


def _split(readings: DataFrame, test_fraction: float, seed: int) -> tuple[DataFrame, DataFrame]:
    rows = random_split_flag(feature_rows(complete_rows(readings)), "row_no", test_fraction, seed)
    return rows.where(~F.col("in_test")), rows.where(F.col("in_test"))


def level_classifier_predictions(readings: DataFrame, num_trees: int = 20, max_depth: int = 20,
                                 test_fraction: float = 0.2, seed: int = 7) -> DataFrame:
    """Train a random forest of pollution level on 80% of complete rows and
    predict the rest: (row_no, level, predicted_level, predicted_label)."""
    rows = random_split_flag(feature_rows(complete_rows(readings)), "row_no", test_fraction, seed)
    pred = forest_predictions(rows, "row_no", "level", FEATURE_COLUMNS, "in_test", len(LEVEL_LABELS), num_trees, max_depth, seed)
    return pred.select("row_no", "level", F.col("prediction").alias("predicted_level"),
                       pollution_label("prediction").alias("predicted_label"))


def fit_pm_regressor(train: DataFrame, num_trees: int = 20, max_depth: int = 5, seed: int = 7,
                     partitions: int = PARTITIONS) -> PipelineModel:
    """A random forest regressor of PM2.5 over the weather features."""
    forest = RandomForestRegressor(labelCol="pm", featuresCol="features", numTrees=num_trees,
                                   maxDepth=max_depth, seed=seed)
    pipeline = Pipeline(stages=[VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="features"), forest])
    rows = training_rows(train, "row_no", partitions).persist()
    try:
        return pipeline.fit(rows)
    finally:
        rows.unpersist()


def pm_regressor_predictions(readings: DataFrame, num_trees: int = 20, max_depth: int = 5,
                             test_fraction: float = 0.2, seed: int = 7,
                             model: PipelineModel | None = None) -> DataFrame:
    """Train a random forest regressor of PM2.5 on 80% of complete rows and
    predict the rest: (row_no, pm, prediction)."""
    train, test = _split(readings, test_fraction, seed)
    model = model or fit_pm_regressor(train, num_trees, max_depth, seed)
    return model.transform(test).select("row_no", "pm", "prediction")


def split_readings(readings: DataFrame, test_fraction: float = 0.2, seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """Training and held-out complete rows with features and levels."""
    return _split(readings, test_fraction, seed)
