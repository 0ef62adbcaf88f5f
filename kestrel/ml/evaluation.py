"""Model evaluation as DataFrame aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Score buckets for the exact AUC; ties are only ever compared inside one bucket.
_AUC_BUCKETS = 4096


def classification_error(predictions: DataFrame, label: str, prediction: str) -> DataFrame:
    """(accuracy, test_error, test_rows) over held-out predictions."""
    hit = (F.col(label) == F.col(prediction)).cast("double")
    return (predictions.agg(F.avg(hit).alias("accuracy"), F.count(F.lit(1)).alias("test_rows"))
            .select("accuracy", (F.lit(1.0) - F.col("accuracy")).alias("test_error"),
                    F.col("test_rows").cast("bigint")))


def regression_rmse(predictions: DataFrame, label: str, prediction: str = "prediction") -> DataFrame:
    """(rmse, test_rows)."""
    err = F.pow(F.col(prediction) - F.col(label), 2)
    return predictions.agg(F.sqrt(F.avg(err)).alias("rmse"), F.count(F.lit(1)).cast("bigint").alias("test_rows"))


def exact_auc(scored: DataFrame, score: str, label: str) -> DataFrame:
    """(auc, test_rows, test_positives): exact area under the ROC curve,
    ties in score counted as half.

    AUC = sum over distinct scores s of pos(s) * (neg(< s) + neg(s) / 2),
    divided by P * N.  Scores in [0, 1] are grouped into fixed buckets; the
    negatives below a bucket come from a running sum over bucket totals and
    those below a score inside its bucket from a window over that bucket.
    """
    per_score = (scored.groupBy(score)
                 .agg(F.sum(F.col(label).cast("long")).alias("_pos"),
                      F.sum((1 - F.col(label)).cast("long")).alias("_neg"))
                 .withColumn("_b", F.least(F.floor(F.col(score) * _AUC_BUCKETS), F.lit(_AUC_BUCKETS - 1))))
    per_bucket = per_score.groupBy("_b").agg(F.sum("_neg").alias("_bneg"))
    below_bucket = per_bucket.select(
        "_b", F.coalesce(F.sum("_bneg").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)),
                         F.lit(0)).alias("_neg_before_bucket"))
    in_bucket = Window.partitionBy("_b").orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    parts = (per_score.withColumn("_neg_before_in", F.coalesce(F.sum("_neg").over(in_bucket), F.lit(0)))
             .join(below_bucket, "_b", "inner")
             .select((F.col("_pos") * (F.col("_neg_before_bucket") + F.col("_neg_before_in")
                                       + F.col("_neg") / 2.0)).alias("_u"), "_pos", "_neg"))
    totals = parts.agg(F.sum("_u").alias("u"), F.sum("_pos").alias("p"), F.sum("_neg").alias("n"))
    return totals.select(
        F.when((F.col("p") > 0) & (F.col("n") > 0), F.col("u") / (F.col("p") * F.col("n"))).alias("auc"),
        (F.coalesce(F.col("p"), F.lit(0)) + F.coalesce(F.col("n"), F.lit(0))).cast("bigint").alias("test_rows"),
        F.coalesce(F.col("p"), F.lit(0)).cast("bigint").alias("test_positives"))
