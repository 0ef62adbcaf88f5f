"""Job-category classifier on TF-IDF of posting descriptions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IDF, HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions.text import lower_ascii_whitespace_tokens, remove_words
from kestrel.ml.data import PARTITIONS, training_rows
from kestrel.ml.splits import random_split_flag
from kestrel.operators.postings import DEFAULT_STOP_WORDS, NUM_BUCKETS


def labelled_rows(posts: DataFrame, test_fraction: float = 0.3, seed: int = 11,
                  stop_words: Sequence[str] = tuple(DEFAULT_STOP_WORDS)) -> DataFrame:
    """Postings with a category and a description, their filtered tokens and
    an ``in_test`` flag drawn per post_id."""
    rows = (posts.where(F.col("cate").isNotNull() & F.col("dscr").isNotNull() & (F.col("dscr") != ""))
            .select("post_id", "cate",
                    remove_words(lower_ascii_whitespace_tokens("dscr"), list(stop_words)).alias("tokens")))
    return random_split_flag(rows, "post_id", test_fraction, seed)


def fit_category_model(train: DataFrame, num_trees: int = 15, seed: int = 11,
                       num_features: int = NUM_BUCKETS, partitions: int = PARTITIONS) -> PipelineModel:
    """Label index, hashed term counts, IDF (fitted on ``train`` only) and a
    random forest."""
    indexer = StringIndexer(inputCol="cate", outputCol="label", stringOrderType="frequencyDesc")
    tf = HashingTF(inputCol="tokens", outputCol="tf", numFeatures=num_features)
    idf = IDF(inputCol="tf", outputCol="features")
    forest = RandomForestClassifier(labelCol="label", featuresCol="features", numTrees=num_trees, seed=seed)
    rows = training_rows(train, "post_id", partitions).persist()
    try:
        return Pipeline(stages=[indexer, tf, idf, forest]).fit(rows)
    finally:
        rows.unpersist()


def category_predictions(posts: DataFrame, num_trees: int = 15, test_fraction: float = 0.3,
                         seed: int = 11, num_features: int = NUM_BUCKETS,
                         stop_words: Sequence[str] = tuple(DEFAULT_STOP_WORDS),
                         model: PipelineModel | None = None) -> DataFrame:
    """Train on about 70% of labelled postings, predict the rest:
    (post_id, cate, predicted_cate).

    Tokens are the lower-cased, white-space split descriptions without stop
    words; HashingTF counts them in ``num_features`` buckets and IDF,
    fitted on training rows only, scales them for a random forest.
    """
    rows = labelled_rows(posts, test_fraction, seed, stop_words)
    train, test = rows.where(~F.col("in_test")), rows.where(F.col("in_test"))
    model = model or fit_category_model(train, num_trees, seed, num_features)
    labels = model.stages[0].labels
    to_text = IndexToString(inputCol="prediction", outputCol="predicted_cate", labels=labels)
    return to_text.transform(model.transform(test)).select("post_id", "cate", "predicted_cate")
