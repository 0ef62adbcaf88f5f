"""Splits, weights, evaluation and model quality."""

from __future__ import annotations

import pickle
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from kestrel.ml.evaluation import classification_error, exact_auc
from kestrel.operators.postings import hashed_term_counts, term_frequency_rows
from kestrel.plans import air, postings


def test_exact_auc_matches_pair_count(spark):
    rnd = random.Random(2)
    rows = [(round(rnd.random(), 2), int(rnd.random() < 0.3)) for _ in range(400)]
    got = exact_auc(spark.createDataFrame(rows, "s double, y int"), "s", "y").first()
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    wins = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p in pos for q in neg)
    assert abs(got.auc - wins / (len(pos) * len(neg))) < 1e-12
    assert (got.test_rows, got.test_positives) == (400, len(pos))


def _murmur3_32(data: bytes, seed: int = 42) -> int:
    """Reference MurmurHash3 x86 32-bit, signed."""
    c1, c2, h = 0xCC9E2D51, 0x1B873593, seed
    n = len(data) // 4 * 4
    for i in range(0, n, 4):
        k = int.from_bytes(data[i:i + 4], "little")
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        h ^= (k * c2) & 0xFFFFFFFF
        h = ((h << 13) | (h >> 19)) & 0xFFFFFFFF
        h = (h * 5 + 0xE6546B64) & 0xFFFFFFFF
    k = 0
    tail = data[n:]
    for i, b in enumerate(tail):
        k |= b << (8 * i)
    if tail:
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        h ^= (k * c2) & 0xFFFFFFFF
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    return h - (1 << 32) if h >= 1 << 31 else h


def test_hashed_buckets_are_murmur3_seed_42(spark):
    words = ["spark", "a", "ab", "abc", "数据", "工程师", "hive", "hive", "<p>etl"]
    tf = hashed_term_counts(spark.createDataFrame([(1, words)], "post_id long, tokens array<string>"))
    got = {r.bucket: r.term_count for r in term_frequency_rows(tf).collect()}
    want: dict[int, float] = {}
    for w in words:
        b = _murmur3_32(w.encode("utf-8")) % 1000
        want[b] = want.get(b, 0.0) + 1.0
    assert got == want


def test_pollution_models_beat_constant_predictors(spark, sf):
    base = sf("sf0.1")
    preds = air.pollution_level_classifier(spark, base).cache()
    err = classification_error(preds, "level", "predicted_level").first()
    majority = preds.groupBy("level").count().orderBy(F.desc("count")).first()["count"] / preds.count()
    assert err.test_rows >= 1000 and err.accuracy > majority and abs(err.test_error - (1 - err.accuracy)) < 1e-15
    rmse = air.pollution_regressor_rmse(spark, base).first()
    std = air.pollution_regressor(spark, base).agg(F.stddev_pop("pm")).first()[0]
    assert rmse.test_rows >= 1000 and rmse.rmse < std


def test_job_classifier_beats_majority(spark, sf):
    base = sf("sf0.1")
    err = postings.job_classifier_error(spark, base).first()
    preds = postings.job_category_classifier(spark, base)
    majority = preds.groupBy("cate").count().orderBy(F.desc("count")).first()["count"] / preds.count()
    assert err.test_rows >= 300 and err.accuracy > majority


def _clicks(spark, n=6000):
    """Made-up clicks: the code decides, and codes have no order."""
    rnd = random.Random(6)
    good = {3, 8, 21, 34, 35}
    rows = []
    for i in range(n):
        code, size = rnd.randrange(40), rnd.random()
        rows.append((i, code, size, int(rnd.random() < (0.6 if code in good else 0.1) * (0.5 + size)), 1.0, i % 5))
    return spark.createDataFrame(rows, "k long, code int, size double, y int, w double, fold int")


def test_posting_idf_matches_spark_ml_idf(spark, sf):
    from pyspark.ml.feature import IDF

    from kestrel.operators.postings import filtered_tokens
    base = sf("odd")
    docs = postings._posts(spark, base).where(F.col("dscr").isNotNull())
    model = IDF(inputCol="tf", outputCol="w").fit(hashed_term_counts(filtered_tokens(docs)))
    got = {r.bucket: (r.doc_freq, r.idf) for r in postings.posting_idf(spark, base).collect()}
    assert len(got) == 1000
    for b in range(1000):
        assert got[b][0] == model.docFreq[b]
        assert abs(got[b][1] - model.idf[b]) < 1e-12
