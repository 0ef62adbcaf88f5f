"""The document pipeline that prepares a training set.

Each stage takes (spark, docs, sf_dir) and works on all documents that the one
before it kept; every stage but the last returns the columns of ``documents``
and leaves any further columns as they are.  A row is a document, whatever its
doc_id: rows without one, or with one that others have too, are judged by their
own texts.  Null and empty texts pass the first two stages like others and go
when repeated passages are cut.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.jobs import LANGUAGE_WEIGHTS, quality_labels
from kestrel.llm.mixing import mixing_rates
from kestrel.llm.near_dedup import near_duplicate_classes
from kestrel.llm.packing import pack_sequences
from kestrel.llm.quality import score_quality
from kestrel.llm.storage import stored
from kestrel.llm.suffix_dedup import remove_repeats
from kestrel.sources.tables import load_table

ROW = "_row_number"


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs``, a stored table, with a number of its own for every row: its
    doc_id, or a hash of its place if it has none or shares it with others."""
    shared = stored(docs.groupBy(F.col("doc_id").alias("_id")).count().where("count > 1").select("_id", F.lit(True).alias("_shared")), "shared-ids")
    place = F.shiftrightunsigned(F.xxhash64(F.lit("place"), "_place"), 1)
    return docs.withColumn("_place", F.monotonically_increasing_id()).join(shared, F.col("doc_id") == F.col("_id"), "left").withColumn(
        ROW, F.when(F.col("doc_id").isNull() | F.col("_shared"), place).otherwise(F.col("doc_id"))).drop("_place", "_id", "_shared")


def _by_number(rows: DataFrame, *columns) -> DataFrame:
    """Rows as an operator takes them: their number stands for the doc_id."""
    return rows.select(F.col(ROW).alias("doc_id"), "text", *columns)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out the documents that the quality model rejects."""
    rows = _numbered(docs)
    scored = score_quality(_by_number(rows), quality_labels(docs, load_table(spark, sf_dir, "labels")))
    good = scored.where("predicted = 1").select(F.col("doc_id").alias(ROW))
    return rows.join(good, ROW, "left_semi").select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of every group of near duplicates."""
    rows = _numbered(docs)
    kept = near_duplicate_classes(_by_number(rows), words=5, percent=80).where("kept").select(F.col("doc_id").alias(ROW))
    return rows.join(kept, ROW, "left_semi").select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; drop what is left empty."""
    rows = _numbered(docs)
    cut = remove_repeats(_by_number(rows), whole_characters=True).select(F.col("doc_id").alias(ROW), F.col("kept").cast("string").alias("text"))
    texts = cut.withColumn("n_chars", F.length("text").cast("long")).where("trim(text) != ''")
    return rows.drop("text", "n_chars").join(texts, ROW).select(docs.columns)


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the languages get their shares."""
    rows = _numbered(docs)
    rates = mixing_rates(_by_number(rows), _by_number(rows, F.col("lang").alias("label")), LANGUAGE_WEIGHTS).where("copies > 0")
    uses = rates.select(F.col("doc_id").alias(ROW), F.explode(F.sequence(F.lit(1), F.col("copies")))).select(ROW)
    return rows.join(uses, ROW).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents in training sequences."""
    return pack_sequences(docs)


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_each),
    ("repeated passages", cut_repeats),
    ("language mix", mix_languages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
