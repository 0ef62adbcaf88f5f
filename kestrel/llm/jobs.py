"""Corpus jobs: each takes (spark, base_dir), reads the tables it needs from
``base_dir/<table>.parquet`` and returns the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.fingerprints import compare_with_edits
from kestrel.llm.html_text import extract_main_text
from kestrel.llm.language_id import identify_languages
from kestrel.llm.mixing import mixing_rates
from kestrel.llm.near_dedup import near_duplicate_classes
from kestrel.llm.neighbours import nearest_neighbours
from kestrel.llm.packing import pack_sequences
from kestrel.llm.quality import score_quality
from kestrel.llm.suffix_dedup import remove_repeats
from kestrel.llm.url_rules import apply_url_rules
from kestrel.llm.whitening import apply_whitening, fit_whitening, identity_error
from kestrel.sources.tables import load_table

#: Share of the tokens that each language should have in training.
LANGUAGE_WEIGHTS = {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15}
URL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-duplicate group of every document, on pairs of words at a
    similarity of 0.8."""
    return near_duplicate_classes(load_table(spark, base_dir, "documents"), words=2, percent=80)


def _held_out():
    """One document in five is never learned from."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def quality_labels(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The labelled texts that a quality model may learn from."""
    marked = labels.select("doc_id", F.col("quality").alias("label")).where(F.col("label").isNotNull() & ~_held_out())
    return documents.select("doc_id", "text").join(marked, "doc_id")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """A quality score for every document."""
    documents = load_table(spark, base_dir, "documents")
    scored = score_quality(documents, quality_labels(documents, load_table(spark, base_dir, "labels")))
    return scored.select("doc_id", _held_out().alias("held_out"), "score", "predicted")


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The predicted language of every document."""
    documents = load_table(spark, base_dir, "documents")
    labelled = documents.select("doc_id", "text", F.col("lang").alias("label")).where(~_held_out())
    return identify_languages(documents, labelled).select("doc_id", _held_out().alias("held_out"), "lang_pred", "score")


def document_mixing(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often to use each document so that the languages get their
    intended shares of the tokens."""
    documents = load_table(spark, base_dir, "documents")
    return mixing_rates(documents, documents.select("doc_id", "text", F.col("lang").alias("label")), LANGUAGE_WEIGHTS)


def document_packing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each document goes in training sequences of 512 to 4096 tokens."""
    return pack_sequences(load_table(spark, base_dir, "documents"))


def similar_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    embeddings = load_table(spark, base_dir, "embeddings")
    return nearest_neighbours(embeddings, embeddings.where("vec_id % 50 = 0"), k=5)


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which pages the url rules allow and block."""
    return apply_url_rules(load_table(spark, base_dir, "pages"), spark.createDataFrame(URL_RULES, "verdict string, host string, path string"))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of each document without the passages of earlier ones."""
    cut = remove_repeats(load_table(spark, base_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(load_table(spark, base_dir, "pages"))


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, and how alike
    the document is to that version and to the next document."""
    return compare_with_edits(load_table(spark, base_dir, "documents")).drop("changed")


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every embedding on the eight main axes of all embeddings, one row per
    axis, with the share of the variance that the axis explains."""
    embeddings = load_table(spark, base_dir, "embeddings")
    schema = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
              "identity_error double")
    model = fit_whitening(embeddings, components=8)
    if model is None or not len(model.variances):
        return spark.createDataFrame([], schema)
    explained = F.array(*[F.lit(float(v / model.total_variance)) for v in model.variances])
    error = identity_error(embeddings, model)
    return apply_whitening(embeddings, model).select(
        "vec_id", "deviation", F.posexplode("whitened").alias("axis", "whitened")).select(
        "vec_id", (F.col("axis") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"), "whitened", F.get(explained, "axis").alias("explained"),
        F.lit(error).alias("identity_error"))
