"""Job postings: pay normalisation, keyword selection, pay ranking and
description text features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions.salary import annual_salary
from kestrel.functions.text import lower_ascii_whitespace_tokens, remove_words
from kestrel.operators.ranking import dense_ids, rank_within

# Keywords of a big-data engineer posting: "data", "big", "engineer".
BIG_DATA_KEYWORDS = ["数据", "大", "工程师"]
# Label of a parsed posting ("big-data engineer") and of unparsable pay ("none").
BIG_DATA_LABEL = "大数据工程师"
NO_PAY_LABEL = "无"
# Stop words removed from descriptions before hashing.
DEFAULT_STOP_WORDS = ["the", "and", "of", "负责", "公司", "相关", "以上"]
NUM_BUCKETS = 1000


def with_annual_salary(posts: DataFrame, col: str = "slry") -> DataFrame:
    return posts.withColumn("annual_salary", annual_salary(col))


def filter_keywords(posts: DataFrame, cols: Sequence[str] = ("slry", "title", "expr"),
                    keywords: Sequence[str] = tuple(BIG_DATA_KEYWORDS)) -> DataFrame:
    """Rows whose ``cols`` joined by single spaces (NULLs skipped) contain
    every keyword, in any order."""
    text = F.concat_ws(" ", *cols)
    cond = F.lit(True)
    for kw in keywords:
        cond = cond & text.contains(kw)
    return posts.where(cond)


def rank_salaries(posts: DataFrame, label: str = BIG_DATA_LABEL, missing_label: str = NO_PAY_LABEL,
                  ids_per_bucket: int = 100_000) -> DataFrame:
    """All rows ranked by annual pay, descending, then post_id; unparsable pay
    shows as 0.0 with ``missing_label``.

    Ranks are numbered per pay value and range of ``ids_per_bucket`` post_ids
    and offset by the size of the buckets above, so no task sorts the whole
    table or all postings of one pay, such as those without any.
    """
    scored = (with_annual_salary(posts)
              .select("post_id",
                      F.coalesce(F.col("annual_salary"), F.lit(0.0)).alias("annual_salary"),
                      F.when(F.col("annual_salary").isNull(), F.lit(missing_label))
                      .otherwise(F.lit(label)).alias("label")))
    # The highest pay comes first, so buckets are ordered by its negative.
    bucket = F.struct((-F.col("annual_salary")).alias("pay"), F.floor(F.col("post_id") / ids_per_bucket).alias("ids"))
    ranked = dense_ids(scored, [F.desc("annual_salary"), F.asc("post_id")], bucket, "rank")
    return ranked.select("rank", "post_id", "annual_salary", "label")


def posting_tokens(posts: DataFrame, text_col: str = "dscr") -> DataFrame:
    return posts.select("post_id", lower_ascii_whitespace_tokens(text_col).alias("tokens"))


def filtered_tokens(posts: DataFrame, stop_words: Sequence[str] = tuple(DEFAULT_STOP_WORDS),
                    text_col: str = "dscr") -> DataFrame:
    return posts.select("post_id", remove_words(lower_ascii_whitespace_tokens(text_col), list(stop_words))
                        .alias("tokens"))


def hashed_term_counts(tokens: DataFrame, num_features: int = NUM_BUCKETS,
                       tokens_col: str = "tokens") -> DataFrame:
    """Add ``tf``: term counts in ``num_features`` hashed buckets (Spark ML's
    HashingTF: MurmurHash3 x86 32-bit with seed 42 of the UTF-8 bytes)."""
    return HashingTF(inputCol=tokens_col, outputCol="tf", numFeatures=num_features).transform(tokens)


def term_frequency_rows(tf: DataFrame, key: str = "post_id") -> DataFrame:
    """(key, bucket, term_count) for every non-empty bucket of ``tf``."""
    arr = vector_to_array(F.col("tf"))
    return (tf.select(key, F.posexplode(arr).alias("bucket", "term_count"))
            .where(F.col("term_count") > 0)
            .select(key, F.col("bucket").cast("int").alias("bucket"), "term_count"))


def pay_by_category(posts: DataFrame) -> DataFrame:
    """Adverts and their typical annual pay per category and experience.
    Postings that differ in their id only are one advert."""
    adverts = with_annual_salary(posts.select("slry", "title", "expr", "cate", "dscr").distinct())
    pay = F.col("annual_salary")
    return adverts.groupBy("cate", "expr").agg(
        F.count(F.lit(1)).alias("adverts"), F.count(pay).alias("priced"), F.percentile(pay, 0.5).alias("median_pay"),
        F.min(pay).alias("lowest_pay"), F.max(pay).alias("highest_pay"))


def category_requirements(posts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` terms that set the adverts of each category apart: those with
    the greatest lead of their share in the category over that in all others.

    Postings that differ in their id only are one advert, and a term counts
    once per advert.  Adverts without a category or description are left out.
    """
    adverts = posts.select("slry", "title", "expr", "cate", "dscr").where("cate is not null and dscr != ''").distinct()
    terms = F.array_distinct(remove_words(lower_ascii_whitespace_tokens("dscr"), DEFAULT_STOP_WORDS))
    # a null term in every advert counts the adverts themselves
    counts = adverts.select("cate", F.explode(F.array_append(terms, F.lit(None))).alias("term")).groupBy("cate", "term").agg(
        F.count(F.lit(1)).alias("adverts")).withColumn("everywhere", F.sum("adverts").over(Window.partitionBy("term")))
    sizes = counts.where("term is null").select("cate", F.col("adverts").alias("size"), (F.col("everywhere") - F.col("adverts")).alias("others"))
    shares = counts.where("term is not null").join(sizes, "cate").select(
        "cate", "term", "adverts", (F.col("adverts") / F.col("size")).alias("share"),
        F.when(F.col("others") > 0, (F.col("everywhere") - F.col("adverts")) / F.nullif("others", F.lit(0))).otherwise(0.0).alias("other_share"))
    lead = F.round(F.col("share") - F.col("other_share"), 9)
    return rank_within(shares.withColumn("lead", lead).where("lead > 0"), ["cate"], [F.desc("lead"), F.asc("term")], k).select(
        "cate", "rank", "term", "adverts", "share", "other_share")
