"""Job-posting jobs: pay normalisation and ranking, description features
and the category classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.ml.evaluation import classification_error
from kestrel.ml.postings import category_predictions, fit_category_model, labelled_rows
from kestrel.operators import postings as P
from kestrel.operators.ranking import category_index as _category_index
from kestrel.sources.tables import load_table


def _posts(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_table(spark, base_dir, "job_posts")


def annual_salary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posted pay as annual pay in units of 10,000 yuan."""
    return P.with_annual_salary(_posts(spark, base_dir)).select("post_id", "slry", "annual_salary")


_ANNUAL_EXPR = """
  CASE WHEN regexp_matches(trim(slry), '^[0-9]+(\\.[0-9]+)?-[0-9]+(\\.[0-9]+)?[万千]/[月年]$') THEN
    (CAST(regexp_extract(trim(slry), '^([0-9.]+)-', 1) AS DOUBLE)
     + CAST(regexp_extract(trim(slry), '-([0-9.]+)', 1) AS DOUBLE)) / 2
    * (CASE WHEN strpos(trim(slry), '万') > 0 THEN 1.0 ELSE 0.1 END)
    * (CASE WHEN strpos(trim(slry), '月') > 0 THEN 12.0 ELSE 1.0 END)
  END"""
ANNUAL_SALARY_SQL = f"SELECT post_id, slry, {_ANNUAL_EXPR} AS annual_salary FROM job_posts"


def keyword_postings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Postings whose pay, title and experience mention 数据, 大 and 工程师."""
    return P.filter_keywords(_posts(spark, base_dir)).select("post_id", "slry", "title", "expr")


_KEYWORD_SQL = """
SELECT post_id, slry, title, expr FROM job_posts
WHERE strpos(concat_ws(' ', slry, title, expr), '数据') > 0
  AND strpos(concat_ws(' ', slry, title, expr), '大') > 0
  AND strpos(concat_ws(' ', slry, title, expr), '工程师') > 0
"""
KEYWORD_POSTINGS_SQL = _KEYWORD_SQL


def salary_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """All big-data engineer postings ranked by annual pay."""
    return P.rank_salaries(P.filter_keywords(_posts(spark, base_dir)))


SALARY_RANKING_SQL = f"""
WITH s AS (SELECT post_id, {_ANNUAL_EXPR} AS pay FROM ({_KEYWORD_SQL}))
SELECT CAST(row_number() OVER (ORDER BY coalesce(pay, 0.0) DESC, post_id) AS INTEGER) AS rank,
       post_id, coalesce(pay, 0.0) AS annual_salary,
       CASE WHEN pay IS NULL THEN '无' ELSE '大数据工程师' END AS label
FROM s
"""


def posting_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lower-cased description tokens split on white space."""
    return P.posting_tokens(_posts(spark, base_dir))


_TOKENS_EXPR = ("coalesce(list_filter(regexp_split_to_array(lower(dscr), '[ \\t\\n\\r\\f\\x0B]+'), "
                "lambda t: t <> ''), []::VARCHAR[])")
POSTING_TOKENS_SQL = f"SELECT post_id, {_TOKENS_EXPR} AS tokens FROM job_posts"


def posting_tokens_filtered(spark: SparkSession, base_dir: str) -> DataFrame:
    """Description tokens without stop words."""
    return P.filtered_tokens(_posts(spark, base_dir))


POSTING_TOKENS_FILTERED_SQL = f"""
SELECT post_id, list_filter({_TOKENS_EXPR},
                            lambda t: lower(t) NOT IN ('the', 'and', 'of', '负责', '公司', '相关', '以上')) AS tokens
FROM job_posts
"""


def _term_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    docs = _posts(spark, base_dir).where(F.col("dscr").isNotNull())
    return P.term_frequency_rows(P.hashed_term_counts(P.filtered_tokens(docs)))


def posting_term_frequencies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Term counts of each posting in 1,000 hashed buckets."""
    return _term_rows(spark, base_dir)


def posting_idf(spark: SparkSession, base_dir: str, num_buckets: int = P.NUM_BUCKETS) -> DataFrame:
    """Document frequency and IDF weight ln((n + 1) / (df + 1)) of every bucket.

    Each document also counts once under a marker bucket, so the number of
    documents comes out of the same aggregation; a window over the
    ``num_buckets + 1`` rows hands it to every bucket.
    """
    docs = _posts(spark, base_dir).where(F.col("dscr").isNotNull())
    marker = F.lit(-1)
    hits = _term_rows(spark, base_dir).select("bucket").unionByName(docs.select(marker.alias("bucket")))
    counts = hits.groupBy("bucket").agg(F.count(F.lit(1)).alias("doc_freq"))
    buckets = spark.range(-1, num_buckets).select(F.col("id").cast("int").alias("bucket"))
    n_docs = F.max(F.when(F.col("bucket") == marker, F.col("doc_freq"))).over(Window.partitionBy())
    table = (buckets.join(counts, "bucket", "left")
             .select("bucket", F.coalesce("doc_freq", F.lit(0)).cast("bigint").alias("doc_freq"))
             .withColumn("n", F.coalesce(n_docs, F.lit(0))))
    return (table.where(F.col("bucket") >= 0)
            .select("bucket", "doc_freq", F.log((F.col("n") + 1) / (F.col("doc_freq") + 1)).alias("idf")))


def category_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Job categories indexed by descending frequency."""
    return _category_index(_posts(spark, base_dir), "cate").select("cate", "row_count", "idx")


CATEGORY_INDEX_SQL = """
SELECT cate, CAST(count(*) AS BIGINT) AS row_count,
       CAST(row_number() OVER (ORDER BY count(*) DESC, cate) - 1 AS INTEGER) AS idx
FROM job_posts WHERE cate IS NOT NULL GROUP BY cate
"""


def job_category_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out predictions of the job-category forest."""
    return category_predictions(_posts(spark, base_dir))


def job_classifier_error(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy and error rate of the job-category classifier."""
    return classification_error(job_category_classifier(spark, base_dir), "cate", "predicted_cate")


def pay_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """The pay report: adverts and annual pay per category and experience."""
    return P.pay_by_category(_posts(spark, base_dir))


PAY_BY_CATEGORY_SQL = f"""
SELECT cate, expr, CAST(count(*) AS BIGINT) AS adverts, CAST(count(pay) AS BIGINT) AS priced,
       median(pay) AS median_pay, min(pay) AS lowest_pay, max(pay) AS highest_pay
FROM (SELECT cate, expr, {_ANNUAL_EXPR} AS pay FROM (SELECT DISTINCT slry, title, expr, cate, dscr FROM job_posts))
GROUP BY cate, expr
"""


def category_requirements(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each job category asks for: the ten terms that set its adverts
    apart from all others."""
    return P.category_requirements(_posts(spark, base_dir))


CATEGORY_REQUIREMENTS_SQL = f"""
WITH a AS (SELECT row_number() OVER () AS id, * FROM (
             SELECT DISTINCT slry, title, expr, cate, dscr FROM job_posts WHERE cate IS NOT NULL AND dscr <> '')),
t AS (SELECT DISTINCT id, cate, unnest(list_filter({_TOKENS_EXPR},
        lambda t: lower(t) NOT IN ('the', 'and', 'of', '负责', '公司', '相关', '以上'))) AS term FROM a),
n AS (SELECT cate, count(*) AS size, (SELECT count(*) FROM a) - count(*) AS others FROM a GROUP BY cate),
e AS (SELECT term, count(*) AS everywhere FROM t GROUP BY term),
s AS (SELECT t.cate, t.term, count(*) AS adverts, count(*) / any_value(size) AS share,
             coalesce((any_value(everywhere) - count(*)) / nullif(any_value(others), 0), 0) AS other_share
      FROM t JOIN n ON t.cate = n.cate JOIN e ON t.term = e.term GROUP BY t.cate, t.term)
SELECT cate, CAST(row_number() OVER (PARTITION BY cate ORDER BY round(share - other_share, 9) DESC, term) AS INTEGER) AS rank,
       term, CAST(adverts AS BIGINT) AS adverts, share, other_share
FROM s WHERE round(share - other_share, 9) > 0 QUALIFY rank <= 10
"""
