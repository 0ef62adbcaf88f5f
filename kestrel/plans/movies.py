"""Movie rating jobs: rankings, cohorts and audience breakdowns."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from kestrel.operators import ratings as R
from kestrel.session import new_work_dir
from kestrel.sources.tables import SCHEMAS, load_table


def _tables(spark: SparkSession, base_dir: str, *names: str) -> list[DataFrame]:
    return [load_table(spark, base_dir, n) for n in names]


def young_male_viewers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Viewers who are men ('M' exactly) aged 18 to 24."""
    (viewers,) = _tables(spark, base_dir, "viewers")
    return R.filter_cohort(viewers, "M", (18, 24))


YOUNG_MALE_VIEWERS_SQL = """
SELECT user_id, gender, age, occupation, zip_code FROM viewers
WHERE gender = 'M' AND age IS NOT NULL AND age BETWEEN 18 AND 24
"""


def ratings_with_demographics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ratings with the rater's gender and age."""
    ratings, viewers = _tables(spark, base_dir, "ratings", "viewers")
    return R.join_ratings_viewers(ratings, viewers)


RATINGS_WITH_DEMOGRAPHICS_SQL = """
SELECT r.user_id, r.movie_id, r.rating, r.rated_at, v.gender, v.age
FROM ratings r JOIN viewers v ON r.user_id = v.user_id
"""


def movie_audience_breakdown(spark: SparkSession, base_dir: str, movie_id: str = "2116") -> DataFrame:
    """Rating rows of one movie per gender and age bucket of its raters."""
    ratings, viewers = _tables(spark, base_dir, "ratings", "viewers")
    return R.audience_breakdown(ratings, viewers, movie_id)


MOVIE_AUDIENCE_BREAKDOWN_SQL = """
SELECT v.gender, v.age, CAST(count(*) AS BIGINT) AS rating_count
FROM ratings r JOIN viewers v ON r.user_id = v.user_id
WHERE r.movie_id = '2116'
GROUP BY v.gender, v.age
"""


def movie_mean_ratings(spark: SparkSession, base_dir: str, min_count: int = 6) -> DataFrame:
    """Mean rating of every movie rated at least ``min_count`` times."""
    (ratings,) = _tables(spark, base_dir, "ratings")
    return R.mean_ratings(ratings, min_count)


MOVIE_MEAN_RATINGS_SQL = """
SELECT movie_id, avg(rating) AS avg_rating, CAST(count(*) AS BIGINT) AS rating_count
FROM ratings WHERE rating IS NOT NULL
GROUP BY movie_id HAVING count(*) >= 6
"""


def top_rated_movies(spark: SparkSession, base_dir: str, min_count: int = 6, k: int = 10) -> DataFrame:
    """Ten titled movies with the highest mean rating."""
    ratings, films = _tables(spark, base_dir, "ratings", "films")
    return R.top_rated_movies(ratings, films, min_count, k)


TOP_RATED_MOVIES_SQL = """
WITH m AS (
  SELECT movie_id, avg(rating) AS avg_rating, count(*) AS rating_count
  FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id HAVING count(*) >= 6)
SELECT CAST(row_number() OVER (ORDER BY m.avg_rating DESC, m.movie_id) AS INTEGER) AS rank,
       m.movie_id, f.title, m.avg_rating, CAST(m.rating_count AS BIGINT) AS rating_count
FROM m JOIN films f ON m.movie_id = f.movie_id
ORDER BY m.avg_rating DESC, m.movie_id LIMIT 10
"""


def top_cohort_movies(spark: SparkSession, base_dir: str, gender: str = "M",
                      age_range: tuple[int, int] = (18, 24), k: int = 10) -> DataFrame:
    """Ten titled movies rated most often by men aged 18 to 24."""
    ratings, viewers, films = _tables(spark, base_dir, "ratings", "viewers", "films")
    return R.top_cohort_movies(ratings, viewers, films, gender, age_range, k)


TOP_COHORT_MOVIES_SQL = """
WITH c AS (
  SELECT r.movie_id, count(*) AS rating_count
  FROM ratings r JOIN viewers v ON r.user_id = v.user_id
  WHERE v.gender = 'M' AND v.age BETWEEN 18 AND 24
  GROUP BY r.movie_id)
SELECT CAST(row_number() OVER (ORDER BY c.rating_count DESC, c.movie_id) AS INTEGER) AS rank,
       c.movie_id, f.title, CAST(c.rating_count AS BIGINT) AS rating_count
FROM c JOIN films f ON c.movie_id = f.movie_id
ORDER BY c.rating_count DESC, c.movie_id LIMIT 10
"""


def top_movies_by_gender(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Ten most often rated titled movies among men and among women."""
    ratings, viewers, films = _tables(spark, base_dir, "ratings", "viewers", "films")
    return R.top_movies_by_gender(ratings, viewers, films, k)


TOP_MOVIES_BY_GENDER_SQL = """
WITH c AS (
  SELECT v.gender, r.movie_id, count(*) AS rating_count
  FROM ratings r JOIN viewers v ON r.user_id = v.user_id
  WHERE v.gender IN ('M', 'F')
  GROUP BY v.gender, r.movie_id),
t AS (
  SELECT c.gender, c.movie_id, f.title, c.rating_count,
         row_number() OVER (PARTITION BY c.gender ORDER BY c.rating_count DESC, c.movie_id) AS rk
  FROM c JOIN films f ON c.movie_id = f.movie_id)
SELECT gender, CAST(rk AS INTEGER) AS rank, movie_id, title, CAST(rating_count AS BIGINT) AS rating_count
FROM t WHERE rk <= 10
"""


def top_active_raters(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Ten users with the most rating rows."""
    (ratings,) = _tables(spark, base_dir, "ratings")
    return R.top_active_raters(ratings, k)


TOP_ACTIVE_RATERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, user_id) AS INTEGER) AS rank,
       user_id, CAST(count(*) AS BIGINT) AS rating_count
FROM ratings GROUP BY user_id
ORDER BY count(*) DESC, user_id LIMIT 10
"""


def movie_rankings(spark: SparkSession, base_dir: str, output_dir: str | None = None,
                   k: int = 10) -> DataFrame:
    """The ranking job: read the rating export, viewers and films with their
    declared schemas, compute the five leaderboards, store them as one
    Parquet table and return the stored table."""
    ratings, viewers, films = _tables(spark, base_dir, "ratings", "viewers", "films")
    assert ratings.schema == SCHEMAS["ratings"]
    result = R.movie_rankings(ratings, viewers, films, k=k)
    target = output_dir or os.path.join(new_work_dir(spark, "movie_rankings"), "rankings")
    result.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


MOVIE_RANKINGS_SQL = f"""
SELECT 'top_rated' AS ranking, rank, movie_id AS id, title, CAST(avg_rating AS DOUBLE) AS value
FROM ({TOP_RATED_MOVIES_SQL})
UNION ALL
SELECT 'cohort_popular', rank, movie_id, title, CAST(rating_count AS DOUBLE)
FROM ({TOP_COHORT_MOVIES_SQL})
UNION ALL
SELECT CASE gender WHEN 'M' THEN 'men_popular' ELSE 'women_popular' END, rank, movie_id, title,
       CAST(rating_count AS DOUBLE)
FROM ({TOP_MOVIES_BY_GENDER_SQL})
UNION ALL
SELECT 'active_users', rank, user_id, CAST(NULL AS VARCHAR), CAST(rating_count AS DOUBLE)
FROM ({TOP_ACTIVE_RATERS_SQL})
"""


def cohort_rankings(spark: SparkSession, base_dir: str, gender: str | None = "F", age_range: tuple[int, int] | None = (25, 34),
                    output_dir: str | None = None) -> DataFrame:
    """The five leaderboards of a viewer cohort, by default women aged 25 to
    34, stored as one Parquet table per run and read back.  Without ``gender``
    or ``age_range``, any value passes."""
    result = R.cohort_rankings(*_tables(spark, base_dir, "ratings", "viewers", "films"), gender=gender, age_range=age_range)
    target = output_dir or os.path.join(new_work_dir(spark, "cohort_rankings"), "rankings")
    result.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


COHORT_RANKINGS_SQL = """
WITH p AS (SELECT r.*, v.gender FROM ratings r JOIN viewers v ON r.user_id = v.user_id WHERE v.age BETWEEN 25 AND 34),
m AS (
  SELECT 'top_rated' AS ranking, movie_id, avg(rating) AS value FROM p
  WHERE gender = 'F' AND rating IS NOT NULL AND NOT isnan(rating) GROUP BY movie_id HAVING count(*) >= 6
  UNION ALL SELECT 'cohort_popular', movie_id, count(*) FROM p WHERE gender = 'F' GROUP BY movie_id
  UNION ALL SELECT 'men_popular', movie_id, count(*) FROM p WHERE gender = 'M' GROUP BY movie_id
  UNION ALL SELECT 'women_popular', movie_id, count(*) FROM p WHERE gender = 'F' GROUP BY movie_id),
c AS (
  SELECT ranking, m.movie_id AS id, title, value FROM m JOIN films f ON f.movie_id = m.movie_id
  UNION ALL SELECT 'active_users', user_id, NULL, count(*) FROM p WHERE gender = 'F' GROUP BY user_id)
SELECT ranking, CAST(row_number() OVER (PARTITION BY ranking ORDER BY value DESC, id) AS INTEGER) AS rank, id, title, value
FROM c QUALIFY rank <= 10
"""
