"""Movie rating rankings and audience breakdowns.

Ratings are the largest table and heavily skewed (one movie holds a tenth of
the rows and a handful of users rate far more than the rest).  Every ranking
aggregates by movie or user with partial (map-side) aggregation, so only
per-task partial counts are shuffled, never the raw rows of a hot movie.
Viewers are first reduced to one row per user with their multiplicity (a
user listed twice counts twice); the ratings-to-viewers join is then planned
by Spark from the reduced side's size: broadcast while it is small, a
shuffle join with adaptive skew splitting for the heavy raters otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.operators.ranking import rank_within, top_k


def filter_cohort(viewers: DataFrame, gender: str | None = None,
                  age_range: tuple[int, int] | None = None) -> DataFrame:
    """Viewers of one gender (exact text) and an inclusive age range."""
    out = viewers
    if gender is not None:
        out = out.where(F.col("gender") == F.lit(gender))
    if age_range is not None:
        out = out.where(F.col("age").isNotNull() & F.col("age").between(*age_range))
    return out


def join_ratings_viewers(ratings: DataFrame, viewers: DataFrame) -> DataFrame:
    """Attach each rater's gender and age; unmatched ratings drop and a user
    listed twice doubles their rows (inner equi-join on user_id)."""
    return (ratings.join(viewers.select("user_id", "gender", "age"), "user_id", "inner")
            .select("user_id", "movie_id", "rating", "rated_at", "gender", "age"))


def viewer_multiplicity(viewers: DataFrame, *keys: str) -> DataFrame:
    """How many viewers rows each user (and ``keys``) has."""
    return viewers.groupBy("user_id", *keys).agg(F.count(F.lit(1)).alias("mult"))


def audience_breakdown(ratings: DataFrame, viewers: DataFrame, movie_id: str = "2116") -> DataFrame:
    """Rating rows of one movie per (gender, age) of the rater, as stored."""
    per_user = (ratings.where(F.col("movie_id") == F.lit(movie_id))
                .groupBy("user_id").agg(F.count(F.lit(1)).alias("n")))
    return (per_user.join(viewers.select("user_id", "gender", "age"), "user_id", "inner")
            .groupBy("gender", "age")
            .agg(F.sum("n").cast("bigint").alias("rating_count")))


def mean_ratings(ratings: DataFrame, min_count: int = 6) -> DataFrame:
    """Mean of non-null ratings per movie with at least ``min_count`` of them."""
    return (ratings.where(F.col("rating").isNotNull())
            .groupBy("movie_id")
            .agg(F.avg("rating").alias("avg_rating"), F.count(F.lit(1)).alias("rating_count"))
            .where(F.col("rating_count") >= min_count))


def attach_titles(scores: DataFrame, films: DataFrame) -> DataFrame:
    """Add film titles; movies without a films row drop (before any limit)."""
    return scores.join(films.select("movie_id", "title"), "movie_id", "inner")


def top_rated_movies(ratings: DataFrame, films: DataFrame, min_count: int = 6, k: int = 10) -> DataFrame:
    """The k titled movies with the highest mean rating among those rated
    at least ``min_count`` times."""
    scores = mean_ratings(ratings, min_count)
    return (top_k(attach_titles(scores, films), [F.desc("avg_rating"), F.asc("movie_id")], k)
            .select("rank", "movie_id", "title", "avg_rating",
                    F.col("rating_count").cast("bigint").alias("rating_count")))


def cohort_movie_counts(ratings: DataFrame, cohort: DataFrame) -> DataFrame:
    """Rating rows per movie by a cohort; each matching viewers row counts."""
    mult = viewer_multiplicity(cohort)
    return (ratings.select("user_id", "movie_id").join(mult, "user_id", "inner")
            .groupBy("movie_id")
            .agg(F.sum("mult").cast("bigint").alias("rating_count")))


def top_cohort_movies(ratings: DataFrame, viewers: DataFrame, films: DataFrame,
                      gender: str = "M", age_range: tuple[int, int] = (18, 24), k: int = 10) -> DataFrame:
    """The k titled movies rated most often by one cohort."""
    per_movie = cohort_movie_counts(ratings, filter_cohort(viewers, gender, age_range))
    return (top_k(attach_titles(per_movie, films), [F.desc("rating_count"), F.asc("movie_id")], k)
            .select("rank", "movie_id", "title", "rating_count"))


def top_movies_by_gender(ratings: DataFrame, viewers: DataFrame, films: DataFrame,
                         k: int = 10, genders: tuple[str, ...] = ("M", "F")) -> DataFrame:
    """The k titled movies rated most often within each gender (exact text)."""
    mult = viewer_multiplicity(viewers.where(F.col("gender").isin(list(genders))), "gender")
    per_movie = (ratings.select("user_id", "movie_id").join(mult, "user_id", "inner")
                 .groupBy("gender", "movie_id")
                 .agg(F.sum("mult").cast("bigint").alias("rating_count")))
    ranked = rank_within(attach_titles(per_movie, films), ["gender"],
                         [F.desc("rating_count"), F.asc("movie_id")], k)
    return ranked.select("gender", "rank", "movie_id", "title", "rating_count")


def top_active_raters(ratings: DataFrame, k: int = 10) -> DataFrame:
    """The k users with the most rating rows."""
    per_user = ratings.groupBy("user_id").agg(F.count(F.lit(1)).alias("rating_count"))
    return (top_k(per_user, [F.desc("rating_count"), F.asc("user_id")], k)
            .select("rank", "user_id", F.col("rating_count").cast("bigint").alias("rating_count")))


def movie_rankings(ratings: DataFrame, viewers: DataFrame, films: DataFrame, k: int = 10,
                   min_count: int = 6) -> DataFrame:
    """All five leaderboards in one table of (ranking, rank, id, title, value).

    Each branch scans only the rating columns it needs and shuffles partial
    aggregates, which is cheaper than sharing one full shuffle of ratings.
    """
    rated = top_rated_movies(ratings, films, min_count, k)
    cohort = top_cohort_movies(ratings, viewers, films, k=k)
    by_gender = top_movies_by_gender(ratings, viewers, films, k=k)
    active = top_active_raters(ratings, k)

    def shape(df: DataFrame, name: str, id_col: str, value: str, title: str | None = "title") -> DataFrame:
        return df.select(F.lit(name).alias("ranking"), F.col("rank").cast("int").alias("rank"),
                         F.col(id_col).alias("id"),
                         (F.col(title) if title else F.lit(None).cast("string")).alias("title"),
                         F.col(value).cast("double").alias("value"))

    men = by_gender.where(F.col("gender") == "M")
    women = by_gender.where(F.col("gender") == "F")
    return (shape(rated, "top_rated", "movie_id", "avg_rating")
            .unionByName(shape(cohort, "cohort_popular", "movie_id", "rating_count"))
            .unionByName(shape(men, "men_popular", "movie_id", "rating_count"))
            .unionByName(shape(women, "women_popular", "movie_id", "rating_count"))
            .unionByName(shape(active, "active_users", "user_id", "rating_count", title=None)))


def cohort_rankings(ratings: DataFrame, viewers: DataFrame, films: DataFrame, gender: str | None = None,
                    age_range: tuple[int, int] | None = None, k: int = 10, min_count: int = 6) -> DataFrame:
    """Five leaderboards of one viewer cohort in one table of (ranking, rank,
    id, title, value).

    Every pair of a rating and a viewers row of the cohort counts.  The
    rankings of men and women keep the age range but not ``gender``.  A rating
    that is null or NaN has no part in the means.
    """
    def rows(condition):
        return F.count(F.when(condition, F.lit(1)))

    in_cohort = F.lit(True) if gender is None else F.col("gender") == F.lit(gender)
    listed = (filter_cohort(viewers, None, age_range).groupBy("user_id")
              .agg(rows(in_cohort).alias("cohort"), rows(F.col("gender") == "M").alias("men"), rows(F.col("gender") == "F").alias("women"))
              .where("cohort + men + women > 0"))
    known = F.col("rating").isNotNull() & ~F.isnan("rating")
    scores = ratings.select("user_id", "movie_id", "rating").join(listed, "user_id").groupBy("movie_id").agg(
        F.sum("cohort").alias("cohort"), F.sum("men").alias("men"), F.sum("women").alias("women"),
        F.sum(F.when(known, F.col("cohort"))).alias("rated"), F.sum(F.when(known, F.col("rating") * F.col("cohort"))).alias("total"))
    values = {"top_rated": F.when(F.col("rated") >= min_count, F.col("total") / F.col("rated")),
              **{f"{name}_popular": F.when(F.col(name) > 0, F.col(name).cast("double")) for name in ("cohort", "men", "women")}}
    entries = F.array(*[F.struct(F.lit(name).alias("ranking"), value.alias("value")) for name, value in values.items()])
    movies = attach_titles(scores.select("movie_id", F.explode(entries).alias("e")).where("e.value is not null"), films).select(
        "e.ranking", F.col("movie_id").alias("id"), "title", "e.value")
    users = (ratings.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).join(listed.where("cohort > 0"), "user_id")
             .select(F.lit("active_users").alias("ranking"), F.col("user_id").alias("id"), F.lit(None).cast("string").alias("title"),
                     (F.col("n") * F.col("cohort")).cast("double").alias("value")))
    return rank_within(movies.unionByName(users), ["ranking"], [F.desc("value"), F.asc("id")], k).select(
        "ranking", "rank", "id", "title", "value")
