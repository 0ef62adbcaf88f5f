"""Access to the raw tables by name, with their declared schemas.

A table folder holds one Parquet file (or folder) per table, named
``<table>.parquet``.  Jobs receive the folder as an argument.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from kestrel.session import use_utc

# Declared schemas of the raw tables; reading with them skips inference and
# fails early when an export changes shape.
SCHEMAS: dict[str, T.StructType] = {
    "viewers": T.StructType([
        T.StructField("user_id", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("occupation", T.IntegerType()),
        T.StructField("zip_code", T.StringType()),
    ]),
    "films": T.StructType([
        T.StructField("movie_id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("genres", T.StringType()),
    ]),
    "ratings": T.StructType([
        T.StructField("user_id", T.StringType()),
        T.StructField("movie_id", T.StringType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("rated_at", T.TimestampType()),
    ]),
    "artists": T.StructType([
        T.StructField("artist_id", T.LongType()),
        T.StructField("name", T.StringType()),
    ]),
    "artist_aliases": T.StructType([
        T.StructField("alias_id", T.LongType()),
        T.StructField("canonical_id", T.LongType()),
    ]),
    "plays": T.StructType([
        T.StructField("user_id", T.LongType()),
        T.StructField("artist_id", T.LongType()),
        T.StructField("play_count", T.IntegerType()),
    ]),
    "log_lines": T.StructType([
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]),
    "turbine_feed": T.StructType([
        T.StructField("msg_offset", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]),
    "word_feed": T.StructType([
        T.StructField("msg_offset", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("sentence", T.StringType()),
    ]),
    "air_readings": T.StructType([
        T.StructField("row_no", T.LongType()),
        T.StructField("station", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("pm", T.DoubleType()),
        T.StructField("DEWP", T.DoubleType()),
        T.StructField("TEMP", T.DoubleType()),
        T.StructField("PRES", T.DoubleType()),
        T.StructField("cbwd", T.StringType()),
        T.StructField("Iws", T.DoubleType()),
        T.StructField("Is", T.IntegerType()),
        T.StructField("Ir", T.IntegerType()),
    ]),
    "job_posts": T.StructType([
        T.StructField("post_id", T.LongType()),
        T.StructField("slry", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("expr", T.StringType()),
        T.StructField("cate", T.StringType()),
        T.StructField("dscr", T.StringType()),
    ]),
    "ad_clicks": T.StructType([
        T.StructField("click_id", T.LongType()),
        T.StructField("ip", T.LongType()),
        T.StructField("app", T.IntegerType()),
        T.StructField("device", T.IntegerType()),
        T.StructField("os", T.IntegerType()),
        T.StructField("channel", T.IntegerType()),
        T.StructField("click_time", T.TimestampType()),
        T.StructField("attributed_time", T.TimestampType()),
        T.StructField("is_attributed", T.IntegerType()),
    ]),
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir`` with its declared schema."""
    use_utc(spark)
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))


def stream_table(spark: SparkSession, base_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` as a stream of rows: each new Parquet file that
    lands in ``base_dir`` under the table's name is one more batch of rows."""
    use_utc(spark)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # As a pattern, the name of a single-file table can be watched like a folder.
    return reader.parquet(f"{table_path(base_dir, name)[:-1]}[t]")
