"""Relational tables over JDBC.

Connection details always come from the caller.  Reads are split into
partitions on a numeric column so a large table is fetched by many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Every row of ``table``; with a partition column, fetched in ranges."""
    props = dict(properties or {})
    if partition_column is not None:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound,
                               upperBound=upper_bound, numPartitions=num_partitions,
                               properties=props)
    return spark.read.jdbc(url, table, properties=props)


def append_jdbc(df: DataFrame, url: str, table: str, columns: Sequence[str] | None = None,
                properties: dict[str, str] | None = None,
                column_types: str | None = None) -> None:
    """Append rows of ``df`` (optionally only ``columns``) to ``table``."""
    out = df.select(*columns) if columns else df
    props = dict(properties or {})
    if column_types:
        props["createTableColumnTypes"] = column_types
    out.write.jdbc(url, table, mode="append", properties=props)


def enrich_from_jdbc(df: DataFrame, url: str, table: str, keys: Sequence[str],
                     properties: dict[str, str] | None = None) -> DataFrame:
    """Attach the columns of a relational table to each row of ``df`` (a
    batch or a stream) by ``keys``; rows without a match drop.  On a stream
    this is a stream-static join: the table is read once per micro-batch."""
    static = read_jdbc(df.sparkSession, url, table, properties)
    return df.join(static, list(keys), "inner")

