"""Intermediate tables of one run, kept where all executors can read them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from kestrel.session import new_work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the shared checkpoint folder and read it back.

    This cuts the lineage: later steps start from the files, which outlive
    any executor.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
