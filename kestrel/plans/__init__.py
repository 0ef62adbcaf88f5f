"""Whole jobs: each reads the raw tables from a folder and returns the result.

Each job function takes ``(spark, base_dir)``.  Where a job has an exact
relational statement of its result, the module keeps it beside the job as a
``*_SQL`` constant (DuckDB dialect, tables as views under their names); the
tests compare the job with it.
"""
