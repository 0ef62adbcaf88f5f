"""kestrel: Spark-native batch and streaming analytics over rating exports,
music plays, web logs, message-bus feeds, sensor readings, job postings and
ad clicks.

The package is organised by role:

* ``kestrel.sources``    - readers, writers, stream sources and keyed tables
* ``kestrel.functions``  - column expressions (splitting, parsing, grading)
* ``kestrel.operators``  - DataFrame -> DataFrame transforms
* ``kestrel.ml``         - Spark ML pipelines and evaluation
* ``kestrel.plans``      - whole batch jobs over a folder of tables
* ``kestrel.streaming``  - Structured Streaming jobs
"""

__version__ = "0.1.0"
