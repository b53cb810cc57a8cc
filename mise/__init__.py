"""mise: clean, validate, profile and report on multi-site recipe archives with Spark.

The package is a set of plain functions from DataFrame to DataFrame:

* ``mise.functions``  column expressions (hosts, durations, dates, titles, words, difficulty)
* ``mise.sources``    readers and writers (JSON dumps, dated Parquet snapshots, CSV reports, logs)
* ``mise.operators``  table-level operations (curation, audits, checks, profiles, change streams)
* ``mise.plans``      end-to-end jobs and one entry point per named query
* ``mise.streaming``  Structured Streaming jobs over the change stream
"""

__version__ = "0.1.0"
