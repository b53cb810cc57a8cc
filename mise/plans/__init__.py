"""End-to-end jobs, and one entry point per named query taking ``(spark, data_dir)``.

``data_dir`` is a warehouse folder holding one Parquet dataset per table: ``recipe_dump``,
``recipe_changes``, ``recipe_snapshots``, ``site_registry``, ``quality_checks`` and
``report_requests``. Jobs that write take their output folders as arguments; the per-query
entry points write below the session's shared work folder (``spark.checkpoint.dir``).
"""
