"""Prebuilt jobs that run on a directory of Parquet tables; see :mod:`featurequery.jobs.tables` for the tables.

Each job is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that also write output
accept ``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. Constants ending in
``_SQL`` are DuckDB reference queries that the tests compare the job results against.
"""
