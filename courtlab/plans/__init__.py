"""Batch jobs for the shot analysis.

A job is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write tables
also take ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. Each
``*_sql`` module holds the DuckDB reference queries used to test the corresponding job module.
"""
