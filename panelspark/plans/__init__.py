"""Batch jobs and reports over a data directory.

Each takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write tables also take ``output_dir``,
which defaults to a new directory in the shared scratch space. The ``*_sql`` modules define equivalent
DuckDB queries, which the tests use as reference results.
"""
