"""Predefined queries that take ``(spark, data_dir)`` and read from a directory of Parquet tables.

Queries that write tables use a new directory under ``spark.checkpoint.dir`` and never modify ``data_dir``.
Each ``*_sql`` module holds the DuckDB reference SQL for its matching query module; the tests compare its results
with Spark's.
"""
