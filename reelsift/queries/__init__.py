"""Predefined queries over a directory of Parquet tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Intermediate output is written to a new subdirectory of ``spark.checkpoint.dir``. Queries that can be expressed in SQL
have a DuckDB reference implementation in the matching ``*_sql`` module, and the tests compare the two results.
"""
