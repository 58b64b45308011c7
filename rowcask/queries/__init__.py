"""Predefined jobs that run on a directory of Parquet tables.

Each job takes ``(spark, sf_dir)``, calls the library with specific tables and settings, and
returns a DataFrame. Jobs that write output accept an optional ``destination``, which defaults to
a new directory under ``spark.checkpoint.dir``.

Each module has a companion ``_sql`` module with equivalent DuckDB queries. The tests use these
reference queries to compute the expected results.
"""
