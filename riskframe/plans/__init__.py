"""Predefined jobs on the card issuer's tables.

Every job takes a SparkSession and the directory that holds the tables, and returns a DataFrame.
Jobs that write output also take an ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Each module has a matching ``*_sql`` module with equivalent DuckDB queries,
which the tests use as reference implementations.
"""
