"""Batch jobs. Each takes a SparkSession and a directory of tables, and returns its result as a DataFrame.

The ``*_sql`` modules provide equivalent DuckDB reference queries; the tests compare the results.
"""
