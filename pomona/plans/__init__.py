"""Ready-made jobs over a store's tables. Each takes ``(spark, root)`` and returns a DataFrame.

``root`` is the folder (any Hadoop-compatible URI) holding the store's Parquet tables.
Module-level ``*_SQL`` constants state the same results in plain SQL over those tables;
the test suite runs them in DuckDB to check the Spark jobs.
"""
