"""Predefined queries over a directory of Parquet tables.

Each takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write tables use a new
scratch database in the session's shared directory, and return the data read back from it.
"""
