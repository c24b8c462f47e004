"""Predefined queries over a data directory containing the tables in ``sources.tables``.

Each query takes a SparkSession and the directory path, and returns a DataFrame. Queries that write
tables also accept a new ``output`` directory, which defaults to a unique path under the session's
shared directory.
"""
