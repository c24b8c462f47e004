"""Regression, classification and clustering of tabular data as Spark jobs."""

__version__ = "0.1.0"
