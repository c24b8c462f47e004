"""Preprocessing, statistics, training, scoring and evaluation on DataFrames of labeled points.

A point has a ``label`` and either dense ``features`` or sparse ``indices`` and ``amounts``; other
columns pass through. Unless documented otherwise, operators expect input already filtered by
``features.filter_valid_vectors``. Fitting functions trigger Spark jobs and return a small model.
"""
