"""Test that approximate quantiles are observed values within a relative rank error of 0.001."""

from itertools import groupby

import numpy as np

from fitloom.queries import evaluation, statistics
from fitloom.queries.evaluation_sql import PREDICTION_RESIDUALS
from tests.support import plain
from tests.support.compare import collect_rows, run_sql


def assert_near_quantiles(actual, values, probabilities):
    n = len(values)
    assert actual == sorted(actual)
    for value, probability in zip(actual, probabilities, strict=True):
        assert value in values
        assert (values < value).sum() <= (probability + 0.001) * n + 1
        assert (values <= value).sum() >= (probability - 0.001) * n - 1


def test_bin_edges(spark, any_dir):
    x, *_ = plain.load_tracks(any_dir)
    rows = sorted(statistics.approx_bin_edges(spark, any_dir).collect())
    keys = [
        (j, edge_no, len(x)) for j in range(12) for edge_no in range(1, 32) if len(x)
    ]
    assert [row[:3] for row in rows] == keys
    for j, edges in groupby(rows, lambda row: row.feature):
        assert_near_quantiles(
            [row.edge for row in edges], x[:, j], np.arange(1, 32) / 32
        )


def test_error_quantiles(spark, any_dir):
    subquery = f"({PREDICTION_RESIDUALS})"
    sql = f"SELECT model_name, list(abs(label - prediction)) FROM {subquery} GROUP BY model_name"
    errors = dict(collect_rows(run_sql(sql, any_dir)))
    rows = sorted(evaluation.approx_error_quantiles(spark, any_dir).collect())
    keys = [
        (name, pct, len(errors[name]))
        for name in sorted(errors)
        for pct in (50, 90, 99)
    ]
    assert [row[:3] for row in rows] == keys
    for name, model_rows in groupby(rows, lambda row: row.model_name):
        values = np.array(errors[name])
        assert_near_quantiles(
            [row.abs_error for row in model_rows], values, (0.5, 0.9, 0.99)
        )
