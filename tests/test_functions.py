"""Test column expressions against exact Python arithmetic."""

from datetime import date
from decimal import ROUND_HALF_UP, Context, Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from fitloom.functions import scalars, vectors
from fitloom.functions.encoding import CategoryMapping, encode_categories
from fitloom.runtime.frames import create_local_frame


def evaluate(spark, schema, rows, expression):
    return (
        create_local_frame(spark, rows, schema)
        .select(expression)
        .toArrow()
        .column(0)
        .to_pylist()
    )


def test_round_decimal_matches_decimal_half_up_at_and_near_ties(spark):
    rng = np.random.default_rng(0)
    integers = np.rint(rng.normal(size=4000) * 10.0 ** rng.integers(0, 13, 4000))
    ties = (integers + 0.5) / 1e4
    near_ties = [np.nextafter(ties, direction) for direction in (-np.inf, np.inf)]
    values = np.concatenate(
        [ties, *near_ties, rng.normal(size=4000), [1e308, -1e-300]]
    ).tolist()
    context = Context(prec=400, rounding=ROUND_HALF_UP)
    expected = [
        float(context.quantize(Decimal(repr(x)), Decimal("0.0001"))) for x in values
    ]
    rounded = scalars.round_decimal(F.col("x"), 4)
    assert evaluate(spark, "x double", zip(values), rounded) == expected


def test_floor_double_handles_values_outside_bigint_range(spark):
    actual = evaluate(
        spark, "x double", zip([-0.5, 2.9, -1e300]), scalars.floor_double(F.col("x"))
    )
    assert actual == [-1.0, 2.0, -1e300]


def test_utc_date_ignores_session_time_zone(spark):
    date_col = scalars.utc_date(F.timestamp_micros("micros"))
    actual = evaluate(spark, "micros bigint", zip([-1, 0, 86_399_999_999]), date_col)
    assert actual == [date(1969, 12, 31), date(1970, 1, 1), date(1970, 1, 1)]


def test_duplicate_category_uses_first_code(spark):
    encoded = encode_categories(
        F.col("x"), CategoryMapping(("a", 'say "b"', "a", ""), 9)
    )
    actual = evaluate(
        spark, "x string", zip(["a", 'say "b"', "", "A", " a", None]), encoded
    )
    assert actual == [1, 2, 4, 9, 9, 9]


@pytest.mark.parametrize("width", [0, 3, 90])
def test_vector_operations_match_numpy_across_dimensions(spark, width):
    rng = np.random.default_rng(width)
    x = rng.normal(size=(20, width)) * (rng.random((20, width)) < 0.4)
    matrix = rng.normal(size=(4, width))
    offsets = rng.normal(size=4)
    rows = [(row, np.flatnonzero(row).tolist(), row[row != 0]) for row in x]
    sparse_cols = F.col("indices"), F.col("amounts")
    for expression, expected in [
        (vectors.to_dense("indices", "amounts", width), x),
        (vectors.dot_products("dense", matrix, offsets), x @ matrix.T + offsets),
        (
            vectors.sparse_dot_products(*sparse_cols, matrix, offsets),
            x @ matrix.T + offsets,
        ),
        (
            vectors.squared_distances("dense", matrix),
            ((x[:, None] - matrix) ** 2).sum(axis=2),
        ),
    ]:
        schema = "dense array<double>, indices array<int>, amounts array<double>"
        np.testing.assert_allclose(evaluate(spark, schema, rows, expression), expected)
