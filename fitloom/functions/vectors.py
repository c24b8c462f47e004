"""Column expressions for dense (``features``) and sparse (``indices``, ``amounts``) vectors.

Spark interprets higher-order functions per element but generates code for plain arithmetic. Where
that matters, expressions are unrolled for small vectors and use a lambda only for large ones. They
are built as SQL strings, which need only one JVM call, so those builders take column names.
"""

import math
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from fitloom.functions.literals import constant

# Beyond these sizes the generated method grows too large for the JVM to compile.
_MAX_UNROLLED_TERMS = 48
_MAX_UNROLLED_LOOKUPS = 16


def all_finite(vector: Column) -> Column:
    """True if the array is non-null and contains no null, NaN or infinity; never null."""
    return F.forall(vector, lambda value: F.abs(value) < math.inf).eqNullSafe(True)


def is_dense_vector(vector: Column, size: int) -> Column:
    """True if the array contains exactly ``size`` values, all finite; never null."""
    return (F.size(vector) == size) & all_finite(vector)


def is_sparse_vector(indices: Column, values: Column, size: int) -> Column:
    """True if indices strictly increase within [0, size), each with a finite value; never null."""
    last_if_ascending = F.aggregate(
        indices, F.lit(-1), lambda prev, i: F.when(i > prev, i)
    )
    has_valid_indices = (last_if_ascending < size) & (F.size(indices) == F.size(values))
    return has_valid_indices.eqNullSafe(True) & all_finite(values)


def to_dense(indices_col: str, values_col: str, size: int) -> Column:
    """Convert a sparse vector to a dense array, filling missing entries with zeros."""
    if 0 < size <= _MAX_UNROLLED_LOOKUPS:
        positions = (
            f"int(array_position({indices_col}, {j})) - 1" for j in range(size)
        )
        return F.array(
            *(F.expr(f"coalesce(get({values_col}, {pos}), 0D)") for pos in positions)
        )
    return to_dense_expr(F.col(indices_col), F.col(values_col), size)


def to_dense_expr(indices: Column, values: Column, size: int) -> Column:
    """Like ``to_dense``, but takes expressions instead of column names and never unrolls."""

    def left_pad_value(index: Column, pos: Column) -> Column:
        gap = index - F.coalesce(F.get(indices, pos - 1), F.lit(-1)) - 1
        return F.concat(F.array_repeat(F.lit(0.0), gap), F.array(F.get(values, pos)))

    n_trailing_zeros = size - 1 - F.coalesce(F.array_max(indices), F.lit(-1))
    prefix = F.flatten(F.transform(indices, left_pad_value))
    return F.concat(prefix, F.array_repeat(F.lit(0.0), n_trailing_zeros))


def dot_products(vector_col: str, matrix: np.ndarray, offsets: np.ndarray) -> Column:
    """Return an array of ``offsets[i] + matrix[i] . vector`` for each matrix row."""
    return _row_sums(vector_col, matrix, offsets, lambda x, m: f"{x} * {m}")


def squared_distances(vector_col: str, matrix: np.ndarray) -> Column:
    """Return an array of squared Euclidean distances from the vector to each matrix row."""
    return _row_sums(
        vector_col, matrix, np.zeros(len(matrix)), lambda x, m: f"pow({x} - {m}, 2D)"
    )


def sparse_dot_products(
    indices: Column, values: Column, matrix: np.ndarray, offsets: np.ndarray
) -> Column:
    """Compute ``dot_products`` for a sparse vector, iterating only over its stored entries."""

    def dot_product(row: Column) -> Column:
        terms = F.zip_with(
            indices, values, lambda index, value: value * row["cells"][index]
        )
        return F.aggregate(terms, row["start"], lambda acc, term: acc + term)

    return F.transform(_matrix_rows(matrix, offsets), dot_product)


def first_index_of(values: Column, value: Column) -> Column:
    """Return the 0-based index of the first occurrence of ``value`` in the array."""
    return (F.array_position(values, value) - 1).cast("int")


def _matrix_rows(matrix: np.ndarray, offsets: np.ndarray) -> Column:
    rows = [{"start": offset, "cells": row} for offset, row in zip(offsets, matrix)]
    return constant(rows, "array<struct<start: double, cells: array<double>>>")


def _row_sums(
    vector_col: str,
    matrix: np.ndarray,
    offsets: np.ndarray,
    term_sql: Callable[[str, str], str],
) -> Column:
    """For each matrix row, sum its offset and every ``term_sql(vector[j], row[j])`` in order."""

    def build_row_sum(offset: float, row: list[float]) -> str:
        literals = [f"{value!r}D" for value in row]
        if matrix.size <= _MAX_UNROLLED_TERMS:
            terms = (
                term_sql(f"get({vector_col}, {j})", value)
                for j, value in enumerate(literals)
            )
            return " + ".join([f"{offset!r}D", *terms])
        terms = f"zip_with({vector_col}, array({', '.join(literals)}), (x, m) -> {term_sql('x', 'm')})"
        return f"aggregate({terms}, {offset!r}D, (total, term) -> total + term)"

    sums = ", ".join(map(build_row_sum, offsets.tolist(), matrix.tolist()))
    return F.expr(f"CAST(array({sums}) AS array<double>)")
