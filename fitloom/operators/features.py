"""Validation, filtering and transformation of feature vectors."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.functions.scalars import is_finite, round_decimal
from fitloom.functions.vectors import is_dense_vector, is_sparse_vector, to_dense
from fitloom.runtime.frames import check_model_size, with_column_evaluated_once


def is_sparse(points: DataFrame) -> bool:
    """Return whether the points use ``indices`` and ``amounts`` instead of ``features``."""
    return "features" not in points.columns


def filter_valid_vectors(points: DataFrame, width: int) -> DataFrame:
    """Keep the points whose vector is well formed, finite and of the given width."""
    if is_sparse(points):
        return points.filter(
            is_sparse_vector(F.col("indices"), F.col("amounts"), width)
        )
    return points.filter(is_dense_vector(F.col("features"), width))


def nullify_invalid_vectors(points: DataFrame, width: int) -> DataFrame:
    """Set dense vectors to null unless they are finite and of the given width, keeping all rows."""
    features = F.col("features")
    return with_column_evaluated_once(
        points, "features", F.when(is_dense_vector(features, width), features)
    )


def filter_finite_labels(points: DataFrame) -> DataFrame:
    """Keep the points whose label is not null, NaN or infinite."""
    return points.filter(is_finite(F.col("label")))


def assemble_features(
    df: DataFrame, feature_cols: Sequence[Column | str], label_col: Column | str
) -> DataFrame:
    """Add ``label`` and ``features`` from the given columns, in order, cast to double."""
    label_col = F.col(label_col) if isinstance(label_col, str) else label_col
    return df.withColumns(
        {
            "label": label_col.cast("double"),
            "features": F.array(*feature_cols).cast("array<double>"),
        }
    )


def round_features(points: DataFrame, digits: int = 4) -> DataFrame:
    """Round every feature half away from zero, leaving the label unchanged."""
    rounded = F.transform("features", lambda value: round_decimal(value, digits))
    return points.withColumn("features", rounded)


def project_features(points: DataFrame, selected_indices: Sequence[int]) -> DataFrame:
    """Select the elements of ``features`` at the given indices, in the given order."""
    values = F.array(*(F.col("features")[index] for index in selected_indices))
    return points.withColumn("features", values.cast("array<double>"))


def reindex_features(points: DataFrame, selected_indices: np.ndarray) -> DataFrame:
    """Filter sparse vectors to ``selected_indices``, remapping each to its position in that array.

    The lookup uses Arrow because Spark scans a map literal linearly for every entry.
    """

    @F.arrow_udf("indices array<int>, amounts array<double>")
    def reindex(indices: pa.Array, amounts: pa.Array) -> pa.Array:
        new_indices = pc.index_in(
            indices.flatten().cast(pa.int64()), pa.array(selected_indices, pa.int64())
        )
        is_selected = new_indices.is_valid().to_numpy(zero_copy_only=False)
        old_offsets = np.append(0, indices.value_lengths().to_numpy().cumsum())
        new_offsets = np.append(0, is_selected.cumsum())[old_offsets].astype(np.int32)
        entries = new_indices.filter(is_selected), amounts.flatten().filter(is_selected)
        list_arrays = [
            pa.ListArray.from_arrays(new_offsets, values) for values in entries
        ]
        return pa.StructArray.from_arrays(list_arrays, ["indices", "amounts"])

    reindexed_df = points.withColumn("_vector", reindex("indices", "amounts"))
    sparse_cols = {name: F.col("_vector")[name] for name in ("indices", "amounts")}
    return reindexed_df.withColumns(sparse_cols).drop("_vector")


def sparse_width(points: DataFrame) -> int:
    """Return the minimum vector width that fits every stored index of the sparse points."""
    return points.agg(F.max(F.array_max("indices")) + 1).first()[0] or 0


def densify(points: DataFrame, width: int) -> DataFrame:
    """Replace ``indices`` and ``amounts`` with ``features``, filling missing entries with zeros."""
    check_model_size(width, "a dense vector")
    dense_df = with_column_evaluated_once(
        points, "features", to_dense("indices", "amounts", width)
    )
    return dense_df.drop("indices", "amounts")


def explode_entries(points: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per stored vector element, with ``keep_cols``, ``feature`` and ``value``."""
    if not is_sparse(points):
        # A non-outer explode would make the optimiser recompute each vector to check its length.
        exploded_df = points.select(
            *keep_cols, F.posexplode_outer("features").alias("feature", "value")
        )
        return exploded_df.filter(F.col("feature").isNotNull())
    pairs = F.arrays_zip("indices", "amounts")
    return points.select(*keep_cols, F.inline(pairs).alias("feature", "value"))


def explode_entries_with_marker(
    points: DataFrame, marker: int, *keep_cols: str
) -> DataFrame:
    """Run ``explode_entries`` on sparse points, appending a 1 at the unused index ``marker``.

    Aggregating by feature then also counts the points, even empty ones, without a second scan.
    """
    marked_df = points.withColumns(
        {
            "indices": F.array_append("indices", marker),
            "amounts": F.array_append("amounts", 1.0),
        }
    )
    return explode_entries(marked_df, *keep_cols)


def deduplicate_with_counts(points: DataFrame, width: int) -> DataFrame:
    """Deduplicate dense labelled points, recording each point's row count as ``copies``.

    Encoded records have many duplicates, so one shuffle here shrinks every later training pass.
    Grouping by the elements rather than the array keeps the aggregation in whole-stage codegen.
    """
    feature_cols = [f"_x{j}" for j in range(width)]
    wide_df = points.selectExpr(
        "*", *(f"features[{j}] AS {name}" for j, name in enumerate(feature_cols))
    )
    row_count = F.sum("copies") if "copies" in points.columns else F.count("*")
    deduplicated_df = wide_df.groupBy("label", *feature_cols).agg(
        row_count.alias("copies")
    )
    return deduplicated_df.select(
        "label", F.array(*feature_cols).alias("features"), "copies"
    )


def preview(points: DataFrame, key: str, n: int = 5) -> DataFrame:
    """Return the ``n`` points with the lowest keys, valid or not, with their vector lengths.

    The keys are selected first so that vectors are read only from files that may contain them.
    """
    max_key = points.select(key).orderBy(key).limit(n).agg(F.max(key)).scalar()
    preview_df = points.select(
        key, "label", "features", F.array_size("features").alias("n_features")
    )
    return preview_df.filter(F.col(key) <= max_key).orderBy(key).limit(n)
