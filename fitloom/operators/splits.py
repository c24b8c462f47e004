"""Deterministic train/validation/test splits and cross-validation folds."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.functions.literals import constant
from fitloom.functions.scalars import unit_hash
from fitloom.runtime.frames import with_column_evaluated_once

SPLITS = ("train", "validation", "test")
SPLIT_WEIGHTS = (0.8, 0.1, 0.1)
SEED = 42


def assign_split_index(
    key_col: str, weights: Sequence[float] = SPLIT_WEIGHTS, seed: int = SEED
) -> Column:
    """Hash each row's key to an index into ``SPLITS``. Split sizes are therefore approximate."""
    if len(weights) != len(SPLITS) or min(weights) < 0 or not sum(weights) > 0:
        raise ValueError(
            f"expected three weights, none negative and not all 0; got {weights}"
        )
    train_frac, validation_frac, _ = (weight / sum(weights) for weight in weights)
    key_hash = unit_hash(F.col(key_col), seed)
    return (key_hash >= train_frac).cast("int") + (
        key_hash >= train_frac + validation_frac
    ).cast("int")


def assign_fold_index(key_col: str, n_folds: int, seed: int = SEED) -> Column:
    """Hash each row's key to a zero-based cross-validation fold index."""
    return F.floor(unit_hash(F.col(key_col), seed) * n_folds).cast("int")


def split_dataset(
    df: DataFrame,
    key_col: str,
    weights: Sequence[float] = SPLIT_WEIGHTS,
    seed: int = SEED,
) -> DataFrame:
    """Add a ``split`` column that assigns each row to exactly one of ``SPLITS``."""
    split_names = constant(SPLITS, "array<string>")
    return with_column_evaluated_once(
        df, "split", split_names[assign_split_index(key_col, weights, seed)]
    )


def split_counts(df: DataFrame) -> DataFrame:
    """Return the row count and fraction per ``split``, including empty ones, plus a ``total``."""
    counts = {name: F.count_if(F.col("split") == name) for name in SPLITS} | {
        "total": F.count("*")
    }
    wide_df = df.agg(
        *(count.alias(name) for name, count in counts.items()), F.count("*").alias("n")
    )
    return wide_df.unpivot("n", list(counts), "split", "n_rows").select(
        "split", "n_rows", F.try_divide("n_rows", "n").alias("share")
    )
