"""Parsers for the four supported line formats.

Each parser takes a batch or streaming DataFrame with a ``line`` column and keeps every row. It adds
a ``status`` column containing ``ok`` or the rejection reason, and typed columns that are null for
invalid lines. Malformed input never causes a parser to fail.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.functions.scalars import is_finite
from fitloom.functions.text import NUMBER_PATTERN, is_blank, to_number, to_numbers
from fitloom.functions.vectors import all_finite, is_sparse_vector
from fitloom.operators.features import round_features
from fitloom.runtime.frames import with_column_evaluated_once
from fitloom.sources.census import FIELDS, NUMERIC_FIELDS

OK = "ok"
FEATURE_DIGITS = 4
MAX_SPARSE_WIDTH = 2**31 - 1

_WIDTH_INFERENCE_SAMPLE_IDS = 1000


def is_ok() -> Column:
    """Check whether a line was parsed successfully."""
    return F.col("status") == OK


def valid_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the successfully parsed rows, without the ``status`` and ``line`` columns."""
    return parsed_df.filter(is_ok()).drop("status", "line")


def parse_labeled_lines(lines: DataFrame, width: int) -> DataFrame:
    """Parse ``label,f0,f1,...`` into ``label`` and ``width`` ``features`` rounded to four decimals.

    Invalid lines get the status ``blank``, ``not_number`` or ``wrong_width``.
    """
    parsed_df = _parse_numbers(lines, ",", width + 1).withColumns(
        {"label": F.col("numbers")[0], "features": F.slice("numbers", 2, width)}
    )
    return round_features(parsed_df.drop("numbers"), FEATURE_DIGITS)


def parse_vector_lines(lines: DataFrame, width: int) -> DataFrame:
    """Parse ``width`` numbers separated by single spaces into ``features``.

    Invalid lines get the status ``blank``, ``not_number`` or ``wrong_width``.
    """
    return _parse_numbers(lines, " ", width).withColumnRenamed("numbers", "features")


def parse_census_lines(lines: DataFrame) -> DataFrame:
    """Parse unquoted comma-separated census records into 15 fields, ignoring any extra fields.

    String fields are preserved verbatim. Invalid lines get the status ``blank``, ``too_short`` or
    ``bad_number``.
    """
    fields = F.col("fields")
    numbers = F.col("numbers")
    split_df = with_column_evaluated_once(
        lines, "fields", F.split("line", ",", len(FIELDS) + 1)
    )
    values = F.array(
        *(to_number(F.get(fields, FIELDS.index(name))) for name in NUMERIC_FIELDS)
    )
    has_all_fields = F.size(fields) >= len(FIELDS)
    status = (
        F.when(has_all_fields & all_finite(numbers) & (F.array_min(numbers) >= 0), OK)
        .when(has_all_fields, "bad_number")
        .when(is_blank(F.col("line")), "blank")
        .otherwise("too_short")
    )
    typed_cols = {name: fields[i] for i, name in enumerate(FIELDS)}
    typed_cols |= {name: numbers[i] for i, name in enumerate(NUMERIC_FIELDS)}
    parsed_df = _with_status(
        with_column_evaluated_once(split_df, "numbers", values), status, typed_cols
    )
    return parsed_df.drop("fields", "numbers")


def parse_sparse_lines(lines: DataFrame) -> DataFrame:
    """Parse LibSVM text, ``label index:value ...``, into ``label``, ``indices`` and ``amounts``.

    Input indices are 1-based and must be ascending; ``indices`` is 0-based. Invalid lines get the
    status ``blank`` or ``malformed``.
    """
    line = F.col("line")
    raw_indices = F.regexp_extract_all(line, F.lit(r"\s(\d++):")).try_cast("array<int>")
    point = F.struct(
        F.regexp_extract(line, r"\S++", 0).cast("double").alias("label"),
        F.transform(raw_indices, lambda index: index - 1).alias("indices"),
        F.regexp_extract_all(line, F.lit(r":(\S++)"))
        .cast("array<double>")
        .alias("amounts"),
    )
    matches_format = line.rlike(
        rf"\A\s*+{NUMBER_PATTERN}(?:\s++\d++:{NUMBER_PATTERN})*+\s*+\z"
    )
    typed_cols = {
        name: F.col(f"point.{name}") for name in ("label", "indices", "amounts")
    }
    is_valid = is_finite(typed_cols["label"]) & is_sparse_vector(
        typed_cols["indices"], typed_cols["amounts"], MAX_SPARSE_WIDTH
    )
    status = F.when(is_valid, OK).when(is_blank(line), "blank").otherwise("malformed")
    parsed_df = with_column_evaluated_once(
        lines, "point", F.when(matches_format, point)
    )
    return _with_status(parsed_df, status, typed_cols).drop("point")


def infer_labeled_width(lines: DataFrame) -> int:
    """Infer the feature count from the first numeric line with a label and at least one feature."""
    return _infer_field_count(lines, ",", at_least=2) - 1


def infer_vector_width(lines: DataFrame) -> int:
    """Infer the vector width from the first line of space-separated numbers."""
    return _infer_field_count(lines, " ", at_least=1)


def _infer_field_count(lines: DataFrame, separator: str, at_least: int) -> int:
    """Return the field count of the first numeric line with enough fields, else ``at_least``.

    The lowest line IDs almost always contain a match, so the rest are parsed only as a fallback.
    """
    parsed_df = with_column_evaluated_once(
        lines, "numbers", to_numbers(F.col("line"), separator)
    )
    valid_df = parsed_df.filter(
        all_finite(F.col("numbers")) & (F.size("numbers") >= at_least)
    )
    in_sample = F.col("line_id") <= _WIDTH_INFERENCE_SAMPLE_IDS
    for candidates in (valid_df.filter(in_sample), valid_df.filter(~in_sample)):
        if n_fields := candidates.agg(F.min_by(F.size("numbers"), "line_id")).first()[
            0
        ]:
            return n_fields
    return at_least


def _parse_numbers(lines: DataFrame, separator: str, n_fields: int) -> DataFrame:
    numbers = F.col("_numbers")
    is_numeric = all_finite(numbers)
    status = (
        F.when(is_numeric & (F.size(numbers) == n_fields), OK)
        .when(is_numeric, "wrong_width")
        .when(is_blank(F.col("line")), "blank")
        .otherwise("not_number")
    )
    parsed_df = with_column_evaluated_once(
        lines, "_numbers", to_numbers(F.col("line"), separator)
    )
    return _with_status(parsed_df, status, {"numbers": numbers}).drop("_numbers")


def _with_status(
    lines: DataFrame, status: Column, typed_cols: dict[str, Column]
) -> DataFrame:
    is_valid = is_ok()
    return with_column_evaluated_once(lines, "status", status).withColumns(
        {name: F.when(is_valid, value) for name, value in typed_cols.items()}
    )
