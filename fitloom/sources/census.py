"""The census record schema and its encoding as a labeled point."""

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.functions.encoding import (
    CategoryMapping,
    encode_binary_label,
    encode_categories,
)
from fitloom.functions.scalars import is_non_negative
from fitloom.functions.text import strip_whitespace
from fitloom.operators.features import assemble_features

FIELDS = (
    "age",
    "workclass",
    "fnlwgt",
    "education",
    "education_num",
    "marital_status",
    "occupation",
    "relationship",
    "race",
    "sex",
    "capital_gain",
    "capital_loss",
    "hours_per_week",
    "native_country",
    "income",
)
NUMERIC_FIELDS = ("age", "education_num", "hours_per_week")
FEATURE_FIELDS = tuple(
    name
    for name in FIELDS
    if name not in ("fnlwgt", "capital_gain", "capital_loss", "income")
)
CENSUS_WIDTH = len(FEATURE_FIELDS)
CENSUS_SCHEMA = ", ".join(
    f"{name} {'double' if name in NUMERIC_FIELDS else 'string'}" for name in FIELDS
)

LOW_INCOME = "<=50K"

Codebook = Mapping[str, CategoryMapping]

# Standard category mappings: each field's categories in code order, then its fallback code.
STANDARD_CODEBOOK: Codebook = {
    "workclass": CategoryMapping(
        ("Private", "Self-emp-not-inc", "Local-gov", "?", "State-gov", "Self-emp-inc"),
        7,
    ),
    "education": CategoryMapping(
        ("HS-grad", "Some-college", "Bachelors", "Masters", "Assoc-voc", "11th"), 7
    ),
    "marital_status": CategoryMapping(
        (
            "Married-civ-spouse",
            "Never-married",
            "Divorced",
            "Separated",
            "Widowed",
            "Married-spouse-absent",
        ),
        7,
    ),
    "occupation": CategoryMapping(
        (
            "Prof-specialty",
            "Craft-repair",
            "Exec-managerial",
            "Adm-clerical",
            "Sales",
            "Other-service",
        ),
        7,
    ),
    "relationship": CategoryMapping(
        ("Husband", "Not-in-family", "Own-child", "Unmarried", "Wife"), 6
    ),
    "race": CategoryMapping(
        ("White", "Black", "Asian-Pac-Islander", "Amer-Indian-Eskimo"), 5
    ),
    "sex": CategoryMapping(("Male",), 0),
    "native_country": CategoryMapping(
        ("United-States", "Mexico", "?", "Philippines", "Germany", "Canada"), 7
    ),
}


def has_valid_numbers() -> Column:
    """Check that age, years of education and weekly hours are all finite and non-negative."""
    return reduce(and_, (is_non_negative(F.col(name)) for name in NUMERIC_FIELDS))


def income_label() -> Column:
    """Encode income as 1 for low income, 0 for any other string, or null if unknown."""
    return encode_binary_label(F.col("income"), LOW_INCOME)


def encode_census(df: DataFrame, codebook: Codebook = STANDARD_CODEBOOK) -> DataFrame:
    """Add ``label`` and the eleven ``features`` that all income classifiers share."""
    features = [
        (
            F.col(name)
            if name in NUMERIC_FIELDS
            else encode_categories(F.col(name), codebook[name])
        )
        for name in FEATURE_FIELDS
    ]
    return assemble_features(df, features, income_label())


def normalize_census(df: DataFrame) -> DataFrame:
    """Remove common export artifacts: whitespace around fields and a trailing period on income.

    Otherwise, the whitespace maps every category to its fallback code, and the period causes
    low incomes to be labeled as high.
    """
    categorical_cols = [name for name in FEATURE_FIELDS if name not in NUMERIC_FIELDS]
    cleaned = {name: strip_whitespace(F.col(name)) for name in categorical_cols}
    cleaned["income"] = F.regexp_replace(
        strip_whitespace(F.col("income")), r"(?<=\S)\.\z", ""
    )
    return df.withColumns(cleaned)
