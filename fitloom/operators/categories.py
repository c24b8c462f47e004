"""Per-field profiling of encoded categorical columns."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.functions.encoding import (
    CategoryMapping,
    encode_categories,
    lookup_category_code,
)
from fitloom.functions.literals import constant


def category_coverage(
    records: DataFrame, codebook: Mapping[str, CategoryMapping]
) -> DataFrame:
    """Return the code, catch-all flag, record count and share for each field and raw value.

    All fields are counted in one scan, and codes are looked up per distinct value afterwards.
    """
    field = F.col("field_name")
    category = F.col("category")
    counts_df = (
        records.unpivot([], list(codebook), "field_name", "category")
        .groupBy(field, category)
        .agg(F.count("*").alias("n_records"))
    )
    mapped_code = F.coalesce(
        *(
            F.when(field == name, lookup_category_code(category, mapping))
            for name, mapping in codebook.items()
        )
    )
    other_codes = {name: mapping.other_code for name, mapping in codebook.items()}
    total_count = records.agg(F.count("*")).scalar()
    return counts_df.select(
        field,
        category,
        F.coalesce(mapped_code, constant(other_codes, "map<string, int>")[field]).alias(
            "code"
        ),
        mapped_code.isNull().alias("is_catch_all"),
        "n_records",
        (F.col("n_records") / total_count).alias("share"),
    )


def category_codes(codebook: Mapping[str, CategoryMapping]) -> Column:
    """Encode categories as a compact ``codes`` array, which is cheaper to shuffle than strings."""
    codes = (
        encode_categories(F.col(name), mapping) for name, mapping in codebook.items()
    )
    return F.array(*codes).alias("codes")


def explode_category_codes(
    df: DataFrame, codebook: Mapping[str, CategoryMapping]
) -> DataFrame:
    """Explode the array from ``category_codes`` into rows of ``field_name`` and ``code``."""
    pairs = F.arrays_zip(constant(list(codebook), "array<string>"), "codes")
    return df.select("*", F.inline(pairs).alias("field_name", "code")).drop("codes")
