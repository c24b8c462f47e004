"""Numeric encoding of categorical features and class labels."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from fitloom.functions.literals import constant
from fitloom.functions.text import strip_whitespace


class CategoryMapping(NamedTuple):
    """Fixed ordinal encoding for a field: 1-based category codes, or ``other_code`` if unknown.

    Models treat codes as magnitudes, so codes must not be learned from the input data.
    """

    categories: tuple[str, ...]
    other_code: int


def lookup_category_code(value: Column, mapping: CategoryMapping) -> Column:
    """Return the 1-based index of the first exact match in ``mapping``, or null if not found."""
    categories = mapping.categories
    codes = {
        category: categories.index(category) + 1
        for category in categories
        if category is not None
    }
    return F.try_element_at(constant(codes, "map<string, int>"), value)


def encode_categories(value: Column, mapping: CategoryMapping) -> Column:
    """Return the category code, falling back to ``other_code`` for unknown and null values."""
    return F.coalesce(lookup_category_code(value, mapping), F.lit(mapping.other_code))


def encode_binary_label(text: Column, positive_label: str) -> Column:
    """Return 1 if the trimmed text equals ``positive_label``, null for null, and 0 otherwise."""
    return (strip_whitespace(text) == positive_label).cast("double")
