"""Whitespace handling and number parsing for the text formats."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII whitespace only. Non-breaking spaces and byte order marks are treated as regular characters.
WHITESPACE = " \t\r\n\x0b\f"

# A decimal with optional sign and exponent. A plain cast would also accept "NaN", "1d" and "0x1p3".
# Possessive quantifiers keep matching linear and avoid stack overflows on very long lines.
NUMBER_PATTERN = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+"


def strip_whitespace(text: Column) -> Column:
    """Strip leading and trailing whitespace. ``F.trim`` would leave tabs and line breaks."""
    return F.btrim(text, F.lit(WHITESPACE))


def is_blank(text: Column) -> Column:
    """True for null, empty and whitespace-only text."""
    return text.isNull() | text.rlike(r"\A\s*+\z")


def to_number(text: Column) -> Column:
    """Parse text as a double, allowing surrounding whitespace; return null if it is not numeric."""
    return F.when(text.rlike(rf"\A\s*+{NUMBER_PATTERN}\s*+\z"), text.cast("double"))


def to_numbers(line: Column, separator: str) -> Column:
    """Split a line on ``separator`` into doubles; return null if any field is not numeric."""
    padding = f"[{WHITESPACE.replace(separator, '')}]*+"
    field_pattern = padding + NUMBER_PATTERN + padding
    separator_pattern = re.escape(separator)
    all_numeric = line.rlike(
        rf"\A{field_pattern}(?:{separator_pattern}{field_pattern})*+\z"
    )
    return F.when(all_numeric, F.split(line, separator_pattern).cast("array<double>"))
