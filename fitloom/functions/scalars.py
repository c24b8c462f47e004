"""Column expressions for numeric scalars and timestamps."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_MIN_INTEGRAL_MAGNITUDE = 2.0**52
_EXACT_POWERS_OF_TEN = 22


def is_finite(value: Column) -> Column:
    """True unless ``value`` is null, NaN or infinite; never null."""
    return _is_finite_at_least(value, -sys.float_info.max)


def is_non_negative(value: Column) -> Column:
    """True if ``value`` is finite and at least zero; never null."""
    return _is_finite_at_least(value, -0.0)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinities with null, since Spark would sort and compare them as numbers."""
    return F.when(is_finite(value), value)


def floor_double(value: Column) -> Column:
    """Return the floor as a double. ``F.floor`` alone would clamp to the bigint range."""
    return F.when(
        F.abs(value) < _MIN_INTEGRAL_MAGNITUDE, F.floor(value).cast("double")
    ).otherwise(value)


def round_decimal(value: Column, digits: int) -> Column:
    """Round a double like ``F.round``: on its shortest decimal form, with ties away from zero.

    ``F.round`` builds a BigDecimal per value. Except near a tie, floating-point arithmetic gives
    the same result several times faster, so only near-ties take the slow path.
    """
    if not 0 <= digits <= _EXACT_POWERS_OF_TEN:
        return F.round(value, digits)
    scaled = value * 10.0**digits
    rounded = F.rint(scaled)
    use_fast_path = (F.abs(scaled - rounded) < 0.499) & (F.abs(scaled) < 1e11)
    return F.when(use_fast_path, rounded / 10.0**digits + 0.0).otherwise(
        F.round(value, digits)
    )


def sigmoid(margin: Column) -> Column:
    """Map a margin to a probability with the logistic function."""
    return 1.0 / (1.0 + F.exp(-margin))


def unit_hash(key: Column, seed: int) -> Column:
    """Hash a key to [0, 1) using the first 32 bits of the MD5 of ``<seed>:<key>``.

    Unlike ``F.rand``, the result is deterministic across repartitioning and task retries, and
    reproducible in other engines.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / 2.0**32


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(timestamp) / _MICROS_PER_DAY).cast("int")
    )


def _is_finite_at_least(value: Column, lower_bound: float) -> Column:
    """Build a range predicate, which allows data skipping based on file statistics.

    NaN already fails the range check. The explicit ``isnan`` prevents pushdown of the negated
    predicate, which would skip files containing NaN because Parquet statistics exclude NaN.
    """
    return (
        value.isNotNull()
        & ~F.isnan(value)
        & value.between(lower_bound, sys.float_info.max)
    )
