"""Column expressions for documents. Words are delimited by ASCII whitespace."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# By default, to_json truncates timestamps to millisecond precision.
_FULL_PRECISION_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def remove_whitespace(text: Column) -> Column:
    # Literal replacements operate on the UTF-8 bytes, which is faster than a single regex.
    for char in WHITESPACE:
        text = F.replace(text, F.lit(char))
    return text


def row_key(*columns: Column | str) -> Column:
    """Build a non-null join key: ``doc_id`` plus a hash to disambiguate duplicate or null ids."""
    hash_inputs = [expr for column in columns for expr in (column, F.isnull(column))]
    # Cast to the exact type the key has in a stored table, so a join can reuse a shuffle on it.
    key = F.struct("doc_id", F.xxhash64(*hash_inputs)).cast(
        "struct<doc_id: long, hash: long>"
    )
    return key.alias("row_key")


def full_row_key() -> Column:
    """Build a ``row_key`` from all columns, so that only identical rows share a key."""
    return row_key(
        "text",
        F.to_json(F.struct("*").dropFields("text"), _FULL_PRECISION_TIMESTAMP_OPTIONS),
    )


def doc_id_sort_key() -> Column:
    """Build a deterministic sort key from ``row_key`` that orders by ``doc_id``, nulls last."""
    return F.struct(F.isnull("row_key.doc_id").alias("no_id"), "row_key")


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` references it in a loop."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def prefix_scan(items: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array (Hillis-Steele). ``combine`` must be associative."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return F.transform(
            acc,
            lambda item, i: F.when(i < stride, item).otherwise(
                combine(acc[i - stride], item)
            ),
        )

    def scan(array: Column) -> Column:
        levels = F.sequence(F.lit(0), F.floor(F.log2(F.size(array) - 0.5)))
        return F.when(F.size(array) < 2, array).otherwise(
            F.aggregate(levels, array, scan_step)
        )

    return let(items, scan)
