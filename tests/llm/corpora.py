"""Small synthetic corpora for the tests."""

import random
import re
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Column names that the operators also use internally.
CONFLICTING_COLUMNS = (
    "row_key",
    "row_no",
    "kept",
    "size",
    "copies",
    "digest",
    "key",
    "count",
    "x",
    "c0",
)

_SYLLABLES = "ka lo mi nu pe ra si to vu zé an el ir on ut tha".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate lines of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ".\n"], [20, 1, 1])[0] for word in words
    ).strip()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_document_rows(texts: Iterable[str | None], first_id: int = 0) -> list[tuple]:
    return [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts, first_id)]


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, empty and long texts, duplicate rows and IDs."""
    return [
        (9001, None, "en", "web"),
        (9002, "", "en", "web"),
        (9003, " \t\r\n\v\f", "en", "web"),
        (9004, "one", None, "web"),
        (9005, generate_text(9005, 40), None, None),
        (9006, generate_text(9006, 60), "en", None),
        (9007, generate_text(9007, 50), "en", "web"),
        (9007, generate_text(9007, 50), "en", "web"),
        (9007, generate_text(9008, 50), "en", "web"),
        (None, generate_text(9009, 50), "en", "web"),
        (None, generate_text(9006, 60), "en", "web"),
        (None, None, None, None),
        (
            -5,
            "naïve 漢字 🙂 no break \x00 \x85 " + generate_text(9010, 30),
            "zh",
            "wiki",
        ),
        (9011, generate_text(9011, 40_000), "en", "books"),
    ]


def documents(spark: SparkSession, rows: list[tuple], partitions: int = 3) -> DataFrame:
    """Build a documents DataFrame with extra columns that expose name collisions."""
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    docs_df = spark.createDataFrame(table).repartition(partitions)
    return docs_df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the selected columns as a multiset of tuples."""
    return Counter(map(tuple, df.select(*columns).collect()))


def by_id(row: tuple) -> tuple:
    """Return a sort key that orders rows by ID, nulls last."""
    return row[0] is None, row[0] or 0
