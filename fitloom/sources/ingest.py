"""Write parsed lines to a table, with valid rows and invalid lines in separate partitions.

A single write populates every partition, so raw text is read and parsed once. Each partition is a
directory, ``part=<name>``, that can also be read independently.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.errors import InvalidLineError
from fitloom.runtime.workspace import write_table
from fitloom.sources.formats import is_ok

PARTITION_COLUMN = "part"
ACCEPTED = "accepted"
QUARANTINE = "quarantine"


@dataclass(frozen=True)
class LoadedLines:
    """A stored table with one row per input line."""

    rows: DataFrame

    def accepted(self, partition: str | None = None) -> DataFrame:
        """Return the valid typed rows, optionally from a single partition such as ``train``."""
        predicate = (
            F.col(PARTITION_COLUMN) == partition
            if partition
            else F.col(PARTITION_COLUMN) != QUARANTINE
        )
        return self.rows.filter(predicate).drop(PARTITION_COLUMN, "status", "line")

    def quarantined(self) -> DataFrame:
        """Return the invalid lines with their file name, rejection reason and full raw text."""
        invalid_df = self.rows.filter(F.col(PARTITION_COLUMN) == QUARANTINE)
        return invalid_df.select("line_id", "file_name", "status", "line")


def dataset_partition() -> Column:
    """Map ``dataset`` to a partition. Unknown values go to ``other`` to avoid arbitrary paths."""
    dataset = F.col("dataset")
    return F.when(dataset.isin("train", "test"), dataset).otherwise("other")


def route_lines(parsed_df: DataFrame) -> DataFrame:
    """Assign each parsed line to a partition, keeping the raw text only for invalid lines."""
    valid_partition = (
        dataset_partition() if "dataset" in parsed_df.columns else F.lit(ACCEPTED)
    )
    return parsed_df.withColumns(
        {
            "line": F.when(~is_ok(), F.col("line")),
            PARTITION_COLUMN: F.when(is_ok(), valid_partition).otherwise(QUARANTINE),
        }
    )


def load_lines(parsed_df: DataFrame, path: str) -> LoadedLines:
    """Write parsed lines to a new table, quarantining the invalid ones."""
    return LoadedLines(write_table(route_lines(parsed_df), path, PARTITION_COLUMN))


def require_valid(parsed_df: DataFrame) -> DataFrame:
    """Return the lines if all are valid, or raise ``InvalidLineError`` on the first invalid one."""
    invalid_df = parsed_df.filter(~is_ok()).select("file_name", "line_id", "status")
    if first_invalid := invalid_df.orderBy("line_id").first():
        up_to_first_invalid = (F.col("file_name") == first_invalid.file_name) & (
            F.col("line_id") <= first_invalid.line_id
        )
        raise InvalidLineError(
            first_invalid.file_name,
            parsed_df.filter(up_to_first_invalid).count(),
            first_invalid.status,
        )
    return parsed_df


def validation_report(
    parsed_tables: Mapping[str, DataFrame], strict: bool = False
) -> DataFrame:
    """Count total and invalid lines per table and file. If ``strict``, raise on an invalid line."""

    def summarize_table(table_name: str, parsed_df: DataFrame) -> DataFrame:
        checked_df = require_valid(parsed_df) if strict else parsed_df
        flagged_df = checked_df.select(
            "file_name", F.when(~is_ok(), F.col("line_id")).alias("invalid")
        )
        return flagged_df.groupBy(
            F.lit(table_name).alias("table_name"), "file_name"
        ).agg(
            F.count("*").alias("n_lines"),
            F.count("invalid").alias("n_invalid"),
            F.min("invalid").alias("first_invalid_line_id"),
        )

    report_df = reduce(
        DataFrame.unionByName,
        (summarize_table(*item) for item in parsed_tables.items()),
    )
    return report_df.withColumn("loadable", F.col("n_invalid") == 0)
