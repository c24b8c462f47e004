"""Streaming ingestion jobs that write one row per input line.

These jobs are stateless. Spark's file sink commits a batch's valid and quarantined rows atomically.
"""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from fitloom.functions.scalars import utc_date
from fitloom.operators.linear import LinearModel
from fitloom.operators.logistic import predict_logistic
from fitloom.sources.census import Codebook, encode_census
from fitloom.sources.formats import parse_census_lines, parse_labeled_lines
from fitloom.sources.ingest import PARTITION_COLUMN, LoadedLines, route_lines
from fitloom.streaming.job import StreamJob


class _LineLoader(StreamJob):
    """Appends the ``SCHEMA`` columns of valid lines to a table and quarantines invalid lines."""

    SCHEMA: str

    def __init__(self, spark: SparkSession, job_dir: str) -> None:
        super().__init__(spark, job_dir)
        self._path = f"{job_dir}/lines"
        self._stored = StructType.fromDDL(
            f"{self.SCHEMA}, file_name string, status string, line string, {PARTITION_COLUMN} string"
        )

    def current(self) -> DataFrame:
        return self._table().accepted().drop("file_name")

    def quarantined(self) -> DataFrame:
        """Return the invalid lines seen so far."""
        return self._table().quarantined()

    @abstractmethod
    def _parse(self, lines_df: DataFrame) -> DataFrame:
        """Parse lines, adding ``status`` and the ``SCHEMA`` columns."""

    def _writer(self, source_df: DataFrame) -> DataStreamWriter:
        output_df = route_lines(self._parse(source_df)).select(self._stored.names)
        return (
            output_df.writeStream.format("parquet")
            .partitionBy(PARTITION_COLUMN)
            .option("path", self._path)
        )

    def _table(self) -> LoadedLines:
        return LoadedLines(self.spark.read.schema(self._stored).parquet(self._path))


class LabeledLineLoader(_LineLoader):
    """Loads ``label,f0,f1,...`` lines of a known width as points, with their UTC arrival date."""

    SCHEMA = "line_id bigint, arrival_date date, label double, features array<double>"

    def __init__(self, spark: SparkSession, job_dir: str, width: int) -> None:
        super().__init__(spark, job_dir)
        self._width = width

    def _parse(self, lines_df: DataFrame) -> DataFrame:
        points_df = parse_labeled_lines(lines_df, self._width)
        return points_df.withColumn("arrival_date", utc_date(F.col("arrived_at")))


class IncomeScorer(_LineLoader):
    """Classifies census lines with a logistic model. Resuming with a newer model is allowed."""

    SCHEMA = "line_id bigint, model_id bigint, probability double, prediction double"

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        codebook: Codebook,
        model_id: int,
        model: LinearModel,
    ) -> None:
        super().__init__(spark, job_dir)
        self._codebook = codebook
        self._model_id = model_id
        self._model = model

    def _parse(self, lines_df: DataFrame) -> DataFrame:
        points_df = encode_census(parse_census_lines(lines_df), self._codebook)
        scored_df = predict_logistic(self._model, points_df)
        return scored_df.withColumn("model_id", F.lit(self._model_id).cast("bigint"))
