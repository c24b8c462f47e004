"""Base class for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


class StreamJob(ABC):
    """A streaming query and the directory that holds its checkpoint and output."""

    def __init__(self, spark: SparkSession, job_dir: str) -> None:
        self.spark = spark
        self.folder = job_dir

    def start(self, source_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume with a trigger interval such as ``"1 minute"``, else ``availableNow``."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self._writer(source_df).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        return writer.trigger(**trigger).start()

    def catch_up(self, source_df: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run, and return the result."""
        self.start(source_df).awaitTermination()
        return self.current()

    @abstractmethod
    def current(self) -> DataFrame:
        """Return the result as of the last completed batch. Any session may read it at any time."""

    @abstractmethod
    def _writer(self, source_df: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and configure its sink."""
