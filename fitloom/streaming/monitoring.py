"""Streaming jobs that maintain metrics on incoming points and predictions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from fitloom.functions.scalars import is_finite, utc_date
from fitloom.operators.evaluation import get_latest_predictions
from fitloom.operators.features import filter_finite_labels
from fitloom.operators.statistics import feature_statistics, label_histogram
from fitloom.streaming.batch_tables import BatchTable, MergeOnReadTable
from fitloom.streaming.job import StreamJob
from fitloom.streaming.ledger import SeenKeyStore

_MAX_ID_RANGES = 32


class LabelCounts(StreamJob):
    """Counts points per UTC arrival date and label. Each batch writes only the updated counts."""

    def __init__(self, spark: SparkSession, job_dir: str) -> None:
        super().__init__(spark, job_dir)
        schema = "arrival_date date, label double, n_rows bigint"
        self._counts = MergeOnReadTable(
            spark, f"{job_dir}/counts", schema, self._newest
        )

    def current(self) -> DataFrame:
        return self._counts.read()

    def _writer(self, source_df: DataFrame) -> DataStreamWriter:
        counts_df = label_histogram(
            source_df, utc_date(F.col("arrived_at")).alias("arrival_date")
        )
        return counts_df.writeStream.outputMode("update").foreachBatch(
            self._counts.upsert
        )

    @staticmethod
    def _newest(counts_df: DataFrame) -> DataFrame:
        """Return the latest count per key, which is the maximum because counts only increase."""
        return counts_df.groupBy("arrival_date", "label").agg(
            F.max("n_rows").alias("n_rows")
        )


class FeatureStatistics(StreamJob):
    """Tracks per-feature mean, standard deviation and label correlation for valid dense points."""

    def __init__(self, spark: SparkSession, job_dir: str) -> None:
        super().__init__(spark, job_dir)
        schema = "feature int, n_rows bigint, mean double, std double, r double, selected boolean"
        self._statistics = BatchTable(spark, f"{job_dir}/statistics", schema)

    def current(self) -> DataFrame:
        return self._statistics.latest()

    def _writer(self, source_df: DataFrame) -> DataStreamWriter:
        writer = feature_statistics(source_df).writeStream.outputMode("complete")
        return writer.foreachBatch(self._statistics.write)


class LatestPredictions(StreamJob):
    """Maintains the latest prediction per model and track, regardless of arrival order."""

    def __init__(self, spark: SparkSession, job_dir: str) -> None:
        super().__init__(spark, job_dir)
        schema = (
            "model_name string, track_id bigint, entry_id bigint, prediction double, "
            "scored_at timestamp"
        )
        self._latest = MergeOnReadTable(
            spark, f"{job_dir}/latest", schema, self._newest
        )

    def current(self) -> DataFrame:
        return self._latest.read()

    def _writer(self, source_df: DataFrame) -> DataStreamWriter:
        return source_df.writeStream.foreachBatch(
            lambda batch_df, batch_id: self._latest.upsert(
                self._newest(batch_df), batch_id
            )
        )

    @staticmethod
    def _newest(entries_df: DataFrame) -> DataFrame:
        return get_latest_predictions(entries_df, "track_id")


class DailyError(StreamJob):
    """Tracks mean squared error per model and UTC scoring date over deduplicated log entries.

    Duplicates can arrive arbitrarily late, so entry ids never expire. They are stored in Parquet
    rather than executor state, which would outgrow memory and send all duplicates of an entry to
    one task. Each batch reads only the stored ids for its dates and the labels for its track id
    ranges.
    """

    def __init__(self, spark: SparkSession, job_dir: str, tracks_df: DataFrame) -> None:
        super().__init__(spark, job_dir)
        self._labels = filter_finite_labels(tracks_df).select("track_id", "label")
        key_ddl = "model_name string, scored_date date"
        schema = f"entry_id bigint, {key_ddl}, track_id bigint, prediction double"
        self._ledger = SeenKeyStore(
            spark, f"{job_dir}/ledger", schema, "entry_id", "scored_date"
        )
        self._totals = MergeOnReadTable(
            spark,
            f"{job_dir}/totals",
            f"{key_ddl}, n_entries bigint, squares double",
            self._add_up,
        )

    def current(self) -> DataFrame:
        mse = F.col("squares") / F.col("n_entries")
        return (
            self._totals.read()
            .withColumns({"mse": mse, "rmse": F.sqrt(mse)})
            .drop("squares")
        )

    def _writer(self, source_df: DataFrame) -> DataStreamWriter:
        valid_df = source_df.filter(
            F.col("track_id").isNotNull() & is_finite(F.col("prediction"))
        )
        scored_date = utc_date(F.col("scored_at")).alias("scored_date")
        entries_df = valid_df.select(
            "entry_id", "model_name", scored_date, "track_id", "prediction"
        )
        return entries_df.writeStream.foreachBatch(self._process)

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._totals.upsert(
            self._errors(self._ledger.admit(batch_df, batch_id)), batch_id
        )

    def _errors(self, entries_df: DataFrame) -> DataFrame:
        """Sum squared errors, pre-aggregating entries per track to avoid join skew."""
        per_track_df = entries_df.groupBy("track_id", "model_name", "scored_date").agg(
            F.count("*").alias("n_entries"),
            F.avg("prediction").alias("mean"),
            F.var_pop("prediction").alias("variance"),
        )
        bias = F.col("mean") - F.col("label")
        sse = F.col("n_entries") * (F.col("variance") + bias * bias)
        labels_df = self._labels.filter(_build_key_range_filter(entries_df, "track_id"))
        return self._add_up(
            per_track_df.join(labels_df, "track_id").withColumn("squares", sse)
        )

    @staticmethod
    def _add_up(totals_df: DataFrame) -> DataFrame:
        return totals_df.groupBy("model_name", "scored_date").agg(
            F.sum("n_entries").alias("n_entries"), F.sum("squares").alias("squares")
        )


def _build_key_range_filter(df: DataFrame, key: str) -> Column:
    """Build a predicate of a few ranges covering every ``key`` value, so scans can skip files."""
    min_key, max_key = df.agg(F.min(key), F.max(key)).first()
    if min_key is None:
        return F.lit(False)
    bucket = F.shiftright(key, ((max_key - min_key) // _MAX_ID_RANGES).bit_length())
    ranges = df.groupBy(bucket).agg(F.min(key), F.max(key)).collect()
    return F.expr(
        " OR ".join(f"{key} BETWEEN {low} AND {high}" for _, low, high in ranges)
    )
