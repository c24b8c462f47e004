"""Streaming jobs that train models incrementally.

Each batch reads the last published model, updates it with a distributed pass over the new rows, and
publishes the result under its batch id. The published rows hold all the state the next batch needs.
"""

from abc import abstractmethod
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from fitloom.operators import logistic
from fitloom.operators.bayes import BAYES_SCHEMA, BayesModel
from fitloom.operators.kmeans import assign_clusters
from fitloom.operators.linear import LinearModel, fit_ridge
from fitloom.operators.moments import Moments, total_moments
from fitloom.operators.statistics import class_totals
from fitloom.runtime.frames import create_local_frame, persisted
from fitloom.sources.census import CENSUS_WIDTH, FIELDS, Codebook, encode_census
from fitloom.sources.formats import (
    is_ok,
    parse_census_lines,
    parse_vector_lines,
    valid_lines,
)
from fitloom.sources.stored import StoredClusters
from fitloom.streaming.batch_tables import BatchTable
from fitloom.streaming.job import StreamJob

_LINEAR_SCHEMA = (
    "weights array<double>, intercept double, n_rows bigint, mean array<double>, "
    "scatter array<array<double>>"
)


class _Learner(StreamJob):
    """Publishes a model table with ``SCHEMA`` after every batch; ``models`` holds all versions."""

    SCHEMA: str

    def __init__(self, spark: SparkSession, job_dir: str) -> None:
        super().__init__(spark, job_dir)
        self.models = BatchTable(spark, f"{job_dir}/models", self.SCHEMA)

    @abstractmethod
    def _learn(self, previous_df: DataFrame, points_df: DataFrame) -> DataFrame:
        """Compute the next model table from the previous one (initially empty) and valid points."""

    def _writer(self, source_df: DataFrame) -> DataStreamWriter:
        return source_df.writeStream.foreachBatch(self._process)

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.models.has(batch_id):
            previous_df = self.models.read([batch_id - 1] if batch_id else [])
            self.models.write(self._learn(previous_df, batch_df), batch_id)


class _LineLearner(_Learner):
    """A learner that parses raw lines and quarantines the invalid ones."""

    def __init__(self, spark: SparkSession, job_dir: str) -> None:
        super().__init__(spark, job_dir)
        schema = "line_id bigint, file_name string, status string, line string"
        self._quarantine = BatchTable(spark, f"{job_dir}/quarantine", schema)

    def quarantined(self) -> DataFrame:
        """Return the invalid lines seen so far."""
        return self._quarantine.read()

    @abstractmethod
    def _parse(self, lines_df: DataFrame) -> DataFrame:
        """Parse lines into points, adding a ``status`` column."""

    def _training_points(self, parsed_df: DataFrame) -> DataFrame:
        return valid_lines(parsed_df)

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = self._parse(batch_df).withColumn(
            "line", F.when(~is_ok(), F.col("line"))
        )
        with persisted(parsed_df):
            invalid_df = parsed_df.filter(~is_ok()).select(
                "line_id", "file_name", "status", "line"
            )
            self._quarantine.write(invalid_df, batch_id)
            super()._process(self._training_points(parsed_df), batch_id)


class _CensusLearner(_LineLearner):
    """A learner that validates all census lines and trains only on the ``train`` dataset."""

    def __init__(self, spark: SparkSession, job_dir: str, codebook: Codebook) -> None:
        super().__init__(spark, job_dir)
        self._codebook = codebook

    def _parse(self, lines_df: DataFrame) -> DataFrame:
        return encode_census(parse_census_lines(lines_df), self._codebook).drop(*FIELDS)

    def _training_points(self, parsed_df: DataFrame) -> DataFrame:
        return valid_lines(parsed_df).filter(F.col("dataset") == "train")


class RidgeLearner(_Learner):
    """Maintains the exact ridge regression solution over all valid dense points seen so far."""

    SCHEMA = _LINEAR_SCHEMA

    def __init__(
        self, spark: SparkSession, job_dir: str, width: int, reg: float = 0.1
    ) -> None:
        super().__init__(spark, job_dir)
        self._width = width
        self._reg = reg

    def current(self) -> DataFrame:
        return _explode_coefficients(self.models.latest())

    def _learn(self, previous_df: DataFrame, points_df: DataFrame) -> DataFrame:
        moments = _merge_stored_moments(
            total_moments(points_df, self._width), previous_df.first()
        )
        row = _linear_model_to_row(fit_ridge(moments, self._reg).model, moments)
        return create_local_frame(self.spark, [row], self.SCHEMA)


class BayesLearner(_CensusLearner):
    """Maintains a naive Bayes model equivalent to a batch fit on all training lines seen so far."""

    SCHEMA = BAYES_SCHEMA

    def current(self) -> DataFrame:
        return BayesModel.from_totals(self.models.latest(), CENSUS_WIDTH).to_frame(
            self.spark
        )

    def _learn(self, previous_df: DataFrame, points_df: DataFrame) -> DataFrame:
        batch_totals_df = class_totals(points_df, CENSUS_WIDTH)
        totals_df = batch_totals_df.unionByName(
            previous_df.select(batch_totals_df.columns)
        )
        return BayesModel.from_totals(totals_df, CENSUS_WIDTH).class_frame(self.spark)


class LogisticLearner(_CensusLearner):
    """Trains logistic regression online, taking a few gradient steps on each new batch only.

    For stability, features are standardized with running statistics over all training lines. The
    step size keeps decaying across batches. Published weights apply to unscaled features.
    """

    SCHEMA = f"{_LINEAR_SCHEMA}, n_steps bigint"

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        codebook: Codebook,
        steps_per_batch: int = 10,
    ) -> None:
        super().__init__(spark, job_dir, codebook)
        self._descent = replace(
            logistic.STANDARDIZED_DESCENT, iterations=steps_per_batch, step=2.0
        )

    def current(self) -> DataFrame:
        return _explode_coefficients(self.models.latest(), "n_steps")

    def _learn(self, previous_df: DataFrame, points_df: DataFrame) -> DataFrame:
        model = LinearModel.of(self._descent.start(CENSUS_WIDTH))
        n_steps = 0
        if state := previous_df.first():
            model = LinearModel(np.array(state.weights), state.intercept)
            n_steps = state.n_steps
        with logistic.cached_points(points_df, CENSUS_WIDTH) as batch:
            batch_moments = logistic.cached_moments(batch)
            moments = _merge_stored_moments(batch_moments, state)
            if batch.n_rows:
                scaler = moments.scaler()
                gradient = logistic.standardized_gradient(
                    batch, batch_moments, scaler, self._descent
                )
                initial_coefficients = model.in_standard_units(scaler).coefficients
                iterates = self._descent.path(
                    gradient, initial_coefficients, done=n_steps
                )
                model, n_steps = LinearModel.of(iterates[-1]).in_raw_units(
                    scaler
                ), n_steps + len(iterates)
        row = (*_linear_model_to_row(model, moments), n_steps)
        return create_local_frame(self.spark, [row], self.SCHEMA)


class KMeansLearner(_LineLearner):
    """Sequential k-means: each centre is the running mean of all vectors ever assigned to it."""

    SCHEMA = "cluster_id bigint, centre array<double>, n_points bigint, n_total bigint"

    def __init__(
        self, spark: SparkSession, job_dir: str, starts: StoredClusters
    ) -> None:
        super().__init__(spark, job_dir)
        self._starts = starts
        self._width = starts.mixture.width

    def current(self) -> DataFrame:
        coordinates = F.posexplode("centre").alias("feature", "coordinate")
        return self.models.latest().select(
            "cluster_id", coordinates, "n_points", "n_total"
        )

    def _parse(self, lines_df: DataFrame) -> DataFrame:
        return parse_vector_lines(lines_df, self._width)

    def _learn(self, previous_df: DataFrame, points_df: DataFrame) -> DataFrame:
        ids, centres = self._starts.ids, self._starts.mixture.means.copy()
        sizes = [0] * len(ids)
        if state := sorted(previous_df.collect()):
            ids, sizes = [row.cluster_id for row in state], [
                row.n_points for row in state
            ]
            centres = np.array([row.centre for row in state])
        assigned_df = assign_clusters(points_df, centres, range(len(ids)))
        batch_totals_df = class_totals(
            assigned_df.withColumnRenamed("cluster_id", "label"), self._width
        )
        for index, n_new, batch_sum in batch_totals_df.collect():
            previous_sum = sizes[index] * centres[index]
            sizes[index] += n_new
            centres[index] = (previous_sum + batch_sum) / sizes[index]
        rows = [(*cluster, sum(sizes)) for cluster in zip(ids, centres, sizes)]
        return create_local_frame(self.spark, rows, self.SCHEMA)


def _linear_model_to_row(model: LinearModel, moments: Moments) -> tuple:
    return (
        model.weights,
        model.intercept,
        moments.count,
        moments.mean,
        list(moments.scatter),
    )


def _merge_stored_moments(batch_moments: Moments, row: Row | None) -> Moments:
    if row is None:
        return batch_moments
    return Moments.combined(
        [Moments(row.n_rows, np.array(row.mean), np.array(row.scatter)), batch_moments]
    )


def _explode_coefficients(model_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per coefficient, intercept last, or no rows if the model has seen no data."""
    terms = F.posexplode(F.array_append("weights", F.col("intercept"))).alias(
        "term", "coefficient"
    )
    return model_df.filter(F.col("n_rows") > 0).select(terms, "n_rows", *extra_columns)
