"""Tests for code paths specific to large or skewed tables, and for query plan efficiency."""

from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from fitloom.errors import FitloomError, ModelTooLargeError
from fitloom.operators import kmeans, logistic
from fitloom.operators.moments import total_moments
from fitloom.queries import (
    classification,
    classification_sql,
    clustering,
    evaluation,
    inputs,
    preparation,
    statistics,
)
from fitloom.runtime import passes
from fitloom.runtime.frames import MAX_MODEL_VALUES, collect_model_rows
from fitloom.runtime.joins import lookup_join
from fitloom.runtime.training_set import TrainingSet, training_set
from fitloom.runtime.workspace import make_unique_path, get_shared_dir
from tests.support.compare import assert_matches_sql, assert_rows_equal
from tests.support.points import dense_points


@pytest.fixture
def plan_of(capsys):
    def get_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_plan


@pytest.fixture
def passes_made(monkeypatch):
    """Return a list that records one entry per pass over the cached training set."""
    calls, original_fold = [], TrainingSet.fold
    monkeypatch.setattr(
        TrainingSet, "fold", lambda *args: calls.append(1) or original_fold(*args)
    )
    return calls


def test_tree_aggregation_merges_partition_summaries(spark, monkeypatch):
    monkeypatch.setattr(passes, "FAN_IN", 3)
    data = np.random.default_rng(0).normal(size=(40, 4))
    moments = total_moments(
        dense_points(spark, data[:, :3], data[:, 3]).repartition(30, "id"), 3
    )
    assert moments.count == 40
    np.testing.assert_allclose(moments.scatter, np.cov(data.T) * 39)


def test_training_set_splits_large_partition_and_restores_session_state(spark):
    points = spark.range(200_000, numPartitions=1).selectExpr(
        "array(double(id)) AS features"
    )
    batch_size = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    with training_set(points, 1) as train:
        assert (
            spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == batch_size
        )
        assert train.partitions > 1 or spark.sparkContext.defaultParallelism == 1
        assert train.fold(lambda block: block.features.sum()) == sum(range(200_000))
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == batch_size


def test_fit_preserves_caller_cache(spark):
    points = dense_points(spark, [[1.0], [2.0]]).select("features").persist()
    kmeans.refine_centres(points, np.zeros((1, 1)))
    assert points.storageLevel.useMemory
    points.unpersist()


def test_cached_points_are_recomputed_after_executor_loss(spark, awkward_dir):
    points = inputs.filter_labelled_points(
        inputs.census_points(spark, awkward_dir), "train"
    )
    jsc = spark.sparkContext._jsc
    with logistic.cached_points(points, 11) as train:
        before = logistic.cached_moments(train)
        for rdd_id in jsc.getPersistentRDDs():
            jsc.sc().env().blockManager().master().removeRdd(rdd_id, True)
        executor_id = jsc.sc().env().executorId()
        jsc.sc().env().mapOutputTracker().removeOutputsOnExecutor(executor_id)
        after = logistic.cached_moments(train)
    assert after.count == before.count == points.count()
    np.testing.assert_allclose(after.scatter, before.scatter)


def test_kmeans_initialization_is_independent_of_partitioning(spark):
    points = dense_points(spark, np.random.default_rng(0).random((300, 3)))
    restarts = kmeans.RestartConfig(runs=2, max_iter=2)
    single_fit, multi_fit = (
        kmeans.fit_kmeans(points.repartition(n), 3, "id", 6, restarts) for n in (1, 20)
    )
    np.testing.assert_allclose(single_fit.centres, multi_fit.centres)


def test_k_sweep_takes_at_most_12_passes(spark, sample_dir, passes_made):
    kmeans.sweep_k(inputs.vectors(spark, sample_dir), 8, "line_id", range(2, 21, 2))
    assert len(passes_made) <= 12


def test_100_logistic_iterations_take_at_most_12_passes(spark, sample_dir, passes_made):
    train_df = inputs.filter_labelled_points(
        inputs.census_points(spark, sample_dir), "train"
    )
    fit, _ = logistic.fit_standardized_logistic(train_df, 11)
    assert fit.updates == 100 and len(passes_made) <= 12


@pytest.mark.parametrize("max_rows", [2, 1000])
def test_lookup_join_is_salted_above_broadcast_threshold(spark, plan_of, max_rows):
    skewed_df = spark.range(300).withColumn(
        "key", F.greatest(F.col("id") - 290, F.lit(0))
    )
    lookup_df = spark.range(9).selectExpr("id AS key", "id * 10 AS value")
    joined_df = lookup_join(skewed_df, lookup_df, ["key"], max_rows)
    assert ("_salt" in plan_of(joined_df)) == (max_rows == 2)
    keys = [max(row_id - 290, 0) for row_id in range(299)]
    assert_rows_equal(
        joined_df, [(key, row_id, key * 10) for row_id, key in enumerate(keys)]
    )


def test_running_totals_span_range_partitions(spark, awkward_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    impurities = classification.tree_split_impurities(session, awkward_dir)
    assert len(impurities.inputFiles()) > 1
    assert_matches_sql(
        impurities, classification_sql.TREE_SPLIT_IMPURITIES, awkward_dir
    )


def test_oversized_model_raises_instead_of_truncating(spark):
    assert len(collect_model_rows(spark.range(4), MAX_MODEL_VALUES // 4, "it")) == 4
    with pytest.raises(ModelTooLargeError):
        collect_model_rows(spark.range(5), MAX_MODEL_VALUES // 4, "it")


def test_unique_paths_use_configured_checkpoint_dir(spark):
    assert make_unique_path(spark, "a").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    assert make_unique_path(spark, "a") != make_unique_path(spark, "a")


def test_shared_dir_has_no_local_fallback_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(FitloomError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_label_histogram_uses_column_pruning_and_predicate_pushdown(
    spark, sample_dir, plan_of
):
    plan = plan_of(statistics.label_histogram(spark, sample_dir))
    assert "ReadSchema: struct<label:double>" in plan
    assert "GreaterThanOrEqual(label" in plan and "partial_count" in plan


def test_largest_residuals_applies_limit_before_shuffle(spark, sample_dir, plan_of):
    plan = plan_of(evaluation.largest_residuals(spark, sample_dir))
    assert "row_number(), 20, Partial" in plan and "partial_max" in plan
    assert "ReadSchema: struct<track_id:bigint,label:double>" in plan


@pytest.mark.parametrize(
    "query",
    [
        preparation.census_normalized_points,
        preparation.scale_unit_variance,
        preparation.scale_sparse_points,
        preparation.standardize_features,
        classification.bayes_score,
        clustering.mixture_assign,
    ],
)
def test_applying_model_requires_no_shuffle_or_join(spark, sample_dir, plan_of, query):
    plan = plan_of(query(spark, sample_dir))
    assert "Exchange" not in plan and "Join" not in plan


def test_downstream_filters_do_not_duplicate_line_parsing(spark, sample_dir, plan_of):
    points = inputs.vectors(spark, sample_dir).filter("features[0] > 1 AND line_id > 7")
    plan = plan_of(points)
    assert plan.count("split(") == 1
    assert "GreaterThan(line_id,7)" in plan
