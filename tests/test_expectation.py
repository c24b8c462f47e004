import numpy as np

from fitloom.operators import expectation
from fitloom.operators.mixture import Mixture
from fitloom.operators.mixture_fitting import (
    VARIANCE_FLOOR,
    ConvergenceCriteria,
    refine_mixture,
)
from fitloom.runtime import passes
from fitloom.runtime.training_set import training_set
from tests.support import plain
from tests.support.points import dense_points


def test_centred_and_expanded_expectations_match_at_large_offset(spark):
    rng = np.random.default_rng(0)
    means = 1e6 + 3 * rng.normal(size=(3, 4))
    factors = rng.normal(size=(3, 4, 4))
    x = np.vstack([mean + rng.normal(size=(3000, 4)) for mean in means])
    gmm = Mixture(np.array([0.5, 0.3, 0.2]), means, factors @ factors.mT + np.eye(4))
    mixtures = [gmm, Mixture(np.ones(1), means[:1], np.eye(4)[None])]
    origin = x.mean(axis=0)
    assert all(expectation.is_expansion_stable(mixture, origin) for mixture in mixtures)
    assert not expectation.is_expansion_stable(gmm, np.zeros(4))

    with training_set(dense_points(spark, x, np.zeros(len(x))), 4) as train:
        centred = expectation.centred_expectations(train, mixtures)
        expanded = expectation.expanded_expectations(train, mixtures, origin)
    for (loglik, stats), (expanded_loglik, expanded_stats) in zip(
        centred, expanded, strict=True
    ):
        np.testing.assert_allclose(expanded_loglik, loglik, rtol=1e-12)
        for moments, expanded_moments in zip(
            zip(*stats), zip(*expanded_stats), strict=True
        ):
            np.testing.assert_allclose(expanded_moments, moments, rtol=1e-8, atol=1e-5)


def test_em_step_preserves_precision_for_distant_low_variance_component(spark):
    rng = np.random.default_rng(1)
    near = rng.normal(size=(500, 2))
    far = 1e7 + 0.01 * rng.normal(size=(50, 2))
    points = dense_points(spark, np.vstack([near, far]), np.zeros(550))
    means = np.array([[0.0, 0.0], [60.0, 60.0]])
    initial = Mixture(np.full(2, 0.5), means, np.stack([np.eye(2)] * 2))
    assert expectation.is_expansion_stable(initial, initial.weights @ initial.means)

    fitted = refine_mixture(points, initial, ConvergenceCriteria(max_iter=1))
    expected = np.cov(far.T, bias=True) + VARIANCE_FLOOR * np.eye(2)
    np.testing.assert_allclose(fitted.covariances[1], expected, atol=1e-9)


def test_em_runs_at_most_one_task_per_core_and_unpersists_cache(spark):
    sc = spark.sparkContext
    cores = sc.defaultParallelism
    tracker = sc.statusTracker()
    x = np.random.default_rng(2).normal(size=(700, 2))
    points = dense_points(spark, x, np.zeros(len(x))).repartition(3 * cores, "id")
    expected = np.full(2, 0.5), x[:2], np.stack([np.eye(2)] * 2)
    cached_rdd_ids = set(sc._jsc.getPersistentRDDs())

    fitted = refine_mixture(points, Mixture(*expected), ConvergenceCriteria(max_iter=2))
    last_job = tracker.getJobInfo(max(tracker.getJobIdsForGroup()))
    assert (
        max(tracker.getStageInfo(stage).numTasks for stage in last_job.stageIds)
        <= cores
    )
    assert set(sc._jsc.getPersistentRDDs()) <= cached_rdd_ids
    for _ in range(2):
        _, expected = plain.em_step(x, *expected)
    for actual, reference in zip(
        (fitted.weights, fitted.means, fitted.covariances), expected
    ):
        np.testing.assert_allclose(actual, reference, atol=1e-5)


def test_tree_aggregation_handles_empty_partitions(spark, monkeypatch):
    monkeypatch.setattr(passes, "FAN_IN", 3)
    assert (
        passes.aggregate_rdd(
            spark.sparkContext.parallelize(range(7), 12), np.square, np.add
        )
        == 91
    )
    assert (
        passes.aggregate_rdd(spark.sparkContext.parallelize([], 2), np.square, np.add)
        is None
    )
