"""Test operators on small synthetic datasets, with settings the built-in queries do not use."""

import numpy as np
import pytest
from pyspark.mllib.classification import LogisticRegressionWithSGD, NaiveBayes
from pyspark.mllib.regression import LabeledPoint, LinearRegressionWithSGD

from fitloom.errors import FitloomError
from fitloom.operators import evaluation, kmeans, logistic, statistics
from fitloom.operators.bayes import fit_naive_bayes
from fitloom.operators.descent import GradientDescent
from fitloom.operators.linear import fit_linear, fit_ridge
from fitloom.operators.mixture_fitting import fit_gaussian_mixture
from fitloom.operators.moments import random_batch_moments, total_moments
from fitloom.operators.scaling import Scaler, fit_scaler, fit_sparse_scaler
from fitloom.operators.splits import split_counts, split_dataset
from fitloom.operators.tree import predict_tree
from fitloom.operators.tree_fitting import fit_tree
from fitloom.runtime.frames import create_local_frame
from tests.support import plain
from tests.support.compare import assert_rows_equal
from tests.support.points import dense_points, sparse_points

X = np.array([[1.0, 0.0], [0.0, 1.0], [1.0, 1.0], [2.0, 1.0]])


def as_rdd(spark, x, y):
    return spark.sparkContext.parallelize(list(map(LabeledPoint, y, x)), 1)


@pytest.mark.filterwarnings("ignore:Deprecated in 2.0.0")
@pytest.mark.parametrize(
    ("iterations", "step"), [(1, 0.1), (5, 0.1), (500, 0.5), (500, 1e-5)]
)
def test_linear_gradient_descent_matches_mllib(spark, iterations, step):
    y = [3.0, 4.0, 6.0, 8.0]
    fit = fit_linear(
        total_moments(dense_points(spark, X, y), 2), GradientDescent(iterations, step)
    )
    expected = LinearRegressionWithSGD.train(
        as_rdd(spark, X, y),
        iterations,
        step,
        regParam=0.1,
        regType="l2",
        intercept=True,
    )
    np.testing.assert_allclose(
        fit.model.coefficients, [*expected.weights, expected.intercept]
    )


@pytest.mark.filterwarnings("ignore:Deprecated in 2.0.0")
@pytest.mark.parametrize("as_points", [dense_points, sparse_points])
def test_logistic_gradient_descent_matches_mllib(spark, as_points):
    y = [0.0, 1.0, 1.0, 0.0]
    points = as_points(spark, X, y)
    model = logistic.fit_logistic(
        points, 2, GradientDescent(20, reg=0.01, intercept=False)
    ).model
    expected = LogisticRegressionWithSGD.train(as_rdd(spark, X, y), 20)
    np.testing.assert_allclose(model.coefficients, [*expected.weights, 0.0])
    predictions = logistic.predict_logistic(model, points).select("id", "prediction")
    assert_rows_equal(predictions, enumerate(map(expected.predict, X)))


@pytest.mark.parametrize("as_points", [dense_points, sparse_points])
def test_naive_bayes_matches_mllib(spark, as_points):
    y = [3.0, 7.0, 7.0, 7.0]
    model = fit_naive_bayes(as_points(spark, X, y), 2, smoothing=0.5)
    expected = NaiveBayes.train(as_rdd(spark, X, y), 0.5)
    np.testing.assert_allclose(model.labels, expected.labels)
    np.testing.assert_allclose(model.log_priors, expected.pi)
    np.testing.assert_allclose(model.log_thetas, expected.theta)


def test_naive_bayes_rejects_negative_counts(spark):
    with pytest.raises(ValueError, match="negative"):
        fit_naive_bayes(dense_points(spark, -X), 2)


@pytest.mark.parametrize("look_ahead", [True, False])
def test_logistic_path_matches_reference_with_and_without_look_ahead(spark, look_ahead):
    x = np.random.default_rng(0).normal(3, 2, size=(60, 40))
    y = 1.0 * (x[:, 0] > 3)
    points = dense_points(spark, x, y)
    fit, _ = logistic.fit_standardized_logistic(
        points, 40, GradientDescent(12), look_ahead
    )
    expected = plain.descent(plain.z_scores(x), y, 12, 1.0, 0.1, plain.sigmoid)
    np.testing.assert_allclose(fit.path, expected, rtol=0, atol=1e-11)


@pytest.mark.parametrize("constant", [0.1, 37.7])
def test_logistic_fit_converges_on_separable_points_with_constant_feature(
    spark, constant
):
    rng = np.random.default_rng(0)
    x = np.column_stack([rng.integers(20, size=(900, 2)), np.full(900, constant)])
    y = 1.0 * (x[:, 0] > 12)
    model = logistic.fit_converged_logistic(dense_points(spark, x, y), 3)[0].model
    errors = plain.sigmoid(x @ model.weights + model.intercept) - y
    gradient = np.append(errors @ x / len(y) + 0.01 * model.weights, errors.mean())
    np.testing.assert_allclose(gradient, 0, atol=1e-5)


def test_diverged_fit_returns_null_coefficients_and_mse(spark):
    moments = total_moments(dense_points(spark, X * 1e40, [1, 2, 3, 4]), 2)
    fit = fit_linear(moments, GradientDescent(5))
    assert fit.model.mse(moments) is None
    assert_rows_equal(fit.to_frame(spark), [(term, None, 4) for term in range(3)])


def test_ridge_splits_weight_evenly_across_duplicate_features(spark):
    x = np.random.default_rng(0).normal(size=(50, 1)).repeat(2, axis=1) * 1e6
    fit = fit_ridge(total_moments(dense_points(spark, x, 4 * x[:, 0]), 2), reg=1e-10)
    np.testing.assert_allclose(fit.model.weights, [2, 2])


def test_statistics_are_stable_at_large_offset_and_exact_for_constant_features(spark):
    rng = np.random.default_rng(0)
    x = np.column_stack([rng.integers(100, size=301), np.full(301, 0.1)])
    y = x[:, 0] + rng.integers(100, size=301)
    points = dense_points(spark, x + 1e10, y - 1e10)
    r = np.corrcoef(x[:, 0], y)[0, 1]
    actual = statistics.feature_statistics(points).select("feature", "std", "r")
    assert_rows_equal(actual, [(0, x[:, 0].std(ddof=1), r), (1, 0, None)])
    moments = total_moments(points, 2)
    assert moments.correlations()[0, 2] == pytest.approx(r, rel=1e-7)
    assert not moments.scatter[1].any()


def test_random_batches_are_independent_samples_of_expected_size(spark):
    points = dense_points(spark, np.arange(4000.0)[:, None])
    total, batches = random_batch_moments(points, 1, "id", n_batches=200, fraction=0.1)
    sizes = [batch.count for batch in batches]
    assert total.count == 4000
    assert np.mean(sizes) == pytest.approx(400, rel=0.02)
    assert np.std(sizes) == pytest.approx(np.sqrt(4000 * 0.1 * 0.9), rel=0.2)
    _, resampled = random_batch_moments(
        points.repartition(3), 1, "id", n_batches=200, fraction=0.1
    )
    assert [batch.count for batch in resampled] == sizes


def test_reloaded_scaler_applies_fitted_statistics_to_new_rows(spark):
    fitted = fit_scaler(dense_points(spark, [[1, 5], [2, 5], [3, 5]]))
    scaler = Scaler.from_frame(fitted.to_frame(spark))
    new_points = dense_points(spark, [[4, 9]])
    assert scaler.transform(new_points).first().features == [4, 0]
    assert scaler.transform(new_points, centre=True).first().features == [2, 0]


def test_sparse_scaler_matches_dense_but_rejects_centring(spark):
    x = [[0.1, 0, 3, 0], [0.1, 0, 0, 2], [0.1, 0, 5, 2]]
    points = sparse_points(spark, x)
    scaler = fit_sparse_scaler(points)
    np.testing.assert_allclose(
        scaler.std, fit_scaler(dense_points(spark, x)).std, atol=0
    )
    with pytest.raises(ValueError, match="densify"):
        scaler.transform(points, centre=True)


def test_split_weights_are_relative(spark):
    counts = split_counts(
        split_dataset(spark.range(10_000), "id", weights=(3, 0, 1), seed=5)
    )
    ratios = {row.split: row.share for row in counts.collect()}
    assert ratios == pytest.approx(
        {"train": 0.75, "validation": 0, "test": 0.25, "total": 1}, 0.05
    )
    with pytest.raises(ValueError):
        split_dataset(spark.range(1), "id", weights=(1, -1, 1))


def test_multiclass_tree_on_continuous_features(spark):
    x = np.random.default_rng(0).random((30_000, 4))
    y = np.digitize(x[:, 0] + x[:, 1], [0.7, 1.3])
    points = dense_points(spark, x, y)
    tree = fit_tree(points, 4, classes=3, impurity="entropy", max_depth=8, max_bins=16)
    assert (
        len({node.threshold for node in tree.nodes.values() if node.feature == 0}) <= 15
    )
    assert tree.depth <= 8 and tree.nodes[1].class_counts == tuple(np.bincount(y))
    misclassified = evaluation.filter_predictions(
        predict_tree(tree, points), correct=False
    )
    assert misclassified.count() < 0.06 * len(y)


@pytest.mark.parametrize("as_points", [dense_points, sparse_points])
def test_kmeans_recovers_known_centres(spark, as_points):
    points = as_points(spark, [[0, 0], [0, 4], [100, 0], [100, 4]])
    fit = kmeans.fit_kmeans(points, 2, "id", k=2)
    assert sorted(fit.centres.tolist()) == [[0, 2], [100, 2]]
    assert (fit.wssse.sum(), fit.sum_distance.sum()) == (16, 8)


def test_kmeans_requires_k_distinct_points(spark):
    points = dense_points(spark, [[0.0]] * 5000 + [[-0.0], [1.0], [2.0]])
    assert kmeans.fit_kmeans(points, 1, "id", k=3).sizes.tolist() == [5001, 1, 1]
    assert kmeans.fit_kmeans(points, 1, "id", k=4).sizes.tolist() == []


def test_kmeans_assigns_ties_to_first_centre_at_large_offset(spark):
    points = dense_points(spark, 1e12 + np.array([[0.0], [1.0], [2.0]]))
    fit = kmeans.refine_centres(
        points, 1e12 + np.array([[2.0], [0.0], [0.0], [77.7]]), 0
    )
    assert fit.sizes.tolist() == [2, 1, 0, 0]


def test_mixture_separates_high_dimensional_clusters(spark):
    x = np.random.default_rng(0).normal(size=(900, 64))
    x[:300] += 3
    mixture = fit_gaussian_mixture(dense_points(spark, x), 64, k=2)
    np.testing.assert_allclose(mixture.weights, [2 / 3, 1 / 3])
    np.testing.assert_allclose(
        mixture.means, [x[300:].mean(axis=0), x[:300].mean(axis=0)]
    )


def test_mixture_fails_fast_on_variance_overflow(spark):
    with np.errstate(all="ignore"), pytest.raises(FitloomError, match="overflows"):
        fit_gaussian_mixture(dense_points(spark, [[0], [1], [1e200]]), 1, k=1)


def test_filter_predictions_separates_correct_and_misclassified_rows(spark):
    scored = create_local_frame(
        spark, [(1, 1), (1, 0), (0, 0)], "label double, prediction double"
    )
    assert_rows_equal(
        evaluation.filter_predictions(scored, correct=True), [(1, 1), (0, 0)]
    )
    assert_rows_equal(evaluation.filter_predictions(scored, correct=False), [(1, 0)])
