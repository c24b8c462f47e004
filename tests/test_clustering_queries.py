"""Test clustering against NumPy references (stored initialization) or invariants (random initialization)."""

import numpy as np
import pytest

from fitloom.queries import clustering, streams
from tests.support import folders, plain
from tests.support.compare import assert_rows_equal


def assert_good_clustering(rows, x, k):
    """Assert that rows describe k clusters, largest first, with cost at most 5% above the median run."""
    clusters, sq_distances = plain.nearest(x, [row.centre for row in rows])
    sizes = [row.n_points for row in rows]
    assert [(row.cluster_id, row.n_total) for row in rows] == [
        (j, len(x)) for j in range(k)
    ]
    assert (
        sizes
        == np.bincount(clusters, minlength=k).tolist()
        == sorted(sizes, reverse=True)
    )
    assert [row.wssse for row in rows] == pytest.approx(
        np.bincount(clusters, sq_distances, k), abs=1e-5
    )
    assert sq_distances.sum() <= 1.05 * plain.median_kmeans_cost(x, k)


def assert_mixture_preserves_moments(x, weights, means, covariances):
    mean = weights @ means
    offsets = means - mean
    total_covariance = np.tensordot(
        weights, covariances + offsets[:, :, None] * offsets[:, None], 1
    )
    assert weights.min() >= 0 and weights.sum() == pytest.approx(1)
    assert np.array_equal(covariances, covariances.mT)
    assert np.linalg.eigvalsh(covariances).min() > -1e-9
    np.testing.assert_allclose(mean, x.mean(axis=0), atol=1e-8)
    np.testing.assert_allclose(total_covariance, np.cov(x.T, bias=True), atol=2e-6)


def test_kmeans_from_starts(spark, any_dir):
    x, _ = plain.vectors(any_dir)
    ids, _, initial_centres, _ = plain.cluster_starts(any_dir)
    centres = plain.run_lloyd_iterations(x, initial_centres)
    clusters, sq_distances = plain.nearest(x, centres)
    expected = [
        (
            ids[cluster],
            j,
            value,
            (clusters == cluster).sum(),
            sq_distances[clusters == cluster].sum(),
        )
        for (cluster, j), value in np.ndenumerate(centres)
    ]
    assert_rows_equal(clustering.kmeans_from_starts(spark, any_dir), expected)


def test_single_micro_batch_matches_one_kmeans_iteration(spark, any_dir):
    x, _ = plain.vectors(any_dir)
    ids, _, initial_centres, _ = plain.cluster_starts(any_dir)
    clusters, _ = plain.nearest(x, initial_centres)
    expected = [
        (ids[cluster], j, value, (clusters == cluster).sum(), len(x))
        for (cluster, j), value in np.ndenumerate(
            plain.run_lloyd_iterations(x, initial_centres, iterations=1)
        )
    ]
    assert_rows_equal(streams.stream_kmeans_update(spark, any_dir), expected)


def test_vector_study_clusters_and_assignments(spark, data_dir, tmp_path):
    x, line_ids = plain.vectors(data_dir)
    rows = sorted(
        clustering.vector_kmeans_study(spark, data_dir, str(tmp_path)).collect()
    )
    assert_good_clustering(rows, x, 5)
    clusters, sq_distances = plain.nearest(x, [row.centre for row in rows])
    assert [row.sum_distance for row in rows] == pytest.approx(
        np.bincount(clusters, sq_distances**0.5)
    )
    assignments_df = spark.read.parquet(str(tmp_path / "assignments"))
    assert_rows_equal(assignments_df, zip(line_ids, clusters, sq_distances**0.5))


def test_sparse_kmeans(spark, data_dir):
    x, *_ = plain.sparse_points(data_dir)
    rows = sorted(clustering.sparse_kmeans(spark, data_dir).collect())
    assert_good_clustering(rows, x * plain.factors(x), 5)


def test_elbow_costs_match_centres_and_meet_median_baseline(spark, data_dir):
    x, _ = plain.load_scaled_sparse_lines(data_dir)
    rows = sorted(clustering.kmeans_elbow_study(spark, data_dir).collect())
    assert [(row.k, row.n_points) for row in rows] == [
        (k, len(x)) for k in range(2, 21, 2)
    ]
    for row in rows:
        _, sq_distances = plain.nearest(x, np.reshape(row.centres, (row.k, -1)))
        assert (row.sum_distance, row.wssse) == pytest.approx(
            ((sq_distances**0.5).sum(), sq_distances.sum())
        )
        assert row.wssse <= 1.05 * plain.median_kmeans_cost(x, row.k)


def test_elbow_costs_meet_median_baseline_with_duplicates_and_outliers(spark, tmp_path):
    lines = folders.edge_case_tables()["sparse_lines"] + [
        (0, "far", folders.START_TIME, "1 2:1e7 40:1")
    ]
    data_dir = folders.write_folder(tmp_path, {"sparse_lines": lines})
    x, _ = plain.load_scaled_sparse_lines(data_dir)
    for row in clustering.kmeans_elbow_study(spark, data_dir).collect():
        assert row.wssse <= 1.05 * plain.median_kmeans_cost(x, row.k)


def test_label_profile_lists_every_cluster_for_every_label(spark, data_dir):
    x, labels = plain.load_scaled_sparse_lines(data_dir)
    profile_df = clustering.cluster_label_profile(spark, data_dir)
    centres = dict(profile_df.select("cluster_id", "centre").collect())
    clusters, sq_distances = plain.nearest(x, [centres[j] for j in range(5)])
    assert (np.diff(np.bincount(clusters)) <= 0).all()
    assert sq_distances.sum() <= 1.05 * plain.median_kmeans_cost(x, 5)
    expected = [
        (
            j,
            label,
            centre,
            (clusters[labels == label] == j).sum(),
            (labels == label).sum(),
        )
        for j, centre in centres.items()
        for label in np.unique(labels)
    ]
    assert_rows_equal(profile_df, expected)


def test_mixture_assignment_handles_extreme_outliers(spark, any_dir):
    x, line_ids = plain.vectors(any_dir)
    ids, *mixture = plain.cluster_starts(any_dir)
    responsibilities, log_density = plain.posteriors(x, *mixture)
    expected = zip(
        line_ids,
        ids[responsibilities.argmax(axis=0)],
        responsibilities.max(axis=0),
        log_density,
    )
    assert_rows_equal(clustering.mixture_assign(spark, any_dir), expected)


def test_mixture_from_starts(spark, data_dir):
    x, _ = plain.vectors(data_dir)
    ids, *mixture = plain.cluster_starts(data_dir)
    prev_log_likelihood = -np.inf
    for _ in range(1000):
        log_likelihood, mixture = plain.em_step(x, *mixture)
        if abs(log_likelihood - prev_log_likelihood) <= 0.001:
            break
        prev_log_likelihood = log_likelihood
    weights, means, covariances = mixture
    expected = [
        (ids[component], i, j, weights[component], means[component, i], value)
        for (component, i, j), value in np.ndenumerate(covariances)
    ]
    assert_rows_equal(
        clustering.mixture_from_starts(spark, data_dir), expected, rel=1e-6
    )


def test_mixture_study_has_higher_likelihood_than_single_gaussian(spark, data_dir):
    x, _ = plain.load_scaled_sparse_lines(data_dir)
    n_features = x.shape[1]
    covariance_reg = 1e-6 * np.eye(x.shape[1])
    rows = sorted(clustering.mixture_clustering_study(spark, data_dir).collect())
    assert [row[:3] for row in rows] == list(np.ndindex(5, n_features, n_features))
    assert {row.n_points for row in rows} == {len(x)}
    params = np.reshape([row[3:6] for row in rows], (5, n_features, n_features, 3))
    weights = params[:, 0, 0, 0]
    means = params[:, :, 0, 1]
    covariances = params[..., 2]

    assert (np.diff(weights) <= 0).all()
    assert_mixture_preserves_moments(x, weights, means, covariances)
    _, baseline_log_density = plain.posteriors(
        x, [1.0], [x.mean(axis=0)], [np.cov(x.T, bias=True) + covariance_reg]
    )
    assert (
        plain.posteriors(x, weights, means, covariances + covariance_reg)[1].sum()
        > baseline_log_density.sum()
    )


def test_component_sweep_converges_and_selects_lowest_bic(spark, data_dir):
    x, _ = plain.vectors(data_dir)
    rows = sorted(clustering.mixture_k_sweep(spark, data_dir).collect())
    assert [(row.k, row.n_points) for row in rows] == [(k, len(x)) for k in range(1, 9)]
    for row in rows:
        means = np.reshape(row.means, (-1, 8))
        covariances = np.reshape(row.covariances, (-1, 8, 8))
        mixture = np.array(row.weights), means, covariances
        assert_mixture_preserves_moments(x, *mixture)
        log_likelihood, updated_mixture = plain.em_step(x, *mixture)
        assert row.log_likelihood == pytest.approx(log_likelihood, rel=1e-7)
        assert plain.em_step(x, *updated_mixture)[0] - log_likelihood < 0.002
        assert row.bic == pytest.approx(
            (45 * row.k - 1) * np.log(len(x)) - 2 * log_likelihood
        )
        assert row.is_best == (row is min(rows, key=lambda candidate: candidate.bic))
        assert row.k == 1 or row.log_likelihood > rows[0].log_likelihood
