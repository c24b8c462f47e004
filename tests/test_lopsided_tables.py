"""Test valid but skewed inputs: a large feature index, thousands of classes, or many duplicates."""

import shutil
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from fitloom.operators import kmeans
from fitloom.operators.tree_fitting import fit_tree
from fitloom.queries import classification, clustering
from fitloom.runtime import frames
from fitloom.sources.tables import SCHEMAS
from tests.support import folders, plain
from tests.support.compare import assert_rows_equal
from tests.support.folders import CENSUS_LINE, START_TIME
from tests.support.points import dense_points, sparse_points


def copy_sample_with_extra_rows(
    sample_dir: str, folder: Path, **extra_rows: list[tuple]
) -> str:
    for name in SCHEMAS:
        source, target = f"{sample_dir}/{name}.parquet", folder / f"{name}.parquet"
        if name in extra_rows:
            rows = [tuple(row.values()) for row in pq.read_table(source).to_pylist()]
            folders.write_file(target, name, rows + extra_rows[name])
        else:
            shutil.copyfile(source, target)
    return str(folder)


@pytest.fixture
def with_far_index(sample_dir, tmp_path):
    """Return a factory that copies the sample data and adds a line with one large feature index.

    The factory returns the data directory, the stored feature indices and their scaled values.
    """

    def make_dataset(index: int):
        x = np.pad(plain.load_scaled_sparse_lines(sample_dir)[0], (0, 1))
        x[-1, -1] = 1
        line = (10**9, "far", START_TIME, f"1 {index}:1")
        data_dir = copy_sample_with_extra_rows(
            sample_dir, tmp_path, sparse_lines=[line]
        )
        return data_dir, [*range(x.shape[1] - 1), index - 1], x * plain.factors(x)

    return make_dataset


@pytest.fixture(scope="module")
def heavy_dir(sample_dir, tmp_path_factory) -> str:
    """Copy the sample data and add hundreds of duplicates of two census records.

    The two records are separable only by a single split threshold at a rare age.
    """
    lines, records = [], []
    for row_id, dataset in enumerate(["train"] * 1000 + ["test"] * 500, 10**9):
        fields = CENSUS_LINE.split(",")
        fields[0], fields[14] = ("88", "<=50K") if row_id % 2 else ("89", ">50K")
        lines.append((row_id, dataset, "heavy", START_TIME, ",".join(fields)))
        parsed = [
            float(value) if i in (0, 4, 12) else value for i, value in enumerate(fields)
        ]
        records.append((row_id, dataset, *parsed, START_TIME))
    folder = tmp_path_factory.mktemp("heavy")
    return copy_sample_with_extra_rows(
        sample_dir, folder, census_lines=lines, census_records=records
    )


def test_mixture_with_large_feature_index(spark, with_far_index):
    data_dir, indices, x = with_far_index(916)
    df = clustering.mixture_clustering_study(spark, data_dir)
    assert (
        df.count() == df.select("component", "i", "j").distinct().count() == 5 * 916**2
    )
    is_fitted = df.i.isin(indices) & df.j.isin(indices)
    assert df.filter(~is_fitted & (df.cov_ij != 0)).isEmpty()
    assert df.filter(~df.i.isin(indices) & (df.mean_i != 0)).isEmpty()

    values = np.reshape(
        [row[3:6] for row in sorted(df.filter(is_fitted).collect())], (5, 11, 11, 3)
    )
    weights = values[:, 0, 0, 0]
    means = values[:, :, 0, 1]
    covariances = values[..., 2]
    second_moments = np.tensordot(
        weights, covariances + means[:, :, None] * means[:, None], 1
    )
    np.testing.assert_allclose(weights @ means, x.mean(axis=0), atol=1e-8)
    np.testing.assert_allclose(second_moments, x.T @ x / len(x), atol=1e-6)


def test_elbow_with_large_feature_index(spark, with_far_index):
    data_dir, indices, x = with_far_index(3814)
    rows = clustering.kmeans_elbow_study(spark, data_dir).collect()
    assert len(rows) == 10
    for row in rows:
        centres = np.reshape(row.centres, (row.k, 3814))
        assert not np.delete(centres, indices, axis=1).any()
        assert row.wssse == pytest.approx(
            plain.nearest(x, centres[:, indices])[1].sum()
        )
        assert row.wssse <= 1.05 * plain.median_kmeans_cost(x, row.k)


def test_label_profile_with_large_feature_index(spark, with_far_index):
    data_dir, indices, x = with_far_index(90_000)
    profile = clustering.cluster_label_profile(spark, data_dir)
    rows = sorted(profile.groupBy("cluster_id", "centre").sum("n_points").collect())
    centres = np.reshape([row.centre for row in rows], (5, 90_000))
    cluster_ids, squared_distances = plain.nearest(x, centres[:, indices])
    assert not np.delete(centres, indices, axis=1).any()
    assert [row[2] for row in rows] == np.bincount(cluster_ids).tolist()
    assert squared_distances.sum() <= 1.05 * plain.median_kmeans_cost(x, 5)


def test_kmeans_result_is_unchanged_when_restarts_span_multiple_passes(
    spark, monkeypatch
):
    points = sparse_points(spark, np.random.default_rng(0).random((100, 4)))
    restarts = kmeans.RestartConfig(runs=3, max_iter=2)
    unbatched = kmeans.fit_kmeans(points, 4, "id", 3, restarts)
    monkeypatch.setattr(frames, "MAX_MODEL_VALUES", 24)
    batched = kmeans.fit_kmeans(points, 4, "id", 3, restarts)
    np.testing.assert_allclose(batched.centres, unbatched.centres)


def test_naive_bayes_with_three_thousand_classes(spark, tmp_path):
    points = [
        (
            key,
            float(key % 3000),
            sorted({key % 3000 % 1000, 1000 + key % 3000 // 3}),
            [3.0, 2.0],
        )
        for key in range(12_000)
    ]
    data_dir = folders.write_folder(tmp_path, {"sparse_points": points})
    x = np.zeros((len(points), 2000))
    y = np.array([point[1] for point in points])
    for key, _, indices, values in points:
        x[key, indices] = values
    train, _, test = plain.split(plain.hash_to_unit_interval(range(len(points))))
    confusion_counts = Counter(
        zip(y[test], plain.predict_naive_bayes(x[train], y[train], x[test]))
    )
    expected = [(*label_pair, n) for label_pair, n in confusion_counts.items()]
    assert_rows_equal(classification.sparse_bayes_study(spark, data_dir), expected)


def test_trees_on_records_stay_within_error_tolerance_with_many_duplicates(
    spark, heavy_dir
):
    (x, y), (x_test, y_test) = (
        plain.census(heavy_dir, name) for name in ("train", "test")
    )
    for row in sorted(classification.tree_depth_sweep(spark, heavy_dir).collect()):
        y_pred = plain.tree_predictions(x, y, np.vstack([x, x_test]), row.max_depth)
        assert row.train_error == pytest.approx(
            (y_pred[: len(y)] != y).mean(), abs=0.03
        )
        assert row.test_error == pytest.approx(
            (y_pred[len(y) :] != y_test).mean(), abs=0.03
        )
    leaves = (
        classification.tree_fit_nodes(spark, heavy_dir)
        .filter("feature IS NULL")
        .collect()
    )
    n_misclassified = sum(
        min(leaf.n_ones, leaf.n_rows - leaf.n_ones) for leaf in leaves
    )
    assert n_misclassified / len(y) == pytest.approx(
        (y_pred[: len(y)] != y).mean(), abs=0.02
    )


@pytest.mark.parametrize("folder", ["sample_dir", "heavy_dir"])
def test_trees_on_raw_lines_approximate_exhaustive_tree_error(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    (x, y), (x_test, y_test) = (
        plain.census_lines(data_dir, name) for name in ("train", "test")
    )
    expected = pytest.approx(
        (plain.tree_predictions(x, y, x_test, 10) != y_test).mean(), abs=0.03
    )
    assert (
        classification.income_tree_study(spark, data_dir).first().error_rate == expected
    )
    comparison = classification.income_classifier_comparison(spark, data_dir)
    assert comparison.filter("model_name = 'tree'").first().error_rate == expected


def test_tree_splits_between_two_adjacent_high_weight_points(spark):
    x = np.random.default_rng(0).random((50_000, 2))
    x[:2] = [[0.5, 0.5], [0.5 + 1e-9, 0.5]]
    points = dense_points(spark, x, np.arange(len(x)) == 1)
    weighted = points.selectExpr("*", "if(id < 2, 20000, 1) AS copies")
    assert fit_tree(weighted, 2, max_depth=2).nodes[1][:2] == (0, 0.5)
