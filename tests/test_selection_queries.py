"""Tests for model selection queries against NumPy reference implementations."""

from itertools import product

import numpy as np
import pytest

from fitloom.operators import onehot
from fitloom.plans.income_selection import score_lines
from fitloom.queries import classification, clustering, inputs_sql, regression
from fitloom.sources.census import NUMERIC_FIELDS, STANDARD_CODEBOOK
from fitloom.sources.tables import read_table
from tests.support import plain
from tests.support.compare import assert_rows_equal, collect_rows, run_sql


def test_tree_tuning_errors_match_exported_rules(spark, data_dir, tmp_path):
    x, y, hashes = plain.load_census_lines_with_hashes(data_dir, "train")
    is_train = hashes < 0.8
    splits = (
        (x[is_train], y[is_train]),
        (x[~is_train], y[~is_train]),
        plain.census_lines(data_dir, "test"),
    )
    rows = sorted(
        classification.income_tree_tuning(spark, data_dir, str(tmp_path)).collect()
    )
    assert [row[:3] for row in rows] == list(
        product(["entropy", "gini"], [5, 10], [8, 32])
    )
    for row in rows:
        leaves = [rule.split(" => ") for rule in row.rules]
        assert row.n_fit == is_train.sum()
        assert (
            max(conditions.count(" and ") for conditions, _ in leaves) < row.max_depth
        )
        for (points, y_true), error in zip(splits, row[5:8]):
            leaf_masks = np.array(
                [plain.evaluate_rule(conditions, points) for conditions, _ in leaves]
            )
            assert (leaf_masks.sum(axis=0) == 1).all()
            y_pred = [float(label) for _, label in leaves] @ leaf_masks
            assert error == pytest.approx((y_pred != y_true).mean())
        impurity = getattr(plain, row.impurity)
        reference_errors = (
            plain.tree_predictions(*splits[0], x[is_train], row.max_depth, impurity)
            != y[is_train]
        )
        assert abs(row.fit_error - reference_errors.mean()) <= (
            0.04 if row.max_bins == 8 else 0.02
        )
    best = min(rows, key=lambda row: row.held_out_error)
    assert [row for row in rows if row.is_best] == [best]
    assert_rows_equal(spark.read.parquet(str(tmp_path / "best_rules")), zip(best.rules))


def test_model_selection_matches_reference_and_saves_best_model(
    spark, awkward_dir, tmp_path
):
    x, y, hashes = plain.load_census_lines_with_hashes(awkward_dir, "train")
    x_test, y_test = plain.census_lines(awkward_dir, "test")
    candidates = [
        *product(["bayes"], [1, 0.01, 100]),
        *product(["logistic"], [0.01, 1e-5, 1]),
    ]

    def fit_predict(algorithm, hyperparam, is_train, x_eval):
        if algorithm == "bayes":
            return plain.predict_naive_bayes(
                x[is_train], y[is_train], x_eval, hyperparam
            )
        w = plain.descent(
            plain.z_scores(x[is_train]),
            y[is_train],
            100,
            1.0,
            hyperparam,
            plain.sigmoid,
        )[-1]
        return 1.0 * (
            plain.add_intercept_column(plain.z_scores(x_eval, like=x[is_train])) @ w > 0
        )

    folds = [np.floor(5 * hashes) == fold for fold in range(5)]
    n_errors = [
        sum((fit_predict(*c, ~f, x[f]) != y[f]).sum() for f in folds)
        for c in candidates
    ]
    best_idx = np.argmin(n_errors)
    y_pred = fit_predict(*candidates[best_idx], hashes >= 0, x_test)
    test_error = (y_pred != y_test).mean()
    assert_rows_equal(
        classification.income_model_selection(spark, awkward_dir, str(tmp_path)),
        [
            (
                i,
                *c,
                len(y),
                n_errors[i],
                i == best_idx,
                test_error if i == best_idx else None,
            )
            for i, c in enumerate(candidates)
        ],
    )
    lines = read_table(spark, awkward_dir, "census_lines").where("dataset = 'test'")
    scored_rows = sorted(score_lines(lines, str(tmp_path)).collect())
    assert [row.prediction for row in scored_rows] == y_pred.tolist()


@pytest.mark.parametrize(
    ("folder", "coupled_terms"), [("sample_dir", 256), ("awkward_dir", 40)]
)
def test_onehot_fit_converges_to_optimum(
    spark, request, monkeypatch, folder, coupled_terms
):
    monkeypatch.setattr(onehot, "_COUPLED_TERMS", coupled_terms)
    data_dir = request.getfixturevalue(folder)
    whitespace = " \t\n\v\f\r"
    lines = run_sql(
        f"FROM {inputs_sql.CENSUS_LINES} WHERE status = 'ok'", data_dir
    ).to_pandas()
    y = lines["income"].str.strip(whitespace).isin(["<=50K", "<=50K."]).to_numpy()
    is_train, is_test = (
        (lines["dataset"] == name).to_numpy() for name in ("train", "test")
    )
    columns = {("intercept", None): np.ones(len(y))} | {
        (f, None): lines[f] for f in NUMERIC_FIELDS
    }
    for field in STANDARD_CODEBOOK:
        values = lines[field].str.strip(whitespace)
        columns |= {(field, value): values == value for value in set(values[is_train])}

    rows = classification.income_onehot_study(spark, data_dir).collect()
    assert len(rows) == len(columns) and {row[:2] for row in rows} == set(columns)
    x = np.column_stack([columns[row[:2]] for row in rows]).astype(float)
    w = np.array([row.coefficient for row in rows])
    penalty = 0.01 * np.array([row.field_name != "intercept" for row in rows])
    gradient = (plain.sigmoid(x @ w) - y)[is_train] @ x[
        is_train
    ] / is_train.sum() + penalty * w
    np.testing.assert_allclose(gradient, 0, atol=1e-4)
    objective = (np.logaddexp(0, x @ w) - y * (x @ w))[
        is_train
    ].mean() + penalty @ w**2 / 2
    expected_metrics = (
        is_train.sum(),
        is_test.sum(),
        objective,
        ((x @ w > 0) != y)[is_test].sum(),
    )
    assert all(row[3:] == pytest.approx(expected_metrics) for row in rows)


def test_silhouette_scores_match_pairwise_reference(spark, data_dir, tmp_path):
    x, _ = plain.load_scaled_sparse_lines(data_dir)
    x = x[:, np.ptp(x, axis=0) > 0]
    pairwise_sq_dists = np.array([((x - point) ** 2).sum(axis=1) for point in x])
    rows = sorted(
        clustering.clustering_selection_study(spark, data_dir, str(tmp_path)).collect()
    )
    assert [row[:2] for row in rows] == [
        *product(["kmeans"], range(2, 21, 2)),
        ("mixture", 5),
    ]
    for row in rows:
        centres = np.reshape(row.centres, (row.k, -1))
        if row.method == "kmeans":
            cluster_ids, sq_dists = plain.nearest(x, centres)
            assert sq_dists.sum() <= 1.05 * plain.median_kmeans_cost(x, row.k)
        else:
            covariances = np.reshape(row.covariances, (row.k, x.shape[1], -1))
            cluster_ids = plain.posteriors(x, row.weights, centres, covariances)[
                0
            ].argmax(axis=0)
        is_member = cluster_ids[:, None] == np.unique(cluster_ids)
        mean_dists = (
            pairwise_sq_dists
            @ is_member
            / np.maximum(is_member.sum(axis=0) - is_member, 1)
        )
        a = mean_dists[is_member]
        b = np.where(is_member, np.inf, mean_dists).min(axis=1)
        sizes = np.bincount(cluster_ids, minlength=row.k)
        assert (row.n_points, row.sizes) == (len(x), sizes.tolist())
        scores = (b - a) / np.maximum(a, b) * (sizes[cluster_ids] > 1)
        assert row.silhouette == pytest.approx(scores.mean())
        assert row.is_best == (
            row is max(rows, key=lambda candidate: candidate.silhouette)
        )
        if row.is_best:
            assignments = sorted(
                spark.read.parquet(str(tmp_path / "assignments")).collect()
            )
            assert [
                assignment.cluster_id for assignment in assignments
            ] == cluster_ids.tolist()


def test_backtest_has_no_lookahead_bias(spark, data_dir):
    x, y, _ = plain.load_tracks(data_dir)
    valid_tracks_sql = f"track_points SEMI JOIN {inputs_sql.TRACKS} USING (track_id)"
    sql = f"SELECT arrived_at::DATE FROM {valid_tracks_sql} ORDER BY track_id"
    days = np.ravel(collect_rows(run_sql(sql, data_dir)))
    stale_model = plain.fit_ridge(x[days == min(days)], y[days == min(days)], 0.1)
    expected = [(min(days), (days == min(days)).sum(), 0, None, None, None)]
    for day in np.unique(days)[1:]:
        is_test, is_train = days == day, days < day
        models = (
            plain.fit_ridge(x[is_train], y[is_train], 0.1),
            stale_model,
            [0] * 12 + [y[is_train].mean()],
        )
        errors = (plain.mse(x[is_test], y[is_test], w) for w in models)
        expected.append((day, is_test.sum(), is_train.sum(), *errors))
    assert_rows_equal(regression.year_model_backtest(spark, data_dir), expected)
