"""Tests that fitting on empty or single-row input returns well-formed results without failing."""

import pytest

from fitloom.queries import classification, clustering, regression, streams
from tests.support import folders

EMPTY_AND_SINGLE_ROW_CASES = [
    (regression.year_regression_study, 8, 8),
    (regression.scaled_regression_study, 4, 4),
    (regression.year_regression_residuals, 0, 0),
    (regression.year_model_backtest, 0, 1),
    (regression.linear_fit, 0, 13),
    (regression.linear_descent_trace, 0, 191),
    (regression.linear_minibatch_fit, 0, 13),
    (regression.ridge_fit_converged, 0, 13),
    (regression.regression_grid_search, 24, 24),
    (regression.ridge_cross_validation, 20, 20),
    (regression.screened_regression_comparison, 0, 2),
    (regression.predict_missing_years, 0, 0),
    (classification.income_tree_study, 0, 1),
    (classification.income_logistic_study, 0, 1),
    (classification.income_classifier_comparison, 0, 0),
    (classification.sparse_bayes_study, 0, 0),
    (classification.logistic_fit_standardized, 0, 12),
    (classification.logistic_fit_converged, 0, 0),
    (classification.sparse_logistic_fit, 0, 2000),
    (classification.tree_fit_nodes, 0, 1),
    (classification.tree_fit_rules, 0, 1),
    (classification.tree_feature_importance, 55, 55),
    (classification.income_tree_tuning, 0, 8),
    (classification.income_model_selection, 0, 0),
    (classification.income_onehot_study, 0, 0),
    (classification.income_roc_curve, 0, 0),
    (classification.tree_depth_sweep, 0, 10),
    (clustering.mixture_clustering_study, 0, 0),
    (clustering.kmeans_elbow_study, 0, 10),
    (clustering.cluster_label_profile, 0, 0),
    (clustering.clustering_selection_study, 0, 0),
    (clustering.vector_kmeans_study, 0, 0),
    (clustering.sparse_kmeans, 0, 0),
    (clustering.mixture_from_starts, 0, 320),
    (clustering.mixture_k_sweep, 0, 0),
    (streams.stream_ridge_refit, 0, 13),
    (streams.stream_logistic_update, 0, 12),
]


@pytest.mark.parametrize(("query", "n_empty", "n_single"), EMPTY_AND_SINGLE_ROW_CASES)
def test_returns_expected_row_count_without_nan(
    spark, empty_dir, single_dir, query, n_empty, n_single
):
    empty_result = query(spark, empty_dir)
    single_result = query(spark, single_dir)
    assert empty_result.dtypes == single_result.dtypes
    for rows, n_expected in (
        (empty_result.collect(), n_empty),
        (single_result.collect(), n_single),
    ):
        assert len(rows) == n_expected
        assert all(value == value for row in rows for value in row)


def test_no_best_model_is_selected_without_validation_rows(spark, single_dir):
    fits = regression.year_regression_study(spark, single_dir).collect()
    assert all(fit.mse is None and fit.diverged and not fit.is_best for fit in fits)
    assert [fit.reg for fit in fits[4:]] == [0.1] * 4


@pytest.mark.parametrize(
    "query",
    [
        regression.linear_score,
        regression.select_best_model,
        classification.logistic_score,
        classification.tree_score,
        classification.tree_leaf_report,
        clustering.kmeans_from_starts,
        clustering.assign_clusters,
        clustering.clustering_cost,
        clustering.mixture_from_starts,
        clustering.mixture_assign,
        streams.stream_income_scoring,
        streams.stream_kmeans_update,
    ],
)
def test_returns_no_rows_without_stored_model(spark, tmp_path, query):
    tables = folders.single_row_tables()
    tables |= {"linear_models": [], "tree_nodes": [], "cluster_starts": []}
    assert query(spark, folders.write_folder(tmp_path, tables)).collect() == []


def test_lines_without_features_are_treated_as_identical_points(spark, tmp_path):
    lines = folders.make_line_rows(list("1234567"))
    data_dir = folders.write_folder(tmp_path, {"sparse_lines": lines})
    elbow_rows = clustering.kmeans_elbow_study(spark, data_dir).collect()
    assert [row[1:] for row in elbow_rows] == [(7, [], 0, 0)] * 10
    assert clustering.mixture_clustering_study(spark, data_dir).collect() == []
