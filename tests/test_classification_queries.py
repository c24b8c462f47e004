"""Test the classification queries against NumPy reference implementations."""

from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from fitloom.queries import classification, streams
from tests.support import plain
from tests.support.compare import assert_rows_equal


def get_node_row_masks(nodes, x):
    """Map each node number to a boolean mask of the rows of ``x`` that reach that node."""
    masks = {1: np.ones(len(x), bool)}
    for node in sorted(nodes):
        if node.feature is not None:
            goes_left = x[:, node.feature] <= node.threshold
            masks[2 * node.node_no] = masks[node.node_no] & goes_left
            masks[2 * node.node_no + 1] = masks[node.node_no] & ~goes_left
    return masks


def log_loss(x, y, w):
    margins = plain.add_intercept_column(x) @ w
    return np.mean(np.logaddexp(0, margins) - y * margins)


def test_logistic_study_matches_gradient_descent_at_each_iteration(spark, data_dir):
    (x, y), (x_test, y_test) = (
        plain.census_lines(data_dir, name) for name in ("train", "test")
    )
    (summary,) = classification.income_logistic_study(spark, data_dir).collect()
    history = np.reshape(summary.weight_history, (summary.rounds_run, 11))
    for t, (w_prev, w) in enumerate(pairwise([np.zeros(11), *history]), 1):
        expected = plain.gradient_descent_step(
            x, y, w_prev, t, 1.0, 0.01, plain.sigmoid
        )
        np.testing.assert_allclose(w, expected, rtol=0, atol=1e-9)
        converged = t >= 2 and np.linalg.norm(w - w_prev) < 0.001 * max(
            np.linalg.norm(w), 1
        )
        assert (t == len(history)) == (converged or t == 100)
    misclassified = (x_test @ history[-1] > 0) != y_test
    assert (summary.n_train, summary.n_test, summary.n_wrong) == (
        len(y),
        len(y_test),
        misclassified.sum(),
    )
    assert summary.error_rate == pytest.approx(misclassified.mean())


def test_standardized_logistic_fit(spark, data_dir):
    x, y = plain.census(data_dir, "train")
    history = plain.descent(plain.z_scores(x), y, 100, 1.0, 0.01, plain.sigmoid)
    expected = [(j, w, len(y), len(history)) for j, w in enumerate(history[-1])]
    assert_rows_equal(
        classification.logistic_fit_standardized(spark, data_dir), expected
    )


def test_converged_logistic_fit_matches_newton_optimum(spark, data_dir):
    x, y = plain.census(data_dir, "train")
    design_matrix = plain.add_intercept_column(x)
    penalty = np.diag([0.01] * 11 + [0.0])
    w_optimal = np.zeros(12)
    for _ in range(30):
        p = plain.sigmoid(design_matrix @ w_optimal)
        hessian = design_matrix.T * (p * (1 - p)) @ design_matrix / len(y) + penalty
        w_optimal -= np.linalg.solve(
            hessian, (p - y) @ design_matrix / len(y) + penalty @ w_optimal
        )

    fit = classification.logistic_fit_converged(spark, data_dir).collect()
    w_fitted = np.array([row.coefficient for row in fit])
    assert [(row.term, row.n_rows) for row in fit] == [(j, len(y)) for j in range(12)]
    for w in (w_fitted, w_optimal):
        assert fit[0].objective == pytest.approx(
            log_loss(x, y, w) + w @ penalty @ w / 2, rel=1e-7
        )


def test_sparse_logistic_fit(spark, data_dir):
    x, y, _ = plain.sparse_points(data_dir)
    x, y = x[np.isfinite(y)], y[np.isfinite(y)] == 1
    history = plain.descent(x, y, 100, 1.0, 0.01, plain.sigmoid, intercept=False)
    expected = [(j, w, len(y), len(history)) for j, w in enumerate(history[-1])]
    assert_rows_equal(classification.sparse_logistic_fit(spark, data_dir), expected)


def test_streaming_logistic_model_beats_majority_baseline_on_test_set(
    spark, sample_dir
):
    x_test, y_test = plain.census_lines(sample_dir, "test")
    terms = sorted(streams.stream_logistic_update(spark, sample_dir).collect())
    y_pred = (
        plain.add_intercept_column(x_test) @ [term.coefficient for term in terms] > 0
    )
    assert terms[0].n_rows == len(plain.census_lines(sample_dir, "train")[1])
    assert (y_pred != y_test).mean() < min(y_test.mean(), 1 - y_test.mean()) - 0.02


def test_sparse_bayes_study(spark, data_dir):
    x, y, hashes = plain.sparse_points(data_dir)
    is_valid = np.isfinite(y) & (x >= 0).all(axis=1)
    train, _, test = (mask & is_valid for mask in plain.split(hashes))
    confusion_counts = Counter(
        zip(y[test], plain.predict_naive_bayes(x[train], y[train], x[test]))
    )
    expected = [(*label_pair, n) for label_pair, n in confusion_counts.items()]
    assert_rows_equal(classification.sparse_bayes_study(spark, data_dir), expected)


def test_fitted_tree_has_greedy_splits_and_exact_counts(spark, data_dir):
    x, y = plain.census(data_dir, "train")
    nodes = classification.tree_fit_nodes(spark, data_dir).collect()
    masks = get_node_row_masks(nodes, x)
    splits = {
        (node.feature, node.threshold) for node in nodes if node.feature is not None
    }
    assert sorted(masks) == sorted(node.node_no for node in nodes)
    assert max(Counter(feature for feature, _ in splits).values()) <= 31

    n_wrong = 0
    for node in nodes:
        x_node, y_node = x[masks[node.node_no]], y[masks[node.node_no]]
        assert node.depth == node.node_no.bit_length() - 1 <= 10
        assert (node.n_rows, node.n_ones) == (
            len(y_node),
            y_node.sum(),
        ) and node.n_rows > 0
        assert (y_node == node.prediction).mean() >= 0.5
        if node.feature is None:
            n_wrong += (y_node != node.prediction).sum()
        else:
            min_impurity = min(
                plain.gini(y_node, x_node[:, j] <= threshold) for j, threshold in splits
            )
            assert (
                plain.gini(y_node, x_node[:, node.feature] <= node.threshold)
                <= min_impurity + 1e-9
            )
    reference_error = (plain.tree_predictions(x, y, x, 10) != y).mean()
    assert n_wrong / len(y) == pytest.approx(reference_error, abs=0.02)


def test_tree_study_saved_model_reproduces_predictions(spark, data_dir, tmp_path):
    x_test, y_test = plain.census_lines(data_dir, "test")
    summary_df = classification.income_tree_study(spark, data_dir, str(tmp_path))
    nodes = spark.read.parquet(str(tmp_path / "model")).collect()
    masks = get_node_row_masks(nodes, x_test)
    y_pred = sum(
        masks[node.node_no] * node.prediction for node in nodes if node.feature is None
    )

    rules = [
        row.rule.split(" => ")
        for row in spark.read.parquet(f"{tmp_path}/rules").collect()
    ]
    assert (
        y_pred
        == sum(
            plain.evaluate_rule(rule, x_test) * float(label) for rule, label in rules
        )
    ).all()

    predictions = sorted(spark.read.parquet(str(tmp_path / "predictions")).collect())
    assert [(row.label, row.prediction) for row in predictions] == list(
        zip(y_test, y_pred)
    )
    misclassified = y_pred != y_test
    n_train = len(plain.census_lines(data_dir, "train")[1])
    depth = max(node.depth for node in nodes)
    assert_rows_equal(
        summary_df,
        [
            (
                n_train,
                len(y_test),
                misclassified.sum(),
                misclassified.mean(),
                depth,
                len(nodes),
            )
        ],
    )


def test_tree_rule_counts_match_test_records(spark, data_dir):
    x_test, y_test = plain.census(data_dir, "test")
    leaves = classification.tree_fit_rules(spark, data_dir).collect()
    assert sum(leaf.n_records for leaf in leaves) == len(y_test)
    for leaf in leaves:
        labels = y_test[plain.evaluate_rule(leaf.rule_text, x_test)]
        assert (leaf.n_records, leaf.n_wrong) == (
            len(labels),
            (labels != leaf.leaf_class).sum(),
        )


def test_depth_sweep_errors_are_close_to_exhaustive_search(spark, sample_dir):
    (x, y), (x_test, y_test) = (
        plain.census(sample_dir, name) for name in ("train", "test")
    )
    sweep = classification.tree_depth_sweep(spark, sample_dir).collect()
    assert [row[:3] for row in sweep] == [
        (depth, len(y), len(y_test)) for depth in range(1, 11)
    ]
    assert all(
        next_row.train_error <= row.train_error for row, next_row in pairwise(sweep)
    )
    for row in sweep:
        y_pred = plain.tree_predictions(x, y, np.vstack([x, x_test]), row.max_depth)
        assert row.train_error == pytest.approx(
            (y_pred[: len(y)] != y).mean(), abs=0.03
        )
        assert row.test_error == pytest.approx(
            (y_pred[len(y) :] != y_test).mean(), abs=0.03
        )


def test_classifier_comparison(spark, data_dir):
    (x, y), (x_test, y_test) = (
        plain.census_lines(data_dir, name) for name in ("train", "test")
    )
    w = plain.descent(plain.z_scores(x), y, 100, 1.0, 0.01, plain.sigmoid)[-1]
    n_wrong = {
        "bayes": (plain.predict_naive_bayes(x, y, x_test) != y_test).sum(),
        "logistic": (
            (plain.add_intercept_column(plain.z_scores(x_test, like=x)) @ w > 0)
            != y_test
        ).sum(),
        "majority": ((y.mean() > 0.5) != y_test).sum(),
        "tree": classification.income_tree_study(spark, data_dir).first().n_wrong,
    }
    best_model = min(n_wrong, key=n_wrong.get)
    assert_rows_equal(
        classification.income_classifier_comparison(spark, data_dir),
        [
            (model, len(y), len(y_test), n, n / len(y_test), model == best_model)
            for model, n in n_wrong.items()
        ],
    )
