"""Test the moment-based regression queries against reference fits computed on the full rows."""

from itertools import pairwise, product

import numpy as np
import pytest

from fitloom.queries import regression, streams
from fitloom.queries.inputs_sql import is_vector
from tests.support import folders, plain
from tests.support.compare import assert_rows_equal, collect_rows, run_sql


def test_year_study_summary_and_reports(spark, data_dir, tmp_path):
    x, y, hashes = plain.track_lines(data_dir)
    train, validation, test = plain.split(hashes)

    def run_trial(reg, step, iterations):
        w = plain.descent(x[train], y[train], iterations, step, reg)[-1]
        return w, plain.mse(x[validation], y[validation], w)

    param_grid = [(reg, 1.0, 5) for reg in (0.1, 1e-10, 1e-5, 1.0)]
    best = np.argmin([run_trial(*params)[1] for params in param_grid])
    param_grid += product([param_grid[best][0]], (1e-5, 10.0), (5, 500))
    errors = [run_trial(*params)[1] for params in param_grid]
    summary = regression.year_regression_study(spark, data_dir, str(tmp_path))

    def read_report(name):
        return spark.read.parquet(str(tmp_path / name))

    assert_rows_equal(
        summary,
        [
            (i, *params, error, error and error**0.5, error is None, i == best)
            for i, (params, error) in enumerate(zip(param_grid, errors))
        ],
    )
    coefs = run_trial(*param_grid[0])[0]
    assert_rows_equal(
        read_report("first_fit"), [(j, w, train.sum()) for j, w in enumerate(coefs)]
    )
    assert_rows_equal(
        read_report("label_counts"), zip(*np.unique(y, return_counts=True))
    )
    sizes = train.sum(), validation.sum(), test.sum(), len(y)
    assert_rows_equal(
        read_report("split_counts"),
        zip(("train", "validation", "test", "total"), sizes),
    )
    correlations = [
        np.corrcoef(column, y)[0, 1] if np.ptp(column) else None for column in x.T
    ]
    expected_correlations = [
        (j, len(y), r, abs(r or 0) > 0.15) for j, r in enumerate(correlations)
    ]
    assert_rows_equal(read_report("correlations"), expected_correlations)
    residuals = read_report("validation_residuals").selectExpr(
        "count(*)", "avg(squared_error)"
    )
    assert_rows_equal(residuals, [(validation.sum(), errors[best])])


def test_scaled_study_evaluates_only_best_model_on_test_set(spark, data_dir, tmp_path):
    x, y, hashes = plain.track_lines(data_dir)
    z, (train, validation, test) = plain.z_scores(x), plain.split(hashes)
    regs = 0.1, 1e-10, 1e-5, 1.0
    paths = [plain.descent(z[train], y[train], 5, 1.0, reg) for reg in regs]
    errors = [plain.mse(z[validation], y[validation], path[-1]) for path in paths]
    best = np.argmin(errors)
    test_error = plain.mse(z[test], y[test], paths[best][-1])

    assert_rows_equal(
        regression.scaled_regression_study(spark, data_dir, str(tmp_path)),
        [
            (
                i,
                reg,
                len(paths[i]),
                errors[i],
                i == best,
                test_error if i == best else None,
            )
            for i, reg in enumerate(regs)
        ],
    )
    best_fit = spark.read.parquet(str(tmp_path / "best_fit")).drop("n_rows")
    assert_rows_equal(best_fit, enumerate(paths[best][-1]))
    scaler = spark.read.parquet(str(tmp_path / "scaler")).drop("n_rows")
    assert_rows_equal(scaler, zip(range(12), x.mean(axis=0), x.std(axis=0, ddof=1)))


def test_per_row_residuals_match_best_scaled_model(spark, sample_dir):
    x, y, hashes = plain.track_lines(sample_dir)
    z, (train, validation, _) = plain.z_scores(x), plain.split(hashes)
    fits = [
        plain.descent(z[train], y[train], 5, 1.0, reg)[-1]
        for reg in (0.1, 1e-10, 1e-5, 1.0)
    ]
    best_fit = min(fits, key=lambda w: plain.mse(z[validation], y[validation], w))
    y_pred = plain.add_intercept_column(z[validation]) @ best_fit
    rows = sorted(regression.year_regression_residuals(spark, sample_dir).collect())
    expected = np.column_stack([y[validation], y_pred, (y[validation] - y_pred) ** 2])
    np.testing.assert_allclose([row[1:] for row in rows], expected, atol=1e-6)
    assert 1900 < y_pred.min() < y_pred.max() < 2100


def test_linear_fit(spark, data_dir):
    x, y, _ = plain.load_tracks(data_dir)
    path = plain.descent(x, y, 5, 1.0, 0.1)
    expected = [(j, w, len(y), len(path), False) for j, w in enumerate(path[-1])]
    assert_rows_equal(regression.linear_fit(spark, data_dir), expected)


def test_descent_trace(spark, data_dir):
    x, y, hashes = plain.load_tracks(data_dir)
    splits = plain.split(hashes)[:2]
    path = [np.eye(13)[12], *plain.descent(x[splits[0]], y[splits[0]], 500, 1e-5, 0.1)]
    expected = [
        (
            t,
            *(plain.mse(x[mask], y[mask], w) for mask in splits),
            np.linalg.norm(w - prev_w),
        )
        for t, (prev_w, w) in enumerate(pairwise(path), 1)
    ]
    assert_rows_equal(regression.linear_descent_trace(spark, data_dir), expected)


def test_minibatch_fit_approximates_least_squares(spark, sample_dir):
    x, y, _ = plain.load_tracks(sample_dir)
    z = plain.z_scores(x)
    terms, w, n_rows, errors = zip(
        *collect_rows(regression.linear_minibatch_fit(spark, sample_dir))
    )
    assert terms == tuple(range(13)) and set(n_rows) == {len(y)}
    assert errors[0] == pytest.approx(plain.mse(z, y, np.array(w)))
    assert 0 < errors[0] - plain.mse(z, y, plain.fit_ridge(z, y, 0.0)) < 0.02 * y.var()


def test_batch_and_streaming_ridge_fit(spark, data_dir):
    x, y, _ = plain.load_tracks(data_dir)
    coefs = plain.fit_ridge(x, y, 0.1)
    terms = [(j, w, len(y)) for j, w in enumerate(coefs)]
    fit = regression.ridge_fit_converged(spark, data_dir)
    assert_rows_equal(fit, [(*term, plain.mse(x, y, coefs)) for term in terms])
    assert fit.filter("term = 9").first().coefficient == 0
    assert_rows_equal(streams.stream_ridge_refit(spark, data_dir), terms)


def test_grid_search(spark, data_dir):
    x, y, hashes = plain.load_tracks(data_dir)
    z, (train, validation, _) = plain.z_scores(x), plain.split(hashes)
    rows = []
    for reg, step, max_iter in product(
        (1e-10, 1e-5, 0.1, 1.0), (1e-5, 0.1, 1.0), (5, 500)
    ):
        path = plain.descent(z[train], y[train], max_iter, step, reg)
        error = plain.mse(z[validation], y[validation], path[-1])
        rows.append((len(rows), reg, step, max_iter, len(path), error))
    min_error = min(row[-1] for row in rows)
    best = next(row for row in rows if row[-1] <= min_error * (1 + 1e-9))
    expected = [(*row, row is best) for row in rows]
    assert_rows_equal(regression.regression_grid_search(spark, data_dir), expected)


def test_cross_validation(spark, data_dir):
    x, y, hashes = plain.load_tracks(data_dir)
    folds = [np.floor(5 * hashes) == fold for fold in range(5)]
    expected = []
    for reg_index, reg in enumerate((1e-10, 1e-5, 0.1, 1.0)):
        errors = [
            plain.mse(x[val], y[val], plain.fit_ridge(x[~val], y[~val], reg))
            for val in folds
        ]
        expected += [
            (
                reg_index,
                fold,
                reg,
                (~val).sum(),
                val.sum(),
                errors[fold],
                np.mean(errors),
            )
            for fold, val in enumerate(folds)
        ]
    assert_rows_equal(regression.ridge_cross_validation(spark, data_dir), expected)


def test_screened_regression_comparison(spark, data_dir):
    x, y, hashes = plain.load_tracks(data_dir)
    splits = plain.split(hashes)
    selected = [
        np.ptp(column) > 0 and abs(np.corrcoef(column, y)[0, 1]) > 0.15
        for column in x.T
    ]
    expected = []
    for name, features in (("all", x), ("screened", x[:, selected])):
        w = plain.fit_ridge(features[splits[0]], y[splits[0]], 0.1)
        errors = (plain.mse(features[mask], y[mask], w) for mask in splits)
        expected.append((name, features.shape[1], *errors))
    assert_rows_equal(
        regression.screened_regression_comparison(spark, data_dir), expected
    )


def test_predict_missing_years(spark, data_dir):
    w = plain.fit_ridge(*plain.load_tracks(data_dir)[:2], 0.1)
    is_unlabeled = (
        f"NOT coalesce(isfinite(label), false) AND {is_vector('features', 12)}"
    )
    rows = collect_rows(
        run_sql(f"SELECT * FROM track_points WHERE {is_unlabeled}", data_dir)
    )
    assert rows
    expected = [(track_id, w @ [*features, 1]) for track_id, _, features, _ in rows]
    assert_rows_equal(regression.predict_missing_years(spark, data_dir), expected)


def test_nan_year_is_detected_although_parquet_statistics_omit_nan(spark, tmp_path):
    tracks = [
        (key, year, [1.0] * 12, folders.START_TIME)
        for key, year in enumerate([2000.0, np.nan])
    ]
    data_dir = folders.write_folder(tmp_path, {"track_points": tracks}, files=1)
    assert_rows_equal(regression.predict_missing_years(spark, data_dir), [(1, 2000.0)])
