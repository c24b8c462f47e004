"""Linear regression queries for predicting a track's release year."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.scalars import is_finite, utc_date
from fitloom.operators import moments, tuning
from fitloom.operators.descent import GradientDescent
from fitloom.operators.features import nullify_invalid_vectors, filter_valid_vectors
from fitloom.operators.linear import (
    LinearFit,
    fit_linear,
    fit_ridge,
    predict_linear,
    with_margins,
)
from fitloom.operators.splits import assign_fold_index, split_dataset
from fitloom.plans import regression as studies
from fitloom.queries import inputs
from fitloom.runtime.workspace import make_unique_path, write_table
from fitloom.sources.stored import load_linear_models, load_usable_models
from fitloom.sources.tables import TRACK_WIDTH, read_table


def year_regression_study(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the full regression study on the raw track lines and return errors for its eight fits."""
    lines = read_table(spark, data_dir, "track_lines")
    output = output or make_unique_path(spark, "year-regression")
    return studies.regression_study(lines, output, width=TRACK_WIDTH)["summary"]


def year_regression_residuals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return validation residuals for the scaled study's best model; empty if there is none."""
    lines = read_table(spark, data_dir, "track_lines")
    output = output or make_unique_path(spark, "scaled-regression")
    return studies.scaled_regression_study(lines, output, width=TRACK_WIDTH)[
        "validation_residuals"
    ]


def scaled_regression_study(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Tune regularisation on standardised track lines and report the best model's test error."""
    lines = read_table(spark, data_dir, "track_lines")
    output = output or make_unique_path(spark, "scaled-regression")
    return studies.scaled_regression_study(lines, output, width=TRACK_WIDTH)["summary"]


def year_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest daily retraining by UTC arrival date against static and mean-year baselines."""
    arrival_date = utc_date(F.col("arrived_at"))
    errors = tuning.backtest_ridge(
        inputs.read_valid_tracks(spark, data_dir), TRACK_WIDTH, arrival_date
    )
    return errors.withColumnRenamed("date", "arrival_date")


def linear_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five gradient descent steps of size 1 on the unscaled tracks and return coefficients.

    If any coefficient becomes non-finite, the fit is flagged as ``diverged`` and none are reported.
    """
    fit = fit_linear(
        _compute_track_moments(spark, data_dir), GradientDescent(iterations=5)
    )
    model_is_finite = fit.model.is_finite
    rounds_run = F.lit(fit.updates if model_is_finite else None).cast("int")
    return fit.to_frame(spark).withColumns(
        {"rounds_run": rounds_run, "diverged": F.lit(not model_is_finite)}
    )


def linear_descent_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace training and validation error in small-step gradient descent to check convergence."""
    return tuning.descent_trace(
        spark,
        _compute_split_moments(spark, data_dir),
        GradientDescent(iterations=500, step=1e-5),
    )


def linear_minibatch_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run 100 mini-batch SGD iterations on standardised tracks, each on a new 10% random sample."""
    optimizer = GradientDescent(iterations=100, reg=1e-5, tolerance=0.0)
    total_moments, batch_moments = moments.random_batch_moments(
        inputs.read_valid_tracks(spark, data_dir),
        TRACK_WIDTH,
        "track_id",
        optimizer.iterations,
        fraction=0.1,
    )
    scaler = total_moments.scaler()
    train = total_moments.standardized(scaler)
    fit = fit_linear(
        train, optimizer, [batch.standardized(scaler) for batch in batch_moments]
    )
    return _coefficients_with_mse(spark, fit, train)


def ridge_fit_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a ridge regression for release year in closed form, with no step size to tune."""
    train = _compute_track_moments(spark, data_dir)
    return _coefficients_with_mse(spark, fit_ridge(train), train)


def linear_score(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score every track with each valid stored year model and write the predictions.

    A track without twelve finite features gets a null prediction.
    """
    models = load_usable_models(
        read_table(spark, data_dir, "linear_models"), "year", TRACK_WIDTH
    )
    tracks = nullify_invalid_vectors(
        read_table(spark, data_dir, "track_points"), TRACK_WIDTH
    )
    scored = with_margins(tracks, models, TRACK_WIDTH)
    predictions = scored.select(
        "model_id", "track_id", F.col("margin").alias("prediction")
    )
    return write_table(
        predictions, output or make_unique_path(spark, "year-predictions")
    )


def select_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate stored year models on the validation split and flag the best (oldest on ties)."""
    models = load_linear_models(
        read_table(spark, data_dir, "linear_models"), "year", TRACK_WIDTH
    )
    tracks = split_dataset(inputs.read_valid_tracks(spark, data_dir), "track_id")
    return tuning.select_best_model(
        tracks.filter(F.col("split") == "validation"), models
    )


def regression_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search 24 regularisation, step size and iteration settings on standardised tracks."""
    split_moments = _compute_split_moments(spark, data_dir).standardized()
    trials = tuning.sweep_grid(
        split_moments, tuning.REG_PARAMS, steps=[1e-5, 0.1, 1.0], iterations=[5, 500]
    )
    best_index = tuning.find_best_index([trial.mse for trial in trials], tolerance=1e-9)
    rounds_run = F.when(F.col("mse").isNotNull(), F.col("rounds_run"))
    return tuning.trials_to_frame(spark, trials, best_index).withColumn(
        "rounds_run", rounds_run
    )


def ridge_cross_validation(
    spark: SparkSession, data_dir: str, folds: int = 5
) -> DataFrame:
    """Evaluate four regularisation strengths on the tracks with k-fold cross-validation."""
    tracks = inputs.read_valid_tracks(spark, data_dir)
    fold_index = assign_fold_index("track_id", folds)
    fold_moments = moments.grouped_moments(tracks, TRACK_WIDTH, fold_index, folds)
    return tuning.cross_validate_ridge(spark, fold_moments)


def screened_regression_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare regression error with and without correlation-based feature selection."""
    return tuning.compare_screened_features(
        spark, _compute_split_moments(spark, data_dir)
    )


def predict_missing_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict missing release years with a ridge model fitted on the labelled tracks."""
    fit = fit_ridge(_compute_track_moments(spark, data_dir))
    unlabelled_tracks = read_table(spark, data_dir, "track_points").filter(
        ~is_finite(F.col("label"))
    )
    scored = predict_linear(
        fit.model, filter_valid_vectors(unlabelled_tracks, TRACK_WIDTH)
    )
    return scored.select("track_id", "prediction").filter(F.lit(fit.n_rows > 0))


def _compute_track_moments(spark: SparkSession, data_dir: str) -> moments.Moments:
    return moments.total_moments(inputs.read_valid_tracks(spark, data_dir), TRACK_WIDTH)


def _compute_split_moments(spark: SparkSession, data_dir: str) -> moments.SplitMoments:
    return moments.split_moments(
        inputs.read_valid_tracks(spark, data_dir), TRACK_WIDTH, "track_id"
    )


def _coefficients_with_mse(
    spark: SparkSession, fit: LinearFit, train: moments.Moments
) -> DataFrame:
    return fit.to_frame(spark).withColumn(
        "mse", F.lit(fit.model.mse(train)).cast("double")
    )
