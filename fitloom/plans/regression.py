"""Studies that predict a numeric label, such as a release year, from ``label,f0,f1,...`` lines."""

from itertools import count, repeat

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.operators.descent import GradientDescent
from fitloom.operators.evaluation import with_squared_error
from fitloom.operators.linear import LinearFit, LinearModel, predict_linear
from fitloom.operators.moments import Moments, SplitMoments, split_moments
from fitloom.operators.splits import SPLITS, split_dataset
from fitloom.operators.statistics import label_histogram, mark_selected
from fitloom.operators.tuning import (
    find_best_index,
    sweep_grid,
    sweep_regularization,
    trials_to_frame,
)
from fitloom.runtime.frames import create_local_frame
from fitloom.runtime.workspace import write_tables
from fitloom.sources.formats import infer_labeled_width, parse_labeled_lines
from fitloom.sources.ingest import load_lines


def regression_study(
    lines: DataFrame, output: str, iterations: int = 5, width: int | None = None
) -> dict[str, DataFrame]:
    """Screen features, split the data, tune regularisation, and then sweep step sizes.

    The initial fit runs for ``iterations`` and is compared with three other regularisation values
    on the validation set. The best value is then tried with a very small and a very large step
    size, each for 5 and 500 iterations. Features are unscaled, so fits may diverge; those are
    flagged and never selected. All eight fits, the correlations and the split sizes are computed
    from a single pass over the parsed points.

    Reports: ``summary``, ``correlations``, ``label_counts``, ``split_counts``, ``first_fit`` and
    the best model's ``validation_residuals`` (empty if no model is selected).
    """
    spark = lines.sparkSession
    points, moments = _load_points_and_moments(lines, output, width)

    trials = sweep_regularization(moments, GradientDescent(iterations))
    best_index = find_best_index([trial.mse for trial in trials])
    best_model = None if best_index is None else trials[best_index].fit.model
    reg_param = trials[best_index or 0].descent.reg
    trials += sweep_grid(moments, [reg_param], steps=[1e-5, 10.0], iterations=[5, 500])

    summary = trials_to_frame(spark, trials, best_index).select(
        *("fit_no", "reg", "step", "iterations", "mse"),
        F.sqrt("mse").alias("rmse"),
        F.isnull("mse").alias("diverged"),
        "is_best",
    )
    reports = {
        "summary": summary,
        "correlations": _label_correlations(spark, moments.total),
        "label_counts": label_histogram(points),
        "split_counts": _split_sizes(spark, moments),
        "first_fit": trials[0].fit.to_frame(spark),
        "validation_residuals": _validation_residuals(points, best_model),
    }
    return write_tables(reports, output)


def scaled_regression_study(
    lines: DataFrame, output: str, iterations: int = 5, width: int | None = None
) -> dict[str, DataFrame]:
    """Tune regularisation on standardised features; evaluate only the best model on the test set.

    Reports: ``summary``, the ``scaler``, ``best_fit`` with the best model's coefficients in
    standardised units, and its ``validation_residuals``.
    """
    spark = lines.sparkSession
    points, raw_moments = _load_points_and_moments(lines, output, width)
    moments = raw_moments.standardized()

    trials = sweep_regularization(moments, GradientDescent(iterations))
    best_index = find_best_index([trial.mse for trial in trials])
    best_fit = (
        LinearFit.without_rows(moments.train.width)
        if best_index is None
        else trials[best_index].fit
    )
    scaler = raw_moments.total.scaler()
    unscaled_model = None if best_index is None else best_fit.model.in_raw_units(scaler)

    summary = trials_to_frame(spark, trials, best_index).select(
        *("fit_no", "reg", "rounds_run"),
        F.col("mse").alias("validation_mse"),
        "is_best",
        F.when(F.col("is_best"), best_fit.model.mse(moments.test))
        .cast("double")
        .alias("test_mse"),
    )
    reports = {
        "summary": summary,
        "scaler": scaler.to_frame(spark),
        "best_fit": best_fit.to_frame(spark),
        "validation_residuals": _validation_residuals(points, unscaled_model),
    }
    return write_tables(reports, output)


def _load_points_and_moments(
    lines: DataFrame, output: str, width: int | None
) -> tuple[DataFrame, SplitMoments]:
    width = width or infer_labeled_width(lines)
    points = load_lines(parse_labeled_lines(lines, width), f"{output}/lines").accepted()
    return points, split_moments(points, width, "line_id")


def _validation_residuals(points: DataFrame, model: LinearModel | None) -> DataFrame:
    validation = split_dataset(points, "line_id").filter(F.col("split") == "validation")
    if model is None:
        scored = validation.withColumn("prediction", F.col("label")).limit(0)
    else:
        scored = predict_linear(model, validation)
    return with_squared_error(scored.select("line_id", "label", "prediction"))


def _label_correlations(spark: SparkSession, moments: Moments) -> DataFrame:
    rows = (
        zip(count(), repeat(moments.count), moments.correlations()[-1, :-1])
        if moments.count
        else []
    )
    return mark_selected(
        create_local_frame(spark, rows, "feature int, n_rows bigint, r double")
    )


def _split_sizes(spark: SparkSession, moments: SplitMoments) -> DataFrame:
    sizes = zip(
        [*SPLITS, "total"], (split.count for split in [*moments, moments.total])
    )
    return create_local_frame(spark, sizes, "split string, n_rows bigint")
