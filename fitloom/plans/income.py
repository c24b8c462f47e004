"""Income classification studies on census data.

The ``dataset`` column assigns each line to ``train`` for fitting or ``test`` for evaluation. With
``normalize``, whitespace around fields and a trailing period on the income label are stripped.
"""

from itertools import chain

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from fitloom.operators.bayes import fit_naive_bayes, predict_naive_bayes
from fitloom.operators.descent import GradientDescent
from fitloom.operators.evaluation import error_rate, with_normalized_error
from fitloom.operators.logistic import (
    PLAIN_DESCENT,
    fit_logistic,
    fit_standardized_logistic,
    predict_logistic,
)
from fitloom.operators.tree import predict_tree
from fitloom.operators.tree_fitting import fit_trees
from fitloom.operators.tree_growing import TreeSettings
from fitloom.runtime.frames import create_local_frame
from fitloom.runtime.workspace import write_table, write_tables
from fitloom.sources.census import (
    CENSUS_WIDTH,
    FEATURE_FIELDS,
    FIELDS,
    STANDARD_CODEBOOK,
    Codebook,
    encode_census,
    normalize_census,
)
from fitloom.sources.formats import parse_census_lines
from fitloom.sources.ingest import load_lines


def naive_bayes_study(
    lines: DataFrame,
    output: str,
    codebook: Codebook = STANDARD_CODEBOOK,
    normalize: bool = False,
    smoothing: float = 1.0,
) -> dict[str, DataFrame]:
    """Fit multinomial naive Bayes and evaluate its test accuracy.

    Reports: ``summary``, the ``model``, and the test ``predictions`` with their errors.
    """
    spark = lines.sparkSession
    train, test = load_points(lines, output, codebook, normalize)
    model = fit_naive_bayes(train, CENSUS_WIDTH, smoothing)
    scored = with_normalized_error(
        _select_predictions(predict_naive_bayes(model, test))
    )
    predictions, metrics = _write_and_evaluate_predictions(scored, output)

    n_correct = metrics.n_pairs - metrics.n_wrong
    row = (
        (model.n_rows, metrics.n_pairs, n_correct, n_correct / metrics.n_pairs)
        if metrics.n_pairs
        else (model.n_rows, test.count(), None, None)
    )
    schema = "n_train bigint, n_test bigint, n_correct bigint, accuracy double"
    reports = {
        "summary": create_local_frame(spark, [row], schema),
        "model": model.to_frame(spark),
    }
    return write_tables(reports, output) | predictions


def tree_study(
    lines: DataFrame,
    output: str,
    codebook: Codebook = STANDARD_CODEBOOK,
    normalize: bool = False,
    tree_settings: TreeSettings = TreeSettings(),
) -> dict[str, DataFrame]:
    """Fit a decision tree (Gini impurity and max depth 10 by default) and evaluate its test error.

    Reports: ``summary`` (empty if there is no training data), the tree's nodes as ``model``, its
    leaves as readable ``rules`` with field names, and the test ``predictions``.
    """
    spark = lines.sparkSession
    train, test = load_points(lines, output, codebook, normalize)
    (tree,) = fit_trees(train, CENSUS_WIDTH, [tree_settings])
    predictions, metrics = _write_and_evaluate_predictions(
        _select_predictions(predict_tree(tree, test)), output
    )

    summary = create_local_frame(
        spark,
        [(tree.n_rows, *metrics, tree.depth, len(tree.nodes))] if tree.n_rows else [],
        "n_train bigint, n_test bigint, n_wrong bigint, error_rate double, depth int, n_nodes int",
    )
    rules = create_local_frame(spark, zip(tree.rules(FEATURE_FIELDS)), "rule string")
    reports = {"summary": summary, "model": tree.to_frame(spark), "rules": rules}
    return write_tables(reports, output) | predictions


def logistic_study(
    lines: DataFrame,
    output: str,
    codebook: Codebook = STANDARD_CODEBOOK,
    normalize: bool = False,
    optimizer: GradientDescent = PLAIN_DESCENT,
    look_ahead: bool = True,
) -> dict[str, DataFrame]:
    """Fit logistic regression by gradient descent on unscaled features and evaluate its test error.

    Gradient descent oscillates on unscaled features, so the summary includes the weights after
    every update as one flattened array.

    Reports: ``summary`` (empty if there is no training data), the ``model``, and the test
    ``predictions``.
    """
    spark = lines.sparkSession
    train, test = load_points(lines, output, codebook, normalize)
    fit = fit_logistic(train, CENSUS_WIDTH, optimizer, look_ahead)
    predictions, metrics = _write_and_evaluate_predictions(
        _select_predictions(predict_logistic(fit.model, test)), output
    )

    weight_history = list(
        chain.from_iterable(coefficients[:-1] for coefficients in fit.path)
    )
    row = (
        fit.n_rows,
        metrics.n_pairs,
        fit.updates,
        metrics.n_wrong,
        metrics.error_rate,
        weight_history,
    )
    summary = create_local_frame(
        spark,
        [row] if fit.n_rows else [],
        "n_train bigint, n_test bigint, rounds_run int, n_wrong bigint, error_rate double, "
        "weight_history array<double>",
    )
    return (
        write_tables({"summary": summary, "model": fit.to_frame(spark)}, output)
        | predictions
    )


def classifier_comparison(
    lines: DataFrame,
    output: str,
    codebook: Codebook = STANDARD_CODEBOOK,
    normalize: bool = False,
    smoothing: float = 1.0,
    tree_settings: TreeSettings = TreeSettings(),
) -> dict[str, DataFrame]:
    """Compare naive Bayes, a decision tree and logistic regression to a majority-class baseline.

    Logistic regression uses standardised features to keep gradient descent stable. All four models
    are scored in a single scan of the test set.

    Reports: ``summary`` (empty if the training or test set is empty).
    """
    train, test = load_points(lines, output, codebook, normalize)
    bayes = fit_naive_bayes(train, CENSUS_WIDTH, smoothing)
    results = []
    if bayes.n_rows:
        (tree,) = fit_trees(train, CENSUS_WIDTH, [tree_settings])
        logistic, scaler = fit_standardized_logistic(train, CENSUS_WIDTH)
        majority_class = float(bayes.labels[np.argmax(bayes.sizes)])
        scored = test.withColumn("majority", F.lit(majority_class))
        scored = predict_naive_bayes(bayes, scored).withColumnRenamed(
            "prediction", "bayes"
        )
        scored = predict_tree(tree, scored).withColumnRenamed("prediction", "tree")
        scored = predict_logistic(logistic.model.in_raw_units(scaler), scored)
        unpivoted = scored.withColumnRenamed("prediction", "logistic").unpivot(
            "label",
            ["bayes", "logistic", "majority", "tree"],
            "model_name",
            "prediction",
        )
        results = sorted(error_rate(unpivoted, "model_name").collect())

    best_result = min(results, key=lambda result: result.n_wrong, default=None)
    summary = create_local_frame(
        lines.sparkSession,
        [
            (result.model_name, bayes.n_rows, *result[1:], result is best_result)
            for result in results
        ],
        "model_name string, n_train bigint, n_test bigint, n_wrong bigint, error_rate double, "
        "is_best boolean",
    )
    return write_tables({"summary": summary}, output)


def load_points(
    lines: DataFrame, output: str, codebook: Codebook, normalize: bool
) -> tuple[DataFrame, DataFrame]:
    """Encode and write the lines, quarantining invalid ones; return the training and test sets."""
    records = parse_census_lines(lines)
    points = encode_census(
        normalize_census(records) if normalize else records, codebook
    )
    loaded = load_lines(points.drop(*FIELDS), f"{output}/lines")
    return loaded.accepted("train"), loaded.accepted("test")


def _select_predictions(scored: DataFrame) -> DataFrame:
    return scored.select("line_id", "label", "prediction")


def _write_and_evaluate_predictions(
    scored: DataFrame, output: str
) -> tuple[dict[str, DataFrame], Row]:
    """Write the test predictions and compute error metrics from the written table."""
    predictions = write_table(scored, f"{output}/predictions")
    return {"predictions": predictions}, error_rate(predictions).first()
