"""Classification queries for census income records and high-dimensional sparse data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.scalars import round_decimal
from fitloom.operators import logistic, tree_fitting
from fitloom.operators.bayes import fit_naive_bayes, predict_naive_bayes
from fitloom.operators.evaluation import confusion_counts, roc_curve
from fitloom.operators.features import filter_finite_labels
from fitloom.operators.linear import with_margins
from fitloom.operators.sparse_bayes import fit_sparse_bayes, predict_sparse_bayes
from fitloom.operators.splits import split_dataset
from fitloom.operators.tree import Tree, feature_importances, leaf_report, predict_trees
from fitloom.plans import income as studies
from fitloom.plans import income_selection
from fitloom.queries import inputs
from fitloom.runtime.workspace import make_unique_path, write_table
from fitloom.sources.census import CENSUS_WIDTH, FEATURE_FIELDS
from fitloom.sources.stored import load_trees
from fitloom.sources.tables import SPARSE_WIDTH, read_table


def income_bayes_study(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train naive Bayes on the raw census training lines and report its test accuracy."""
    lines = read_table(spark, data_dir, "census_lines")
    output = output or make_unique_path(spark, "income-bayes")
    return studies.naive_bayes_study(
        lines, output, inputs.read_codebook(spark, data_dir)
    )["summary"]


def income_bayes_errors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the naive Bayes study and return each test line's label, prediction and error."""
    lines = read_table(spark, data_dir, "census_lines")
    output = output or make_unique_path(spark, "income-bayes")
    return studies.naive_bayes_study(
        lines, output, inputs.read_codebook(spark, data_dir)
    )["predictions"]


def income_tree_study(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit a decision tree on the raw census training lines and report its test error and size."""
    lines = read_table(spark, data_dir, "census_lines")
    output = output or make_unique_path(spark, "income-tree")
    return studies.tree_study(lines, output, inputs.read_codebook(spark, data_dir))[
        "summary"
    ]


def income_logistic_study(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit logistic regression on raw census training data; report test error and weight history."""
    lines = read_table(spark, data_dir, "census_lines")
    output = output or make_unique_path(spark, "income-logistic")
    return studies.logistic_study(lines, output, inputs.read_codebook(spark, data_dir))[
        "summary"
    ]


def income_classifier_comparison(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare naive Bayes, decision tree, logistic and majority-class models by test error."""
    lines = read_table(spark, data_dir, "census_lines")
    output = output or make_unique_path(spark, "income-comparison")
    return studies.classifier_comparison(
        lines, output, inputs.read_codebook(spark, data_dir)
    )["summary"]


def income_tree_tuning(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Tune tree impurity, depth and bin count on a holdout set, and report each tree's rules."""
    lines = read_table(spark, data_dir, "census_lines")
    codebook = inputs.read_codebook(spark, data_dir)
    output = output or make_unique_path(spark, "tree-tuning")
    return income_selection.tree_tuning_study(lines, output, codebook)["summary"]


def income_model_selection(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cross-validate naive Bayes smoothing and logistic regression regularisation.

    The best model is refitted, evaluated on the test set and saved.
    """
    lines = read_table(spark, data_dir, "census_lines")
    codebook = inputs.read_codebook(spark, data_dir)
    output = output or make_unique_path(spark, "model-selection")
    return income_selection.model_selection_study(lines, output, codebook)["summary"]


def income_onehot_study(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit logistic regression on one-hot encoded training categories, without a codebook."""
    lines = read_table(spark, data_dir, "census_lines")
    return income_selection.onehot_study(
        lines, output or make_unique_path(spark, "onehot")
    )["summary"]


def income_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored logistic model's ROC curve from test margins rounded to six decimals."""
    test = inputs.filter_labelled_points(inputs.census_points(spark, data_dir), "test")
    margins = with_margins(
        test, inputs.read_income_models(spark, data_dir), CENSUS_WIDTH
    )
    return roc_curve(
        margins.withColumn("score", round_decimal(F.col("margin"), 6)), "model_id"
    )


def bayes_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit naive Bayes on the training set; return its log priors and log feature probabilities."""
    return fit_naive_bayes(_training_points(spark, data_dir), CENSUS_WIDTH).to_frame(
        spark
    )


def bayes_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train naive Bayes, then predict each test record's class and low-income probability."""
    points = inputs.census_points(spark, data_dir)
    model = fit_naive_bayes(
        inputs.filter_labelled_points(points, "train"), CENSUS_WIDTH
    )
    scored = predict_naive_bayes(model, points.filter(F.col("dataset") == "test"))
    return scored.select("record_id", "label", "prediction", "probability")


def sparse_bayes_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the sparse count vectors, fit multiclass naive Bayes, and return test confusion counts.

    Points with a negative feature value are not valid count vectors and are excluded.
    """
    labelled = filter_finite_labels(inputs.sparse_points(spark, data_dir))
    count_vectors = labelled.filter(F.coalesce(F.array_min("amounts"), F.lit(0.0)) >= 0)
    points = split_dataset(count_vectors, "point_id")
    model = fit_sparse_bayes(points.filter(F.col("split") == "train"), SPARSE_WIDTH)
    return confusion_counts(
        predict_sparse_bayes(model, points.filter(F.col("split") == "test"))
    )


def logistic_fit_standardized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit logistic regression on training records standardised to keep gradient descent stable."""
    fit, _ = logistic.fit_standardized_logistic(
        _training_points(spark, data_dir), CENSUS_WIDTH
    )
    return fit.to_frame(spark).withColumn("rounds_run", F.lit(fit.updates))


def logistic_fit_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit logistic regression to convergence on the unscaled training records."""
    train = _training_points(spark, data_dir)
    fit, objective = logistic.fit_converged_logistic(train, CENSUS_WIDTH)
    return fit.to_frame(spark).withColumn("objective", F.lit(objective).cast("double"))


def sparse_logistic_fit(
    spark: SparkSession, data_dir: str, positive: float = 1.0
) -> DataFrame:
    """Fit one-vs-rest logistic regression on sparse data by gradient descent, with no intercept."""
    labelled = filter_finite_labels(inputs.sparse_points(spark, data_dir))
    points = labelled.withColumn("label", (F.col("label") == positive).cast("double"))
    fit = logistic.fit_logistic(points, SPARSE_WIDTH)
    weights = fit.to_frame(spark).filter(F.col("term") < SPARSE_WIDTH)
    return weights.withColumnRenamed("term", "feature").withColumn(
        "rounds_run", F.lit(fit.updates)
    )


def logistic_score(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score all valid census records with each usable stored model and write the predictions."""
    points = inputs.census_points(spark, data_dir)
    margins = with_margins(
        points, inputs.read_income_models(spark, data_dir), CENSUS_WIDTH
    )
    predictions = logistic.classify_margins(
        margins.select("model_id", "record_id", "margin")
    )
    return write_table(
        predictions, output or make_unique_path(spark, "logistic-predictions")
    )


def tree_fit_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the income decision tree (max depth 10) on the training records and return its nodes."""
    return tree_fitting.fit_tree(
        _training_points(spark, data_dir), CENSUS_WIDTH
    ).to_frame(spark)


def tree_fit_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the income decision tree and return each leaf's decision rule and test metrics."""
    points = inputs.census_points(spark, data_dir)
    tree = tree_fitting.fit_tree(
        inputs.filter_labelled_points(points, "train"), CENSUS_WIDTH
    )
    rules = leaf_report(
        {"fitted": tree}, inputs.filter_labelled_points(points, "test"), FEATURE_FIELDS
    )
    return rules.drop("tree_name")


def tree_depth_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare training and test error at depths 1 to 10, to show where overfitting begins."""
    points = inputs.census_points(spark, data_dir)
    tree = tree_fitting.fit_tree(
        inputs.filter_labelled_points(points, "train"), CENSUS_WIDTH, max_depth=10
    )
    return tree_fitting.depth_sweep(
        tree, inputs.filter_labelled_points(points, "test"), range(1, 11)
    )


def tree_split_impurities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weighted impurity of every candidate root split on the training records."""
    return tree_fitting.split_impurities(_training_points(spark, data_dir))


def tree_score(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score all valid census records with each stored tree; write leaf numbers and predictions."""
    scored = predict_trees(
        _load_stored_trees(spark, data_dir), inputs.census_points(spark, data_dir)
    )
    predictions = scored.select("tree_name", "record_id", "leaf_no", "prediction")
    return write_table(
        predictions, output or make_unique_path(spark, "tree-predictions")
    )


def tree_leaf_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the decision rule, test record count and errors for each leaf of the stored trees."""
    test = inputs.filter_labelled_points(inputs.census_points(spark, data_dir), "test")
    return leaf_report(_load_stored_trees(spark, data_dir), test, FEATURE_FIELDS)


def tree_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature importances for each stored tree on the training records."""
    train = _training_points(spark, data_dir)
    return feature_importances(
        _load_stored_trees(spark, data_dir), train, FEATURE_FIELDS
    )


def _training_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.filter_labelled_points(inputs.census_points(spark, data_dir), "train")


def _load_stored_trees(spark: SparkSession, data_dir: str) -> dict[str, Tree]:
    return load_trees(read_table(spark, data_dir, "tree_nodes"), CENSUS_WIDTH)
