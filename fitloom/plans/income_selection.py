"""Studies that select an income classifier's hyperparameters or terms using only training data."""

from collections.abc import Sequence
from itertools import product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.operators import onehot
from fitloom.operators.cross_validation import Candidate, cross_validate, fit_candidates
from fitloom.operators.evaluation import error_rate
from fitloom.operators.linear import LinearFit, LinearModel
from fitloom.operators.logistic import predict_logistic
from fitloom.operators.splits import assign_fold_index, assign_split_index
from fitloom.operators.tree import predict_trees
from fitloom.operators.tree_fitting import fit_trees
from fitloom.operators.tree_growing import IMPURITIES, TreeSettings
from fitloom.operators.tuning import find_best_index
from fitloom.plans.income import load_points
from fitloom.runtime.frames import collect_model_rows, create_local_frame
from fitloom.runtime.training_set import training_set
from fitloom.runtime.workspace import write_table, write_tables
from fitloom.sources import census
from fitloom.sources.census import (
    CENSUS_WIDTH,
    FEATURE_FIELDS,
    STANDARD_CODEBOOK,
    Codebook,
)
from fitloom.sources.formats import parse_census_lines, valid_lines
from fitloom.sources.ingest import load_lines

DEPTHS = (5, 10)
BIN_COUNTS = (8, 32)
SMOOTHINGS = (1.0, 0.01, 100.0)
REG_PARAMS = (0.01, 1e-5, 1.0)
NUM_FOLDS = 5


def tree_tuning_study(
    lines: DataFrame,
    output: str,
    codebook: Codebook = STANDARD_CODEBOOK,
    normalize: bool = False,
    impurities: Sequence[str] = IMPURITIES,
    depths: Sequence[int] = DEPTHS,
    bin_counts: Sequence[int] = BIN_COUNTS,
) -> dict[str, DataFrame]:
    """Grid search decision tree hyperparameters on an 80/20 holdout split of the training data.

    Reports: ``summary`` with each tree's rules and error rates (empty if there are no rows to fit),
    and ``best_rules``. Ties are broken by impurity name, then lowest max depth, then fewest bins.
    """
    spark = lines.sparkSession
    train, test = load_points(lines, output, codebook, normalize)
    train = train.withColumn(
        "use", F.when(assign_split_index("line_id") == 0, "fit").otherwise("held")
    )
    param_grid = sorted(set(product(impurities, depths, bin_counts)))
    tree_settings = [TreeSettings(*params) for params in param_grid]
    trees = fit_trees(train.filter("use = 'fit'"), CENSUS_WIDTH, tree_settings)

    trees_by_name = {str(params): tree for params, tree in zip(param_grid, trees)}
    scored = predict_trees(
        trees_by_name, train.unionByName(test.withColumn("use", F.lit("test")))
    )
    error_rates = {
        row[:2]: row.error_rate
        for row in error_rate(scored, "tree_name", "use").collect()
    }
    best_index = find_best_index(
        [error_rates.get((name, "held")) for name in trees_by_name]
    )
    rows = [
        (*params, tree.rules(FEATURE_FIELDS), tree.n_rows)
        + (
            *(
                error_rates.get((str(params), split))
                for split in ("fit", "held", "test")
            ),
            index == best_index,
        )
        for index, (params, tree) in enumerate(zip(param_grid, trees))
        if tree.n_rows
    ]
    summary = create_local_frame(
        spark,
        rows,
        "impurity string, max_depth int, max_bins int, rules array<string>, n_fit bigint, "
        "fit_error double, held_out_error double, test_error double, is_best boolean",
    )
    best_rules = summary.filter("is_best").select(F.explode("rules").alias("rule"))
    return write_tables({"summary": summary, "best_rules": best_rules}, output)


def model_selection_study(
    lines: DataFrame,
    output: str,
    codebook: Codebook = STANDARD_CODEBOOK,
    normalize: bool = False,
    smoothings: Sequence[float] = SMOOTHINGS,
    reg_params: Sequence[float] = REG_PARAMS,
) -> dict[str, DataFrame]:
    """Cross-validate naive Bayes and logistic regression, then refit and test the best model.

    Reports: ``summary`` (empty if fewer than two folds contain data) and the best ``model``, with
    its coefficients in unscaled feature units for use by ``score_lines``.
    """
    train, test = load_points(lines, output, codebook, normalize)
    candidates = [Candidate("bayes", value) for value in smoothings]
    candidates += [Candidate("logistic", value) for value in reg_params]
    train_with_folds = train.withColumn("fold", assign_fold_index("line_id", NUM_FOLDS))
    error_counts = cross_validate(train_with_folds, CENSUS_WIDTH, candidates)

    best_index, best_fit, test_error = (
        find_best_index(error_counts),
        LinearFit.without_rows(CENSUS_WIDTH),
        None,
    )
    if best_index is not None:
        best_fit = LinearFit(
            *fit_candidates(train, CENSUS_WIDTH, [candidates[best_index]]),
            train.count(),
        )
        test_error = (
            error_rate(predict_logistic(best_fit.model, test)).first().error_rate
        )
    summary = create_local_frame(
        lines.sparkSession,
        [
            (
                i,
                *candidate,
                best_fit.n_rows,
                n_wrong,
                i == best_index,
                test_error if i == best_index else None,
            )
            for i, (candidate, n_wrong) in enumerate(zip(candidates, error_counts))
        ],
        "candidate_no int, model_name string, setting double, n_train bigint, n_wrong bigint, "
        "is_best boolean, test_error double",
    )
    return write_tables(
        {"summary": summary, "model": best_fit.to_frame(lines.sparkSession)}, output
    )


def score_lines(
    lines: DataFrame,
    study_dir: str,
    codebook: Codebook = STANDARD_CODEBOOK,
    normalize: bool = False,
) -> DataFrame:
    """Classify valid census lines with the ``model_selection_study`` model in ``study_dir``."""
    terms = collect_model_rows(
        lines.sparkSession.read.parquet(f"{study_dir}/model"), 3, "the stored model"
    )
    model = LinearModel.of(np.array([row.coefficient for row in sorted(terms)], float))
    records = valid_lines(parse_census_lines(lines))
    records = census.normalize_census(records) if normalize else records
    scored = predict_logistic(model, census.encode_census(records, codebook))
    return scored.select("line_id", "probability", "prediction")


def onehot_study(
    lines: DataFrame, output: str, reg_param: float = 0.01
) -> dict[str, DataFrame]:
    """Fit logistic regression to convergence with one-hot encoded categorical features.

    The categories are learned from the normalised training data.

    Reports: ``terms`` with their frequencies, and ``summary`` with the coefficients and test error
    count (empty unless the training data contains both classes).
    """
    records = census.normalize_census(parse_census_lines(lines))
    loaded = load_lines(
        records.withColumn("label", census.income_label()), f"{output}/lines"
    )
    fields = census.NUMERIC_FIELDS, list(STANDARD_CODEBOOK)
    terms = write_table(
        onehot.count_terms(loaded.accepted("train"), *fields), f"{output}/terms"
    )
    term_sort_keys = collect_model_rows(
        terms.select(-F.col("n_rows"), "term_id"), 1, "the categories"
    )
    term_ids = np.array([term_id for _, term_id in sorted(term_sort_keys)], np.int64)

    def encode_dataset(dataset: str) -> DataFrame:
        return onehot.encode_terms(loaded.accepted(dataset), *fields, term_ids)

    rows = []
    if loaded.accepted("train").select("label").distinct().count() == 2:
        with training_set(encode_dataset("train"), len(term_ids), "label") as train:
            model, objective = onehot.fit_sparse_logistic(train, reg_param)
        metrics = error_rate(predict_logistic(model, encode_dataset("test"))).first()
        summary_stats = train.n_rows, metrics.n_pairs, objective, metrics.n_wrong
        rows = [
            (*term, *summary_stats)
            for term in zip([*term_ids, None], model.coefficients)
        ]
    coefficients = create_local_frame(
        lines.sparkSession,
        rows,
        "term_id bigint, coefficient double, n_train bigint, n_test bigint, objective double, "
        "n_wrong bigint",
    )
    named_coefficients = coefficients.join(terms, "term_id", "left").fillna(
        {"field_name": "intercept"}
    )
    summary = named_coefficients.select(
        "field_name", "category", *coefficients.columns[1:]
    )
    return write_tables({"summary": summary}, output) | {"terms": terms}
