"""Run studies and loads on plain text files, and queries on a data folder."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from fitloom.errors import FitloomError
from fitloom.operators.kmeans import RestartConfig
from fitloom.operators.logistic import PLAIN_DESCENT
from fitloom.operators.mixture_fitting import ConvergenceCriteria
from fitloom.operators.splits import SEED
from fitloom.operators.tree_growing import IMPURITIES, TreeSettings
from fitloom.plans import clustering, income, income_selection, regression
from fitloom.queries.catalog import all_queries
from fitloom.runtime.workspace import write_table
from fitloom.sources.census import STANDARD_CODEBOOK, Codebook
from fitloom.sources.ingest import PARTITION_COLUMN, validation_report
from fitloom.sources.readers import PARSERS, ingest_files
from fitloom.sources.stored import load_codebook
from fitloom.sources.text_files import read_lines, read_train_and_test_lines

Reports = dict[str, DataFrame]


def _option_spec(default, help_text: str, **overrides) -> dict:
    """Build ``add_argument`` kwargs, inferring the type from ``default``.

    A tuple or range default makes the option accept multiple values.
    """
    if isinstance(default, (tuple, range)):
        default, overrides = list(default), overrides | {
            "nargs": "+",
            "type": type(default[0]),
        }
    return {
        "type": type(default),
        "default": default,
        "help": f"{help_text} ({default})",
    } | overrides


_ARGUMENTS = {
    "format": {"choices": PARSERS},
    "model": {"choices": ["bayes", "tree", "logistic", "compare", "onehot"]},
    "name": {
        "choices": all_queries(),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "path": {"help": "a text file, a folder of them, or a pattern"},
    "train": {"help": "the training text files"},
    "test": {"help": "the test text files"},
    "data_dir": {"help": "a folder of Parquet tables"},
    "output": {"help": "a new folder for the results"},
    "study": {"help": "the output folder of a model selection"},
    "-k": _option_spec(5, "the number of clusters or mixture components"),
    "--bin-counts": _option_spec(
        income_selection.BIN_COUNTS, "bins per feature to try"
    ),
    "--centre": {"action": "store_true", "help": "also subtract each feature's mean"},
    "--codes": {
        "help": "a Parquet table of dictionaries to use instead of the standard ones"
    },
    "--depths": _option_spec(income_selection.DEPTHS, "tree depths to try"),
    "--descent-rounds": _option_spec(
        PLAIN_DESCENT.iterations, "most updates of a logistic descent"
    ),
    "--impurities": _option_spec(IMPURITIES, "impurities to try", choices=IMPURITIES),
    "--impurity": _option_spec(
        TreeSettings.impurity, "how a tree rates splits", choices=IMPURITIES
    ),
    "--iterations": _option_spec(5, "for the first fit"),
    "--ks": _option_spec(clustering.ELBOW_KS, "numbers of k-means clusters to try"),
    "--max-bins": _option_spec(TreeSettings.max_bins, "a tree's bins per feature"),
    "--max-depth": _option_spec(TreeSettings.max_depth, "a tree's greatest depth"),
    "--mixture-rounds": _option_spec(
        ConvergenceCriteria.max_iter, "most iterations of a mixture"
    ),
    "--no-look-ahead": {"action": "store_true", "help": "one pass per logistic update"},
    "--normalize": {
        "action": "store_true",
        "help": "forgive padded fields and dotted incomes",
    },
    "--output": {
        "help": "a new folder for the results, or the folder of a stream to resume"
    },
    "--penalties": _option_spec(
        income_selection.REG_PARAMS, "logistic penalties to try"
    ),
    "--penalty": _option_spec(
        PLAIN_DESCENT.reg, "the L2 penalty of a logistic or one-hot model"
    ),
    "--rounds": _option_spec(
        RestartConfig.max_iter, "most iterations of a k-means run"
    ),
    "--runs": _option_spec(RestartConfig.runs, "k-means runs per k"),
    "--scaled": {"action": "store_true", "help": "standardise the features first"},
    "--seed": _option_spec(SEED, "for random starts"),
    "--show": _option_spec(20, "rows to print per report"),
    "--smoothing": _option_spec(1.0, "added to every count of naive Bayes"),
    "--smoothings": _option_spec(
        income_selection.SMOOTHINGS, "naive Bayes smoothings to try"
    ),
    "--strict": {"action": "store_true", "help": "fail at the first invalid line"},
    "--test": {"help": "test files, to be kept apart from the training files in path"},
    "--tolerance": _option_spec(
        ConvergenceCriteria.tol, "the change of log-likelihood that ends a mixture"
    ),
}

_CENSUS_OPTIONS = ("--normalize", "--codes")
_CLASSIFIER_OPTIONS = (
    *("--smoothing", "--impurity", "--max-depth", "--max-bins"),
    *("--descent-rounds", "--penalty", "--no-look-ahead"),
)
_RESTART_OPTIONS = ("--runs", "--rounds", "--seed")
_CONVERGENCE_OPTIONS = ("--tolerance", "--mixture-rounds")


def _regression(spark: SparkSession, args: argparse.Namespace) -> Reports:
    """Fit and tune linear regression on label,f0,f1,... lines."""
    study = (
        regression.scaled_regression_study
        if args.scaled
        else regression.regression_study
    )
    return study(read_lines(spark, args.path), args.output, args.iterations)


def _classify(spark: SparkSession, args: argparse.Namespace) -> Reports:
    """Train an income classifier on census lines and test it."""
    study_args = _census_study_arguments(spark, args)
    tree_settings = TreeSettings(args.impurity, args.max_depth, args.max_bins)
    descent_settings = replace(
        PLAIN_DESCENT, iterations=args.descent_rounds, reg=args.penalty
    )
    match args.model:
        case "bayes":
            return income.naive_bayes_study(*study_args, args.smoothing)
        case "tree":
            return income.tree_study(*study_args, tree_settings)
        case "logistic":
            return income.logistic_study(
                *study_args, descent_settings, not args.no_look_ahead
            )
        case "compare":
            return income.classifier_comparison(
                *study_args, args.smoothing, tree_settings
            )
        case _:
            return income_selection.onehot_study(
                study_args[0], args.output, args.penalty
            )


def _tune_tree(spark: SparkSession, args: argparse.Namespace) -> Reports:
    """Choose an income tree's impurity, depth and bins on held-out training lines."""
    param_grid = args.impurities, args.depths, args.bin_counts
    return income_selection.tree_tuning_study(
        *_census_study_arguments(spark, args), *param_grid
    )


def _select_classifier(spark: SparkSession, args: argparse.Namespace) -> Reports:
    """Cross-validate naive Bayes and logistic regression, and save the best model."""
    study_args = _census_study_arguments(spark, args)
    return income_selection.model_selection_study(
        *study_args, args.smoothings, args.penalties
    )


def _score(spark: SparkSession, args: argparse.Namespace) -> Reports:
    """Classify census lines with the winner of an earlier select-classifier."""
    lines = read_lines(spark, args.path)
    codebook = _codebook(spark, args)
    scored_df = income_selection.score_lines(
        lines, args.study, codebook, args.normalize
    )
    return {"predictions": write_table(scored_df, args.output)}


def _mixture(spark: SparkSession, args: argparse.Namespace) -> Reports:
    """Fit a Gaussian mixture to scaled LibSVM lines."""
    lines = read_lines(spark, args.path)
    convergence = _convergence_from_args(args)
    return clustering.mixture_study(
        lines, args.output, args.k, args.centre, args.seed, convergence
    )


def _elbow(spark: SparkSession, args: argparse.Namespace) -> Reports:
    """Compute the k-means cost of scaled LibSVM lines for each k."""
    lines = read_lines(spark, args.path)
    return clustering.elbow_study(
        lines, args.output, args.ks, _restarts_from_args(args)
    )


def _select_clustering(spark: SparkSession, args: argparse.Namespace) -> Reports:
    """Select a k-means or mixture model by silhouette, and assign each LibSVM line to a cluster."""
    settings = args.ks, _restarts_from_args(args), args.k, _convergence_from_args(args)
    return clustering.selection_study(
        read_lines(spark, args.path), args.output, *settings
    )


def _profile(spark: SparkSession, args: argparse.Namespace) -> Reports:
    """Cluster scaled LibSVM lines and count their labels per cluster."""
    lines = read_lines(spark, args.path)
    return clustering.label_profile_study(
        lines, args.output, args.k, _restarts_from_args(args)
    )


def _kmeans(spark: SparkSession, args: argparse.Namespace) -> Reports:
    """Cluster lines of space-separated numbers."""
    lines = read_lines(spark, args.path)
    return clustering.kmeans_study(
        lines, args.output, args.k, restarts=_restarts_from_args(args)
    )


def _ingest(spark: SparkSession, args: argparse.Namespace) -> Reports:
    """Load text files into a typed table and quarantine invalid lines."""
    result = ingest_files(spark, args.format, args.path, args.output, args.test)
    return {"lines": result.rows.groupBy(PARTITION_COLUMN, "status").count()}


def _validate(spark: SparkSession, args: argparse.Namespace) -> Reports:
    """Count the invalid lines of each file."""
    parsed_df = PARSERS[args.format](read_lines(spark, args.path))
    return {"files": validation_report({args.format: parsed_df}, args.strict)}


def _query(spark: SparkSession, args: argparse.Namespace) -> Reports:
    """Run a predefined query on a data folder."""
    query = all_queries()[args.name]
    if "output" in inspect.signature(query).parameters:
        return {args.name: query(spark, args.data_dir, output=args.output)}
    result_df = query(spark, args.data_dir)
    return {
        args.name: write_table(result_df, args.output) if args.output else result_df
    }


def _census_study_arguments(spark: SparkSession, args: argparse.Namespace) -> tuple:
    lines = read_train_and_test_lines(spark, args.train, args.test)
    return lines, args.output, _codebook(spark, args), args.normalize


def _codebook(spark: SparkSession, args: argparse.Namespace) -> Codebook:
    return (
        load_codebook(spark.read.parquet(args.codes))
        if args.codes
        else STANDARD_CODEBOOK
    )


def _restarts_from_args(args: argparse.Namespace) -> RestartConfig:
    return RestartConfig(args.runs, args.rounds, args.seed)


def _convergence_from_args(args: argparse.Namespace) -> ConvergenceCriteria:
    return ConvergenceCriteria(args.tolerance, args.mixture_rounds)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="fitloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable[..., Reports], *arguments: str
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in (*arguments, "--show"):
            subparser.add_argument(argument, **_ARGUMENTS[argument])

    io_args = ("path", "output")
    census_args = ("train", "test", "output", *_CENSUS_OPTIONS)
    add_command("regression", _regression, *io_args, "--iterations", "--scaled")
    add_command("classify", _classify, "model", *census_args, *_CLASSIFIER_OPTIONS)
    add_command(
        "tune-tree",
        _tune_tree,
        *census_args,
        "--impurities",
        "--depths",
        "--bin-counts",
    )
    add_command(
        "select-classifier",
        _select_classifier,
        *census_args,
        "--smoothings",
        "--penalties",
    )
    add_command("score", _score, "study", *io_args, *_CENSUS_OPTIONS)
    add_command(
        "mixture", _mixture, *io_args, "-k", "--centre", "--seed", *_CONVERGENCE_OPTIONS
    )
    add_command("elbow", _elbow, *io_args, "--ks", *_RESTART_OPTIONS)
    add_command(
        "select-clustering",
        _select_clustering,
        *io_args,
        "--ks",
        "-k",
        *_RESTART_OPTIONS,
        *_CONVERGENCE_OPTIONS,
    )
    add_command("profile", _profile, *io_args, "-k", *_RESTART_OPTIONS)
    add_command("kmeans", _kmeans, *io_args, "-k", *_RESTART_OPTIONS)
    add_command("ingest", _ingest, "format", "path", "output", "--test")
    add_command("validate", _validate, "format", "path", "--strict")
    add_command("query", _query, "name", "data_dir", "--output")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, print the first rows of each report, and return the exit code."""
    args = _build_parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"fitloom {args.command}").getOrCreate()
    try:
        reports = args.run(spark, args)
    except FitloomError as error:
        print(f"fitloom: {error}", file=sys.stderr)
        return 1
    for name, report in reports.items():
        print(name)
        report.show(args.show, truncate=80)
    return 0
