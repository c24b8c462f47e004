"""Fit classification trees and evaluate candidate depths and root splits."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.operators.features import deduplicate_with_counts, explode_entries
from fitloom.operators.quantiles import compute_value_distributions
from fitloom.operators.tree import Tree, node_depth, predict_tree
from fitloom.operators.tree_growing import TreeSettings, grow_tree
from fitloom.runtime.frames import (
    collect_model_rows,
    create_local_frame,
    persisted_compactly,
)
from fitloom.runtime.totals import with_running_totals
from fitloom.runtime.training_set import training_set

_QUANTILES_PER_BIN = 32


def fit_tree(
    df: DataFrame,
    width: int,
    classes: int = 2,
    impurity: str = "gini",
    max_depth: int = 10,
    max_bins: int = 32,
) -> Tree:
    """Fit a greedy decision tree on dense vectors labelled 0 to ``classes - 1``.

    Features are treated as continuous. Those with at most ``max_bins`` distinct values use each as a
    candidate threshold; the rest are binned by frequency. Empty input produces an empty tree.
    """
    return fit_trees(df, width, [TreeSettings(impurity, max_depth, max_bins)], classes)[
        0
    ]


def fit_trees(
    df: DataFrame, width: int, configs: Sequence[TreeSettings], classes: int = 2
) -> list[Tree]:
    """Fit one tree per configuration from a shared cache of deduplicated rows.

    Configurations that differ only in depth share a fit, since pruning yields the shallower trees.
    """
    max_depth = max(config.max_depth for config in configs)
    fit_configs = {config: replace(config, max_depth=max_depth) for config in configs}
    n_quantiles = _QUANTILES_PER_BIN * max(config.max_bins for config in configs)
    with (
        persisted_compactly(deduplicate_with_counts(df, width)) as deduplicated_df,
        training_set(deduplicated_df, width, "label", "copies") as train,
    ):
        distributions = compute_value_distributions(train, n_quantiles)
        trees = {
            c: grow_tree(train, distributions, classes, c)
            for c in set(fit_configs.values())
        }
    return [trees[fit_configs[config]].cut_off(config.max_depth) for config in configs]


def depth_sweep(tree: Tree, test_df: DataFrame, depths: Sequence[int]) -> DataFrame:
    """Compute the training and test error of a fitted tree pruned to each depth.

    Pruning a greedy tree is equivalent to fitting a shallower one, so one fit and one scan of the
    test set cover all depths.
    """
    leaf_counts_df = predict_tree(tree, test_df).groupBy("leaf_no", "label").count()
    test_counts = collect_model_rows(leaf_counts_df, 3, "the leaf counts")
    train_counts = [
        (node_id, label, n)
        for node_id, node in tree.nodes.items()
        if node.is_leaf
        for label, n in enumerate(node.class_counts)
    ]

    def compute_error_rate(leaf_counts: Sequence[tuple], depth: int) -> float | None:
        n_misclassified = sum(
            n
            for leaf_id, label, n in leaf_counts
            if tree.nodes[leaf_id >> max(node_depth(leaf_id) - depth, 0)].prediction
            != label
        )
        return (
            n_misclassified / sum(n for *_, n in leaf_counts) if leaf_counts else None
        )

    n_test = sum(n for *_, n in test_counts)
    rows = [
        (
            depth,
            tree.n_rows,
            n_test,
            compute_error_rate(train_counts, depth),
            compute_error_rate(test_counts, depth),
        )
        for depth in depths
        if tree.nodes
    ]
    schema = "max_depth int, n_train bigint, n_test bigint, train_error double, test_error double"
    return create_local_frame(test_df.sparkSession, rows, schema)


def split_impurities(df: DataFrame) -> DataFrame:
    """Compute the weighted Gini impurity of every (feature, threshold) split for binary labels."""
    value_counts_df = (
        explode_entries(df, "label")
        .groupBy("feature", "value")
        .agg(F.count("*").alias("n"), F.count_if(F.col("label") == 1).alias("ones"))
    )
    splits_df = with_running_totals(
        value_counts_df, "feature", "value", ("n", "ones")
    ).select(
        "feature",
        F.col("value").alias("threshold"),
        F.col("n_so_far").alias("n_left"),
        (F.col("n_in_all") - F.col("n_so_far")).alias("n_right"),
        F.col("ones_so_far").alias("n_left_ones"),
        (F.col("ones_in_all") - F.col("ones_so_far")).alias("n_right_ones"),
    )

    def compute_weighted_gini(side: str) -> Column:
        n_rows = F.col(f"n_{side}")
        n_positive = F.col(f"n_{side}_ones")
        return 2.0 * n_positive * (n_rows - n_positive) / n_rows

    total_impurity = compute_weighted_gini("left") + compute_weighted_gini("right")
    return splits_df.filter(F.col("n_right") > 0).withColumn(
        "impurity", total_impurity / (F.col("n_left") + F.col("n_right"))
    )
