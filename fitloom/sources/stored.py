"""Load category mappings and models from tables.

These tables do not grow with the data. They are collected to the driver with a size check and
embedded in the query plan as literals, so scoring needs neither a join nor a shuffle.
"""

from collections import defaultdict
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.functions.encoding import CategoryMapping
from fitloom.functions.scalars import is_finite
from fitloom.functions.vectors import is_dense_vector
from fitloom.operators.linear import LinearModel
from fitloom.operators.mixture import Mixture, is_covariance
from fitloom.operators.tree import Node, Tree
from fitloom.runtime.frames import collect_model_rows, check_model_size
from fitloom.sources.census import FIELDS, Codebook


class StoredClusters(NamedTuple):
    """Cluster ids in ascending order, and their mixture components in the same order."""

    ids: list[int]
    mixture: Mixture


def load_codebook(df: DataFrame) -> Codebook:
    """Load the census category mappings from ``field_name, categories, other_code`` rows."""
    rows = collect_model_rows(
        df.filter(F.col("field_name").isin(*FIELDS)), 3, "the dictionaries"
    )
    check_model_size(sum(len(row.categories) for row in rows), "the dictionaries")
    return {
        row.field_name: CategoryMapping(tuple(row.categories), row.other_code)
        for row in rows
    }


def load_linear_models(df: DataFrame, task: str, width: int) -> dict[int, LinearModel]:
    """Load all models for a task, ordered by id. Models of the wrong width get NaN weights."""
    weights = F.when(F.size("weights") == width, F.col("weights"))
    task_df = df.filter(F.col("task") == task).select("model_id", weights, "intercept")
    return {
        model_id: LinearModel.of(
            np.array([*(weights or [None] * width), intercept], float)
        )
        for model_id, weights, intercept in sorted(
            collect_model_rows(task_df, width + 2, "the models")
        )
    }


def load_usable_models(df: DataFrame, task: str, width: int) -> dict[int, LinearModel]:
    """Load a task's models with ``width`` finite weights and a finite intercept, ordered by id."""
    models = load_linear_models(df, task, width)
    return {model_id: model for model_id, model in models.items() if model.is_finite}


def load_trees(df: DataFrame, width: int) -> dict[str, Tree]:
    """Load two-class trees by name. Invalid nodes are dropped, truncating any path through them."""
    is_leaf = F.col("feature").isNull() & F.col("leaf_class").isin(0.0, 1.0)
    is_split = F.col("feature").between(0, width - 1) & is_finite(F.col("threshold"))
    flagged_df = df.withColumn("usable", is_leaf | is_split)
    nodes_by_tree: dict[str, dict[int, Node]] = defaultdict(dict)
    for row in collect_model_rows(flagged_df, len(flagged_df.columns), "the trees"):
        nodes = nodes_by_tree[row.tree_name]
        if row.usable:
            nodes[row.node_no] = Node(row.feature, row.threshold, row.leaf_class)
    return {name: Tree(nodes_by_tree[name]) for name in sorted(nodes_by_tree)}


def load_clusters(df: DataFrame, width: int) -> StoredClusters:
    """Load the components with a positive weight, a finite centre and a valid covariance matrix."""
    candidates_df = df.filter(
        is_finite(F.col("weight"))
        & (F.col("weight") > 0)
        & is_dense_vector(F.col("centre"), width)
        & is_dense_vector(F.col("covariance"), width * width)
    ).select("cluster_id", "weight", "centre", "covariance")
    rows = sorted(
        collect_model_rows(candidates_df, (width + 1) ** 2, "the cluster starts")
    )
    valid_rows = [
        row for row in rows if is_covariance(np.reshape(row.covariance, (width, width)))
    ]
    weights = np.array([row.weight for row in valid_rows])
    mixture = Mixture(
        weights / weights.sum(),
        np.reshape([row.centre for row in valid_rows], (-1, width)),
        np.reshape([row.covariance for row in valid_rows], (-1, width, width)),
    )
    return StoredClusters([row.cluster_id for row in valid_rows], mixture)
