"""Classification trees stored as nodes keyed by ID, with prediction and reporting functions."""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.literals import constant
from fitloom.runtime.frames import (
    collect_model_rows,
    create_local_frame,
    with_column_evaluated_once,
)

ROOT = 1

_FLAT_NODES_TYPE = "array<struct<feature int, threshold double, left int, leaf_no bigint, prediction double>>"


class Node(NamedTuple):
    """A split on ``feature <= threshold``, or a leaf if ``feature`` is None.

    A fitted node also stores its training row count per class and the majority class.
    """

    feature: int | None
    threshold: float | None
    prediction: float | None
    class_counts: tuple[int, ...] = ()

    @property
    def is_leaf(self) -> bool:
        return self.feature is None

    @property
    def is_pure(self) -> bool:
        return sum(map(bool, self.class_counts)) <= 1


def node_depth(node_id: int) -> int:
    """Return the depth of a node, where the root has depth 0."""
    return node_id.bit_length() - 1


@dataclass(frozen=True)
class Tree:
    """Nodes keyed by ID. The root is 1; node n has left (<=) child 2n and right child 2n + 1."""

    nodes: Mapping[int, Node]

    @property
    def depth(self) -> int:
        return max(node_depth(node_id) for node_id, _ in self.reachable())

    @property
    def n_rows(self) -> int:
        """Number of training rows."""
        return sum(self.nodes[ROOT].class_counts) if ROOT in self.nodes else 0

    def reachable(self) -> Iterator[tuple[int, Node | None]]:
        """Yield reachable ``(node_id, node)`` pairs breadth-first, with None for missing nodes."""
        queue = [ROOT]
        for node_id in queue:
            node = self.nodes.get(node_id)
            yield node_id, node
            if node and not node.is_leaf:
                queue += [2 * node_id, 2 * node_id + 1]

    def cut_off(self, max_depth: int) -> "Tree":
        """Prune a fitted tree to ``max_depth``, merging sibling leaves with the same prediction."""
        nodes = {
            node_id: node
            for node_id, node in self.nodes.items()
            if node_depth(node_id) <= max_depth
        }
        for node_id in sorted(nodes, reverse=True):
            children = [
                child for child in (2 * node_id, 2 * node_id + 1) if child in nodes
            ]
            predictions = {
                nodes[child].prediction if nodes[child].is_leaf else None
                for child in children
            }
            if None not in predictions and len(predictions) < 2:
                nodes[node_id] = nodes[node_id]._replace(feature=None, threshold=None)
                for child in children:
                    del nodes[child]
        return Tree(nodes)

    def rules(self, feature_names: Sequence[str]) -> list[str]:
        """Return one decision rule per leaf, such as ``age > 30.0 and sex <= 0.0 => 1``."""
        leaves = [
            (node_id, node)
            for node_id, node in self.reachable()
            if node and node.is_leaf
        ]
        return [
            f"{self.rule(node_id, feature_names) if node_id > ROOT else ''} => {node.prediction:g}"
            for node_id, node in leaves
        ]

    def rule(self, node_id: int, feature_names: Sequence[str]) -> str:
        """Format the conditions on the decision path from the root to a node."""
        conditions = []
        while node_id > ROOT:
            node_id, is_right_child = divmod(node_id, 2)
            feature, threshold, *_ = self.nodes[node_id]
            conditions.append(
                f"{feature_names[feature]} {'>' if is_right_child else '<='} {threshold}"
            )
        return " and ".join(reversed(conditions)) or "always"

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return one row per node. ``n_ones`` is the node's training row count for class 1."""
        rows = [
            (
                node_id,
                node_depth(node_id),
                feature,
                threshold,
                sum(counts),
                sum(counts[1:2]),
                prediction,
            )
            for node_id, (feature, threshold, prediction, counts) in sorted(
                self.nodes.items()
            )
        ]
        return create_local_frame(
            spark,
            rows,
            "node_no bigint, depth int, feature int, threshold double, n_rows bigint, "
            "n_ones bigint, prediction double",
        )


def predict_tree(tree: Tree, df: DataFrame) -> DataFrame:
    """Score dense vectors with a tree, adding ``leaf_no`` and ``prediction`` columns."""
    return predict_trees({"": tree}, df).drop("tree_name")


def predict_trees(trees: Mapping[str, Tree], df: DataFrame) -> DataFrame:
    """Return one row per input row and tree, adding ``tree_name``, ``leaf_no`` and ``prediction``.

    The last two are null if traversal reaches a missing node. Nodes are stored in one array literal
    with one lookup per level, so the generated code grows with depth rather than tree size.
    """
    flat_nodes, roots = _flatten_trees(trees)
    node = F.col("slots")[F.col("slot")]
    goes_right = F.col("features")[node["feature"]] > node["threshold"]
    # Only split nodes have a left child, so a finished traversal keeps its current index.
    next_index = F.coalesce(node["left"] + goes_right.cast("int"), F.col("slot"))

    root_cols = F.inline(constant(roots, "array<struct<tree_name string, slot int>>"))
    traversal_df = with_column_evaluated_once(
        df, "slots", constant(flat_nodes, _FLAT_NODES_TYPE)
    ).select("*", root_cols)
    for _ in range(max((tree.depth for tree in trees.values()), default=0)):
        traversal_df = traversal_df.withColumn("slot", next_index)
    terminal_df = with_column_evaluated_once(traversal_df, "slot", F.col("slot"))
    output_cols = {name: node[name] for name in ("leaf_no", "prediction")}
    return terminal_df.withColumns(output_cols).drop("slots", "slot")


def leaf_report(
    trees: Mapping[str, Tree], df: DataFrame, feature_names: Sequence[str]
) -> DataFrame:
    """Report each reachable leaf's rule, record count and misclassifications on labelled data."""
    leaves_df = create_local_frame(
        df.sparkSession,
        [
            (
                name,
                node_id,
                node_depth(node_id),
                node.prediction,
                tree.rule(node_id, feature_names),
            )
            for name, tree in trees.items()
            for node_id, node in tree.reachable()
            if node and node.is_leaf
        ],
        "tree_name string, leaf_no bigint, depth int, leaf_class double, rule_text string",
    )
    is_misclassified = F.col("label") != F.col("prediction")
    leaf_counts_df = (
        predict_trees(trees, df)
        .groupBy("tree_name", "leaf_no")
        .agg(
            F.count("*").alias("n_records"),
            F.count_if(is_misclassified).alias("n_wrong"),
        )
    )
    return (
        leaves_df.join(leaf_counts_df, ["tree_name", "leaf_no"], "left")
        .fillna(0, ["n_records", "n_wrong"])
        .withColumn("error_rate", F.try_divide("n_wrong", "n_records"))
    )


def feature_importances(
    trees: Mapping[str, Tree], df: DataFrame, feature_names: Sequence[str]
) -> DataFrame:
    """Compute the Gini impurity decrease (``gain``) per tree and feature for binary labels.

    ``importance`` is ``gain`` divided by the tree's total gain. One scan counts the rows per leaf;
    rows that reach a missing node are excluded from all counts for that tree.
    """
    predictions_df = predict_trees(trees, df).filter(F.col("leaf_no").isNotNull())
    leaf_counts_df = predictions_df.groupBy("tree_name", "leaf_no").agg(
        F.count("*"), F.expr("count_if(label = 1)")
    )
    row_counts, positives = Counter(), Counter()
    for name, leaf_id, n_rows, n_positive in collect_model_rows(
        leaf_counts_df, 4, "the leaf counts"
    ):
        for level in range(node_depth(leaf_id) + 1):
            row_counts[name, leaf_id >> level] += n_rows
            positives[name, leaf_id >> level] += n_positive

    def compute_gain(name: str, node_id: int) -> float:
        left = (name, 2 * node_id)
        right = (name, 2 * node_id + 1)
        a, b = row_counts[left], row_counts[right]
        return (
            2 * (positives[left] * b - positives[right] * a) ** 2 / (a * b * (a + b))
            if a and b
            else 0.0
        )

    rows = []
    for name, tree in trees.items():
        gains_by_feature = [[] for _ in feature_names]
        for node_id, node in tree.nodes.items():
            if row_counts[name, node_id] and not node.is_leaf:
                gains_by_feature[node.feature].append(compute_gain(name, node_id))
        total = sum(map(sum, gains_by_feature)) or 1.0
        rows += [
            (
                name,
                feature,
                feature_names[feature],
                row_counts[name, ROOT],
                len(gains),
                sum(gains),
                sum(gains) / total,
            )
            for feature, gains in enumerate(gains_by_feature)
        ]
    return create_local_frame(
        df.sparkSession,
        rows,
        "tree_name string, feature int, field_name string, n_records bigint, n_splits bigint, "
        "gain double, importance double",
    )


def _flatten_trees(trees: Mapping[str, Tree]) -> tuple[list[dict], list[dict]]:
    """Flatten the trees into one node list with adjacent siblings, and record each root's index."""
    flat_nodes, roots = [], []
    for name, tree in trees.items():
        roots.append({"tree_name": name, "slot": len(flat_nodes)})
        next_index = len(flat_nodes) + 1
        for node_id, node in tree.reachable():
            if node is None:
                flat_nodes.append({})
            elif node.is_leaf:
                flat_nodes.append({"leaf_no": node_id, "prediction": node.prediction})
            else:
                split = {
                    "feature": node.feature,
                    "threshold": node.threshold,
                    "left": next_index,
                }
                flat_nodes.append(split)
                next_index += 2
    return flat_nodes, roots
