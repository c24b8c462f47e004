"""K-means for dense and sparse points.

``pyspark.ml`` fits one model per call and does not accept initial centres. Here all restarts, for
all values of k, are updated in the same pass: an elbow curve of a hundred runs scans the cached
points a dozen times instead of a thousand.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched, chain, cycle, islice
from operator import methodcaller

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.literals import constant
from fitloom.functions.vectors import first_index_of, squared_distances
from fitloom.operators.features import is_sparse
from fitloom.operators.scaling import Subspace
from fitloom.operators.splits import SEED
from fitloom.runtime.blocks import Block, SparseBlock
from fitloom.runtime.frames import (
    create_local_frame,
    batch_models,
    check_model_size,
    with_column_evaluated_once,
)
from fitloom.runtime.training_set import TrainingSet, training_set, with_block_columns


@dataclass(frozen=True)
class Clustering:
    """Cluster centres with each cluster's size, sum of distances and sum of squared distances."""

    centres: np.ndarray
    sizes: np.ndarray
    sum_distance: np.ndarray
    wssse: np.ndarray

    @classmethod
    def of_no_points(cls, centres: np.ndarray) -> "Clustering":
        return cls(
            centres, np.zeros(len(centres), np.int64), *np.zeros((2, len(centres)))
        )

    @property
    def ids(self) -> range:
        return range(len(self.centres))

    def largest_first(self) -> "Clustering":
        order = np.argsort(-self.sizes, kind="stable")
        return Clustering(*(values[order] for values in vars(self).values()))

    def to_frame(
        self, spark: SparkSession, ids: Sequence[int] | None = None
    ) -> DataFrame:
        """Return one row per cluster, identified by ``ids`` if given, otherwise by index."""
        id_type, ids = ("int", self.ids) if ids is None else ("bigint", ids)
        clusters_df = create_local_frame(
            spark,
            zip(ids, self.centres, self.sizes, self.sum_distance, self.wssse),
            f"cluster_id {id_type}, centre array<double>, n_points bigint, sum_distance double, "
            "wssse double",
        )
        return clusters_df.withColumn(
            "n_total", F.lit(int(self.sizes.sum())).cast("bigint")
        )


@dataclass(frozen=True)
class RestartConfig:
    """The number of random restarts, the maximum iterations per run and the random seed."""

    runs: int = 10
    max_iter: int = 10
    seed: int = SEED


def fit_kmeans(
    points: DataFrame,
    width: int,
    key: str,
    k: int,
    restarts: RestartConfig = RestartConfig(),
) -> Clustering:
    """Fit k-means with random restarts and return the best run, largest cluster first.

    ``key`` is the row id column used to sample initial centres. With fewer than ``k`` distinct
    points the result has no clusters.
    """
    (best,) = _fit_best_per_k(points, width, key, [k], restarts)
    return (
        best
        if len(best.centres) == k
        else Clustering.of_no_points(np.zeros((0, width)))
    )


def refine_centres(
    points: DataFrame, centres: np.ndarray, max_iter: int = 10
) -> Clustering:
    """Run k-means from the given centres, preserving order. Empty clusters keep their centres."""
    with training_set(points, centres.shape[1]) as train:
        return _run_batched_lloyd(train, [centres], max_iter)[0]


def sweep_k(
    points: DataFrame,
    width: int,
    key: str,
    k_values: Sequence[int],
    restarts: RestartConfig = RestartConfig(),
    subspace: Subspace | None = None,
) -> DataFrame:
    """Compute the elbow curve: the best run's flattened centres and costs for each k.

    If the points were projected onto a ``subspace``, the centres are expanded to full width.
    """
    rows = [
        (
            k,
            best.sizes.sum(),
            list(best.centres),
            best.sum_distance.sum(),
            best.wssse.sum(),
        )
        for k, best in zip(
            k_values, _fit_best_per_k(points, width, key, k_values, restarts)
        )
        if best.sizes.any()
    ]
    elbow_df = create_local_frame(
        points.sparkSession,
        rows,
        "k int, n_points bigint, centres array<array<double>>, sum_distance double, wssse double",
    )
    subspace = subspace or Subspace.whole(width)
    return elbow_df.withColumn(
        "centres", F.flatten(F.transform("centres", subspace.widen))
    )


def with_random_ranks(points: DataFrame, key: str, seed: int) -> DataFrame:
    """Add a pseudorandom ``rank``. If cached with the points, half the runs start from random rows.

    Sampling rows wastes centres on heavily duplicated points, while sampling distinct points
    ignores their frequency. Either strategy can converge to the worse local optimum.
    """
    return points.withColumn("rank", F.xxhash64(F.lit(seed), key))


def draw_starting_points(train: TrainingSet, n: int, seed: int) -> list[SparseBlock]:
    """Sample pools of up to ``n`` points: one of distinct points, then one per extra column.

    Each pool holds the points with the lowest hashes, computed from their values or read from the
    extra column, so the sample is independent of partitioning.
    """
    salts = (
        np.random.default_rng(seed).integers(2**64, size=train.width, dtype=np.uint64)
        | 1
    )
    # The zero vector hashes to zero and would always be sampled without this offset.
    hash_offset, width = salts.sum(), train.width

    def take_lowest_hashes(hashes: np.ndarray, points: Block) -> tuple:
        selected_indices = np.unique(hashes, return_index=True)[1][:n]
        return hashes[selected_indices], *points.take(selected_indices)

    def sample_block(block: Block) -> list[tuple]:
        pool_hashes = block.hashes(salts) + hash_offset, *block.extras.values()
        return [take_lowest_hashes(hashes, block) for hashes in pool_hashes]

    def merge_samples(left: tuple, right: tuple) -> tuple:
        hashes, *points = map(np.concatenate, zip(left, right))
        return take_lowest_hashes(hashes, SparseBlock(width, {}, *points))

    pools = train.fold(
        sample_block, lambda left, right: list(map(merge_samples, left, right))
    )
    return [
        SparseBlock(width, {}, *points)
        for _, *points in pools or np.zeros((1, 4, 0), int)
    ]


def fit_best_clusterings(
    train: TrainingSet,
    pools: Sequence[SparseBlock],
    k_values: Sequence[int],
    restarts: RestartConfig,
) -> list[Clustering]:
    """Return the run with the lowest WSSSE per k, drawing initial centres from pools round-robin.

    The number of centres is capped at the number of distinct points in the first pool.
    """
    n_runs = restarts.runs
    if min(k_values) < 1 or n_runs < 1:
        raise ValueError("k and the number of runs must be at least 1")
    check_model_size(max(k_values) * train.width, "the centres")
    rng = np.random.default_rng(restarts.seed)

    def sample_centres(pool: SparseBlock, k: int) -> np.ndarray:
        sample = pool.take(rng.permutation(len(pool))[: min(k, len(pools[0]))])
        return np.ascontiguousarray(
            SparseBlock(pool.width, {}, *sample).dense().features
        )

    initial_centres = (
        sample_centres(pool, k)
        for k in k_values
        for pool in islice(cycle(pools), n_runs)
    )
    results = chain.from_iterable(
        _run_batched_lloyd(train, batch, restarts.max_iter)
        for batch in batch_models(initial_centres, max(k_values) * train.width)
    )
    return [
        min(runs_for_k, key=lambda run: run.wssse.sum()).largest_first()
        for runs_for_k in batched(results, n_runs)
    ]


def assign_clusters(
    points: DataFrame, centres: np.ndarray, ids: Sequence[int]
) -> DataFrame:
    """Add each point's nearest ``cluster_id`` and its ``distance`` to that centre.

    Ties go to the first centre. The result is empty if there are no centres.
    """
    if is_sparse(points):
        cluster_ids = np.array(ids, np.int64)

        def assign_block(block: Block) -> tuple[np.ndarray, np.ndarray]:
            assignments, sq_distances = block.fastest().nearest(centres)
            return cluster_ids[assignments], np.sqrt(sq_distances)

        assignable_df = points.filter(F.lit(len(centres) > 0))
        schema = "cluster_id bigint, distance double"
        return with_block_columns(assignable_df, centres.shape[1], assign_block, schema)
    distances_df = with_column_evaluated_once(
        points, "squares", squared_distances("features", centres)
    )
    min_sq_distance = F.array_min("squares")
    cluster_id = constant(list(ids), "array<bigint>")[
        first_index_of(F.col("squares"), min_sq_distance)
    ]
    assigned_df = distances_df.withColumns(
        {"cluster_id": cluster_id, "distance": F.sqrt(min_sq_distance)}
    )
    return assigned_df.drop("squares").filter(F.lit(len(centres) > 0))


def clustering_cost(assigned_df: DataFrame, ids: Sequence[int]) -> DataFrame:
    """Sum distances and squared distances per cluster, including empty clusters, and overall."""
    distance = F.col("distance")
    costs_df = assigned_df.groupBy("cluster_id").agg(
        F.count("*"), F.sum(distance), F.sum(distance * distance)
    )
    costs = dict.fromkeys(ids, (0, 0.0, 0.0)) | {
        row[0]: row[1:] for row in costs_df.collect()
    }
    totals = [sum(cost[index] for cost in costs.values()) for index in (1, 2)]
    return create_local_frame(
        assigned_df.sparkSession,
        [(cluster_id, *cost, *totals) for cluster_id, cost in costs.items()],
        "cluster_id bigint, n_points bigint, sum_distance double, wssse double, "
        "total_sum_distance double, total_wssse double",
    )


def label_profile(points: DataFrame, clustering: Clustering) -> DataFrame:
    """Count points per label and cluster, including zero counts."""
    cluster_id = F.col("cluster_id")
    counts_df = (
        assign_clusters(points, clustering.centres, clustering.ids)
        .groupBy("label")
        .agg(
            F.array(
                *(F.count_if(cluster_id == index) for index in clustering.ids)
            ).alias("sizes"),
            F.count("*").alias("n_label"),
        )
    )
    sizes = F.col("sizes").cast("array<bigint>")
    exploded_df = counts_df.select(
        "*", F.posexplode(sizes).alias("cluster_id", "n_points")
    )
    centre = constant(clustering.centres, "array<array<double>>")[cluster_id].alias(
        "centre"
    )
    return exploded_df.select("cluster_id", "label", centre, "n_points", "n_label")


def _fit_best_per_k(
    points: DataFrame,
    width: int,
    key: str,
    k_values: Sequence[int],
    restarts: RestartConfig,
) -> list[Clustering]:
    with training_set(
        with_random_ranks(points, key, restarts.seed), width, "rank"
    ) as train:
        pools = draw_starting_points(
            train, restarts.runs * sum(k_values), restarts.seed
        )
        return fit_best_clusterings(train, pools, k_values, restarts)


def _run_batched_lloyd(
    train: TrainingSet, initial_centres: Sequence[np.ndarray], max_iter: int
) -> list[Clustering]:
    """Run Lloyd's algorithm for all initializations at once. Later passes skip converged runs."""
    if not train.n_rows or not len(initial_centres[0]):
        return [Clustering.of_no_points(centres) for centres in initial_centres]
    train, runs = train.mapped(methodcaller("fastest")), list(initial_centres)
    active_ids = list(range(len(runs)))
    for _ in range(max_iter):
        new_centres = dict(
            zip(active_ids, _cluster_means(train, [runs[i] for i in active_ids]))
        )
        active_ids = [
            i for i in active_ids if not np.array_equal(new_centres[i], runs[i])
        ]
        runs = [new_centres.get(i, centres) for i, centres in enumerate(runs)]
        if not active_ids:
            break
    return _measure(train, runs)


def _cluster_means(train: TrainingSet, runs: list[np.ndarray]) -> list[np.ndarray]:
    totals = train.fold(
        lambda block: np.vstack([block.cluster_totals(run) for run in runs])
    )
    sums, sizes = totals[:, :-1], totals[:, -1:]
    return _split_by_run(
        np.divide(sums, sizes, out=np.vstack(runs, dtype=float), where=sizes > 0), runs
    )


def _measure(train: TrainingSet, runs: list[np.ndarray]) -> list[Clustering]:
    def compute_costs(block: Block, centres: np.ndarray) -> np.ndarray:
        assignments, sq_distances = block.nearest(centres)
        weights = None, np.sqrt(sq_distances), sq_distances
        return np.column_stack(
            [np.bincount(assignments, w, len(centres)) for w in weights]
        )

    totals = train.fold(
        lambda block: np.vstack([compute_costs(block, run) for run in runs])
    )
    return [
        Clustering(centres, cost[:, 0].astype(np.int64), cost[:, 1], cost[:, 2])
        for centres, cost in zip(runs, _split_by_run(totals, runs))
    ]


def _split_by_run(stacked: np.ndarray, runs: list[np.ndarray]) -> list[np.ndarray]:
    return np.split(
        stacked, np.cumsum([len(centres) for centres in runs[:-1]], dtype=int)
    )
