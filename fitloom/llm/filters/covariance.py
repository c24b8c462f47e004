"""Minimum-covariance-determinant (MCD) estimates for any number of groups at once.

A concentration step (C-step) keeps the points nearest to the current estimate and recomputes their
mean and covariance, which never increases the determinant (Rousseeuw and Van Driessen, 1999).
Every covariance is regularized by adding the identity matrix, so that a feature that is constant
in most of a group does not make it singular (Boudt et al., 2020). Estimates stay in DataFrames,
and matrices are stored as flat arrays.
"""

import math
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fitloom.llm.common.joins import broadcast_or_salted_join
from fitloom.runtime.workspace import ScratchSpace

_REWEIGHTING_LEVEL = 0.975

# Rank points by binned log distance to avoid sorting the points of a group.
_BINS_PER_LOG_UNIT = 16
_MIN_DISTANCE = 1e-3


def fit_mcd(
    points: DataFrame,
    n_features: int,
    scratch: ScratchSpace,
    support: float = 0.75,
    tolerance: float = 0.01,
    max_steps: int = 30,
) -> DataFrame:
    """Estimate ``centre`` and ``precision`` of the vectors ``x`` in each ``group``.

    C-steps start from both the classical estimate and the coordinate-wise median, and converge
    when no log determinant decreases by more than ``tolerance``. The estimate with the lower
    determinant is then reweighted once using all of its inliers. Each step is one aggregation
    over all points.
    """
    squared_distance = squared_mahalanobis_distance(n_features)
    moment_aggs = _moment_sums(n_features)
    estimates = scratch.stage(_starts(points, n_features))
    for _ in range(max_steps):
        distance_bin = F.floor(
            F.log(squared_distance + _MIN_DISTANCE) * _BINS_PER_LOG_UNIT
        ).alias("ring")
        bins = (
            broadcast_or_salted_join(points, estimates, "group")
            .groupBy("group", "start", F.col("log_det").alias("before"), distance_bin)
            .agg(*moment_aggs.values())
        )
        estimates = scratch.stage(
            _estimate_from_moments(
                _trimmed_moment_sums(bins, list(moment_aggs), support),
                n_features,
                support,
            )
        )
        if estimates.filter(F.col("before") - F.col("log_det") > tolerance).isEmpty():
            break
    best = F.min_by(F.struct("centre", "precision"), F.struct("log_det", "start"))
    raw_estimates = (
        estimates.groupBy("group").agg(best.alias("best")).select("group", "best.*")
    )
    inliers = broadcast_or_salted_join(points, raw_estimates, "group").filter(
        squared_distance <= chi_square_quantile(_REWEIGHTING_LEVEL, n_features)
    )
    reweighted = _estimate_from_moments(
        inliers.groupBy("group").agg(*moment_aggs.values()),
        n_features,
        _REWEIGHTING_LEVEL,
    )
    return scratch.stage(reweighted.select("group", "centre", "precision"))


def squared_mahalanobis_distance(n_features: int) -> Column:
    """Return the squared Mahalanobis distance of ``x`` from ``centre`` under ``precision``."""
    terms = (
        f"{2 - (i == j)} * precision[{i * n_features + j}]"
        f" * (x[{i}] - centre[{i}]) * (x[{j}] - centre[{j}])"
        for i, j in combinations_with_replacement(range(n_features), 2)
    )
    return F.expr(" + ".join(terms))


def chi_square_quantile(level: float, dof: int) -> float:
    low, high = 0.0, 10.0 * dof + 100
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (
            (middle, high) if _chi_square_cdf(middle, dof) < level else (low, middle)
        )
    return high


def _chi_square_cdf(value: float, dof: int) -> float:
    half = value / 2
    exponents = (dof / 2 + n for n in range(int(value) + 100))
    return sum(
        math.exp(a * math.log(half) - half - math.lgamma(a + 1)) for a in exponents
    )


def _moment_sums(n_features: int) -> dict[str, Column]:
    terms = {"n": "1D"} | {f"s{i}": f"x[{i}]" for i in range(n_features)}
    for i, j in combinations_with_replacement(range(n_features), 2):
        terms[f"s{i}_{j}"] = f"x[{i}] * x[{j}]"
    return {name: F.expr(f"sum({term}) AS {name}") for name, term in terms.items()}


def _starts(points: DataFrame, n_features: int) -> DataFrame:
    # The median aggregate stores a count per distinct value, so round to limit the cardinality.
    medians = F.array(
        *(F.expr(f"median(rint(x[{i}] * 8) / 8)") for i in range(n_features))
    )
    moments = points.groupBy("group").agg(
        *_moment_sums(n_features).values(), medians.alias("medians")
    )
    identity = F.lit([float(i == j) for i, j in product(range(n_features), repeat=2)])
    initial_estimates = F.array(
        F.struct("centre", "precision"),
        F.struct(F.col("medians").alias("centre"), identity.alias("precision")),
    )
    return (
        _estimate_from_moments(moments, n_features, share=1.0)
        .select("group", F.posexplode(initial_estimates).alias("start", "estimate"))
        .select("group", "start", "estimate.*", F.lit(math.inf).alias("log_det"))
    )


def _trimmed_moment_sums(
    bins: DataFrame, moment_cols: list[str], support: float
) -> DataFrame:
    """Sum moments over the nearest ``support`` fraction of points, prorating the boundary bin."""
    fit_window = Window.partitionBy("group", "start")
    n_closer = F.sum("n").over(fit_window.orderBy("ring")) - F.col("n")
    bin_weight = F.least(
        F.lit(1.0),
        (F.ceil(support * F.sum("n").over(fit_window)) - n_closer) / F.col("n"),
    )
    return (
        bins.withColumn("share", bin_weight)
        .filter("share > 0")
        .groupBy("group", "start", "before")
        .agg(*(F.expr(f"sum(share * {name}) AS {name}") for name in moment_cols))
    )


def _estimate_from_moments(
    moments: DataFrame, n_features: int, share: float
) -> DataFrame:
    """Compute an estimate from the moment sums of the nearest ``share`` of each group's points.

    A consistency factor corrects the covariance for trimming, assuming a normal distribution.
    """
    consistency_factor = share / _chi_square_cdf(
        chi_square_quantile(share, n_features), n_features + 2
    )
    covariance_entries = (
        f"{consistency_factor}D * (s{min(i, j)}_{max(i, j)} - s{i} * s{j} / n) / n + {int(i == j)}"
        for i, j in product(range(n_features), repeat=2)
    )
    swept = _sweep(F.expr(f"array({', '.join(covariance_entries)})"), n_features)
    estimate_cols = {
        "centre": F.expr(f"array({', '.join(f's{i} / n' for i in range(n_features))})"),
        "precision": F.transform("swept.matrix", lambda value: -value),
        "log_det": F.col("swept.log_det"),
    }
    with_estimate = moments.withColumn("swept", swept).withColumns(estimate_cols)
    return with_estimate.drop("swept", *_moment_sums(n_features))


def _sweep(matrix: Column, dim: int) -> Column:
    """Compute a positive definite matrix's negated inverse and ``log_det`` by Gauss-Jordan sweeps."""

    def sweep_pivot(state: Column, k: Column) -> Column:
        previous = state["matrix"]
        pivot = previous[k * dim + k]

        def update_entry(value: Column, index: Column) -> Column:
            i, j = (index / dim).cast("int"), index % dim
            return (
                F.when((i == k) & (j == k), -1 / pivot)
                .when((i == k) | (j == k), value / pivot)
                .otherwise(
                    value - previous[i * dim + k] * previous[k * dim + j] / pivot
                )
            )

        log_det = state["log_det"] + F.log(pivot)
        return F.struct(
            F.transform(previous, update_entry).alias("matrix"),
            log_det.alias("log_det"),
        )

    initial_state = F.struct(matrix.alias("matrix"), F.lit(0.0).alias("log_det"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(dim - 1)), initial_state, sweep_pivot)
