import numpy as np

from fitloom.operators.quantiles import compute_value_distributions
from fitloom.runtime import frames
from fitloom.runtime.training_set import training_set
from tests.support.points import dense_points

SIZE = 16


def make_edge_case_features(n: int) -> np.ndarray:
    """Generate four feature columns that cover quantile edge cases.

    The columns are normally distributed, narrowly peaked with extreme outliers,
    low-cardinality with both signed zeros, and constant.
    """
    rng = np.random.default_rng(0)
    outliers = rng.choice([-1, 1], n) * 10.0 ** rng.uniform(-300, 300, n)
    peaked = np.where(rng.random(n) < 0.8, 1e9 + 1e-3 * rng.random(n), outliers)
    low_cardinality = rng.choice([-2.5, -0.0, 0.0, 7.0], n)
    return np.column_stack([rng.normal(size=n), peaked, low_cardinality, np.ones(n)])


def compute_value_profiles(spark, x: np.ndarray, n_partitions: int) -> list:
    points = dense_points(spark, x, np.zeros(len(x))).repartition(n_partitions)
    weighted = points.selectExpr("*", "if(id = 0, 900, 1 + id % 2) AS copies")
    with training_set(weighted, x.shape[1], "copies") as train:
        return compute_value_distributions(train, SIZE)


def test_quantiles_respect_row_weights_and_rank_error_bound(spark):
    x = make_edge_case_features(4000)
    weights = np.append(900, 1 + np.arange(1, len(x)) % 2)
    distributions = compute_value_profiles(spark, x, 3)
    for column, (values, counts) in zip(x.T, distributions):
        rows = np.sort(np.repeat(column, weights))
        np.testing.assert_array_equal(
            counts.cumsum(), np.searchsorted(rows, values, side="right")
        )
        assert (
            np.isin(values, rows).all() and column[0] in values and len(values) <= SIZE
        )

        exact = np.quantile(rows, np.arange(1, SIZE + 1) / SIZE, method="inverted_cdf")
        approx_ranks = counts.cumsum()[np.searchsorted(values, exact)]
        assert (
            approx_ranks - np.searchsorted(rows, exact, side="right")
            <= len(rows) / SIZE
        ).all()
    assert distributions[2][0].tolist() == [-2.5, 0, 7]


def test_quantiles_are_independent_of_partitioning_and_batching(spark, monkeypatch):
    x = make_edge_case_features(2000)
    expected = compute_value_profiles(spark, x, 1)
    monkeypatch.setattr(frames, "MAX_MODEL_VALUES", 800)
    n_partitions = 2 * spark.sparkContext.defaultParallelism + 1
    np.testing.assert_equal(compute_value_profiles(spark, x, n_partitions), expected)
