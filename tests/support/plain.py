"""DuckDB input loaders and textbook NumPy reference models that rescan all rows on each iteration."""

import hashlib

import numpy as np

from fitloom.queries import inputs_sql as given
from fitloom.queries.streams_sql import STREAM_TRACK_INGEST
from fitloom.sources.census import FEATURE_FIELDS
from tests.support.compare import collect_rows, run_sql


def hash_to_unit_interval(keys) -> np.ndarray:
    digests = (hashlib.md5(f"42:{key}".encode()).hexdigest() for key in keys)
    return np.array([int(digest[:8], 16) / 2**32 for digest in digests])


def _load_points(
    sql: str, data_dir: str, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query (key, label, features) rows and return features, labels and key hashes in [0, 1)."""
    rows = sorted(collect_rows(run_sql(sql, data_dir)))
    features = (
        np.array([row[2] for row in rows], float) if rows else np.zeros((0, width))
    )
    return (
        features,
        np.array([row[1] for row in rows], float),
        hash_to_unit_interval(row[0] for row in rows),
    )


def load_tracks(data_dir: str):
    return _load_points(
        f"SELECT track_id, label, features FROM {given.TRACKS}", data_dir, 12
    )


def track_lines(data_dir: str):
    return _load_points(
        f"SELECT line_id, label, features FROM ({STREAM_TRACK_INGEST})", data_dir, 12
    )


def _load_census(data_dir: str, dataset: str, view: str):
    predicate = f"dataset = '{dataset}' AND label IS NOT NULL"
    return _load_points(
        f"SELECT * EXCLUDE (dataset) FROM {view} WHERE {predicate}", data_dir, 11
    )


def census(data_dir: str, dataset: str):
    return _load_census(data_dir, dataset, given.CENSUS_POINTS)[:2]


def load_census_lines_with_hashes(data_dir: str, dataset: str):
    return _load_census(data_dir, dataset, given.CENSUS_LINE_POINTS)


def census_lines(data_dir: str, dataset: str):
    return load_census_lines_with_hashes(data_dir, dataset)[:2]


def load_scaled_sparse_lines(data_dir: str):
    x, labels, _ = _load_points(f"SELECT * FROM {given.DENSIFIED_LINES}", data_dir, 0)
    return x * factors(x), labels


def vectors(data_dir: str):
    """Return the valid vectors and their line IDs."""
    sql = f"SELECT line_id, line_id AS id, features FROM {given.VECTOR_LINES} WHERE status = 'ok'"
    x, ids, _ = _load_points(sql, data_dir, 8)
    return x, ids.astype(int)


def sparse_points(data_dir: str):
    sql = f"SELECT point_id, label, list(x ORDER BY feature) FROM {given.SPARSE_CELLS} GROUP BY ALL"
    return _load_points(sql, data_dir, 2000)


def cluster_starts(data_dir: str):
    """Return the IDs, normalized weights, centres and covariances of valid stored components."""
    valid_components = []
    for cluster_id, weight, centre, flat_cov in sorted(
        collect_rows(run_sql("FROM cluster_starts", data_dir))
    ):
        values = np.array([weight, *centre, *flat_cov], float)
        if (
            (len(centre), len(flat_cov)) == (8, 64)
            and np.isfinite(values).all()
            and weight > 0
        ):
            covariance = np.reshape(flat_cov, (8, 8))
            if (covariance == covariance.T).all() and np.linalg.eigvalsh(
                covariance
            ).min() > 1e-12:
                valid_components.append((cluster_id, weight, centre, covariance))
    ids, weights, centres, covariances = map(np.array, zip(*valid_components))
    return ids, weights / weights.sum(), centres, covariances


def split(hashes: np.ndarray):
    return hashes < 0.8, (hashes >= 0.8) & (hashes < 0.9), hashes >= 0.9


def factors(x: np.ndarray) -> np.ndarray:
    has_variance = np.ptp(x, axis=0) > 0
    return has_variance / np.where(has_variance, x.std(axis=0, ddof=1), 1)


def z_scores(x: np.ndarray, like: np.ndarray | None = None) -> np.ndarray:
    like = x if like is None else like
    return (x - like.mean(axis=0)) * factors(like)


def add_intercept_column(x: np.ndarray) -> np.ndarray:
    return np.column_stack([x, np.ones(len(x))])


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


def gradient_descent_step(x, y, w, t, step, reg, link):
    return w - step / np.sqrt(t) * ((link(x @ w) - y) @ x / len(x) + reg * w)


@np.errstate(all="ignore")
def descent(x, y, iterations, step, reg, link=lambda margins: margins, intercept=True):
    """Run gradient descent and return the coefficients after each update."""
    w, history = np.zeros(x.shape[1]), []
    if intercept:
        x, w = add_intercept_column(x), np.append(w, 1.0)
    for t in range(1, iterations + 1):
        w_prev = w
        w = gradient_descent_step(x, y, w, t, step, reg, link)
        history.append(w)
        if t >= 2 and np.linalg.norm(w - w_prev) < 0.001 * max(np.linalg.norm(w), 1):
            break
    return history


@np.errstate(all="ignore")
def mse(x, y, w) -> float | None:
    error = ((add_intercept_column(x) @ w - y) ** 2).sum() / np.float64(len(x))
    return float(error) if np.isfinite(error) else None


def fit_ridge(x, y, reg) -> np.ndarray:
    """Fit ridge regression by least squares, augmenting the data with one penalty row per weight."""
    penalty = np.sqrt(reg * len(x)) * np.eye(x.shape[1], x.shape[1] + 1)
    x_centred = add_intercept_column(x - x.mean(axis=0))
    w = np.linalg.lstsq(
        np.vstack([x_centred, penalty]), np.append(y, np.zeros(x.shape[1]))
    )[0]
    return np.append(w[:-1], w[-1] - x.mean(axis=0) @ w[:-1])


def predict_naive_bayes(x, y, x_test, smoothing=1.0) -> np.ndarray:
    classes, class_counts = np.unique(y, return_counts=True)
    feature_sums = (
        np.array([x[y == label].sum(axis=0) for label in classes]) + smoothing
    )
    priors = (class_counts + smoothing) / (class_counts + smoothing).sum()
    scores = (
        np.log(priors)
        + x_test @ np.log(feature_sums / feature_sums.sum(axis=1, keepdims=True)).T
    )
    return classes[scores.argmax(axis=1)]


def evaluate_rule(rule: str, x: np.ndarray) -> np.ndarray:
    """Return a mask of the census points matching a rule such as ``age > 30.0 and sex <= 0.0``."""
    masks = [
        (x[:, FEATURE_FIELDS.index(name)] <= float(threshold)) == (operator == "<=")
        for name, operator, threshold in map(str.split, rule.split(" and "))
    ]
    return np.all(masks, axis=0)


def gini(y: np.ndarray, goes_left: np.ndarray) -> float:
    """Return the weighted Gini impurity of a split, multiplied by the row count."""
    child_labels = y[goes_left], y[~goes_left]
    return sum(
        2 * labels.sum() * (1 - labels.mean()) for labels in child_labels if len(labels)
    )


def entropy(y: np.ndarray, goes_left: np.ndarray) -> float:
    child_counts = (
        np.unique(labels, return_counts=True)[1]
        for labels in (y[goes_left], y[~goes_left])
    )
    return -sum(counts @ np.log(counts / counts.sum()) for counts in child_counts)


def tree_predictions(x, y, x_test, max_depth, impurity=gini) -> np.ndarray:
    """Fit a greedy decision tree with exhaustive threshold search and predict on ``x_test``."""
    predictions = np.full(len(x_test), float(y.mean() > 0.5))
    if max_depth and 0 < y.mean() < 1:
        splits = [
            (j, threshold)
            for j in range(x.shape[1])
            for threshold in np.unique(x[:, j])[:-1]
        ]
        if splits:
            j, threshold = min(
                splits,
                key=lambda candidate: impurity(y, x[:, candidate[0]] <= candidate[1]),
            )
            for compare in (np.less_equal, np.greater):
                train_mask = compare(x[:, j], threshold)
                test_mask = compare(x_test[:, j], threshold)
                child_data = x[train_mask], y[train_mask], x_test[test_mask]
                predictions[test_mask] = tree_predictions(
                    *child_data, max_depth - 1, impurity
                )
    return predictions


def nearest(x, centres):
    sq_distances = np.array([((x - centre) ** 2).sum(axis=1) for centre in centres])
    return sq_distances.argmin(axis=0), sq_distances.min(axis=0)


def run_lloyd_iterations(x, centres, iterations=10) -> np.ndarray:
    centres = np.array(centres, float)
    for _ in range(iterations):
        clusters, _ = nearest(x, centres)
        for cluster in np.unique(clusters):
            centres[cluster] = x[clusters == cluster].mean(axis=0)
    return centres


def median_kmeans_cost(x, k, runs=9) -> float:
    """Return the median sum of squared errors over k-means runs initialized from random rows."""
    rng = np.random.default_rng(0)
    initial_centres = (rng.choice(x, k, replace=False) for _ in range(runs))
    return np.median(
        [
            nearest(x, run_lloyd_iterations(x, centres))[1].sum()
            for centres in initial_centres
        ]
    )


@np.errstate(divide="ignore")
def posteriors(x, weights, means, covariances):
    log_joint = []
    for weight, mean, covariance in zip(weights, means, covariances):
        # Avoid np.linalg.solve: OpenBLAS can deadlock in a threaded solve after the fork that starts the JVM.
        sq_distances = ((x - mean) @ np.linalg.inv(covariance) * (x - mean)).sum(axis=1)
        log_det = np.linalg.slogdet(2 * np.pi * covariance)[1]
        log_joint.append(np.log(weight) - (sq_distances + log_det) / 2)
    log_density = np.logaddexp.reduce(log_joint, axis=0)
    return np.exp(log_joint - log_density), log_density


def em_step(x, weights, means, covariances):
    """Run one EM step and return the input mixture's log-likelihood and the updated parameters."""
    responsibilities, log_density = posteriors(x, weights, means, covariances)
    means = means.copy()
    covariances = covariances.copy()
    for component in np.flatnonzero(responsibilities.sum(axis=1)):
        means[component] = np.average(x, axis=0, weights=responsibilities[component])
        covariance = np.cov(x.T, aweights=responsibilities[component], bias=True)
        covariances[component] = covariance + 1e-6 * np.eye(x.shape[1])
    return log_density.sum(), (responsibilities.mean(axis=1), means, covariances)
