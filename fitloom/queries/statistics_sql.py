"""DuckDB reference SQL for the expected results of the queries in ``statistics``."""

from fitloom.queries import inputs_sql as given

LABEL_HISTOGRAM = """
SELECT label, count(*) AS n_rows FROM track_points WHERE isfinite(label) GROUP BY label
"""

FEATURE_CORRELATIONS = (
    f"SELECT feature, n_rows, r, selected FROM {given.TRACK_STATISTICS}"
)

FEATURE_MOMENTS = f"SELECT feature, n_rows, mean, std FROM {given.TRACK_STATISTICS}"

FEATURE_CORRELATION_MATRIX = f"""
WITH cells AS (
    SELECT feature_a, feature_b, features[feature_a + 1] AS a, features[feature_b + 1] AS b
    FROM (
        SELECT *, unnest(range(feature_b))::INTEGER AS feature_a
        FROM (SELECT features, unnest(range(12))::INTEGER AS feature_b FROM {given.TRACKS})
    )
)
SELECT feature_a, feature_b,
       CASE WHEN min(a) < max(a) AND min(b) < max(b) THEN covar_samp(a, b) ELSE 0 END AS covariance,
       CASE WHEN min(a) < max(a) AND min(b) < max(b) THEN corr(a, b) END AS r
FROM cells GROUP BY feature_a, feature_b HAVING count(*) > 1
"""

SPARSE_FEATURE_MOMENTS = f"""
SELECT feature, count(*) AS n_rows, count(*) FILTER (x <> 0) AS n_nonzero, avg(x) AS mean,
       CASE WHEN min(x) < max(x) THEN stddev_samp(x) ELSE 0 END AS std
FROM {given.SPARSE_CELLS} GROUP BY feature
"""

SCREEN_SPARSE_FEATURES = f"""
WITH cells AS (SELECT * FROM {given.SPARSE_CELLS} WHERE isfinite(label)),
against AS (SELECT *, unnest((SELECT list(DISTINCT label) FROM cells)) AS class FROM cells)
SELECT class AS label, feature, corr(x, (against.label = class)::DOUBLE) AS r
FROM against GROUP BY class, feature HAVING min(x) < max(x) AND isfinite(r) AND abs(r) > 0.15
"""
