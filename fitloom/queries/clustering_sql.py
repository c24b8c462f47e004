"""DuckDB reference SQL for the stored-centre queries in ``clustering``."""

from fitloom.queries import inputs_sql as given

# A symmetric matrix is positive definite if all eight Gaussian elimination pivots are positive.
_CENTRES = f"""(
    WITH RECURSIVE elimination AS (
        SELECT cluster_id, centre, covariance AS m, 0 AS k FROM cluster_starts
        WHERE isfinite(weight) AND weight > 0
          AND {given.is_vector("centre", 8)} AND {given.is_vector("covariance", 64)}
          AND covariance = list_transform(range(64), lambda c: covariance[c % 8 * 8 + c // 8 + 1])
        UNION ALL
        SELECT cluster_id, centre,
               list_transform(range(64), lambda c:
                   m[c + 1] - m[c // 8 * 8 + k + 1] * m[k * 8 + c % 8 + 1] / m[k * 9 + 1]),
               k + 1
        FROM elimination WHERE k < 8 AND m[k * 9 + 1] > 0
    )
    SELECT cluster_id, centre FROM elimination WHERE k = 8
)"""

ASSIGN_CLUSTERS = f"""
SELECT line_id, cluster_id,
       sqrt(list_sum(list_transform(centre, lambda c, i: pow(features[i] - c, 2)))) AS distance
FROM (SELECT *, {given.unnest_models(_CENTRES)} FROM {given.VECTOR_LINES} WHERE status = 'ok')
QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY distance, cluster_id) = 1
"""

CLUSTERING_COST = f"""
SELECT *, sum(sum_distance) OVER () AS total_sum_distance, sum(wssse) OVER () AS total_wssse
FROM (
    SELECT cluster_id, count(line_id) AS n_points, coalesce(sum(distance), 0) AS sum_distance,
           coalesce(sum(distance * distance), 0) AS wssse
    FROM {_CENTRES} LEFT JOIN ({ASSIGN_CLUSTERS}) USING (cluster_id) GROUP BY cluster_id
)
"""
