"""DuckDB reference SQL for the stored-model queries in ``regression``."""

from fitloom.queries import inputs_sql as given

_YEAR_MODELS = f"""(
    SELECT * FROM linear_models
    WHERE task = 'year' AND isfinite(intercept) AND {given.is_vector("weights", 12)}
)"""

LINEAR_SCORE = f"""
SELECT model_id, track_id,
       CASE WHEN {given.is_vector("features", 12)} THEN {given.MARGIN} END AS prediction
FROM (SELECT *, {given.unnest_models(_YEAR_MODELS)} FROM track_points)
"""

SELECT_BEST_MODEL = f"""
WITH validation AS (SELECT * FROM {given.TRACKS} WHERE {given.assign_split("track_id")} = 'validation'),
errors AS (
    SELECT model_id, avg(pow({given.MARGIN} - label, 2)) AS mse
    FROM (SELECT *, {given.unnest_models(_YEAR_MODELS)} FROM validation)
    GROUP BY model_id HAVING isfinite(mse)
)
SELECT model_id, (SELECT count(*) FROM validation) AS n_validation, mse, sqrt(mse) AS rmse,
       mse IS NOT NULL AND row_number() OVER (ORDER BY mse NULLS LAST, model_id) = 1 AS is_best
FROM linear_models LEFT JOIN errors USING (model_id) WHERE task = 'year'
"""
