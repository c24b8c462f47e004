"""DuckDB reference SQL for the exact (non-approximate) queries in ``evaluation``."""

from fitloom.queries import inputs_sql as given
from fitloom.queries.preparation_sql import CODED_CATEGORIES


def latest_entries(key: str) -> str:
    """Build SQL that selects the latest log entry per model and non-null ``key``."""
    return f"""(
        SELECT model_name, {key}, entry_id, prediction, scored_at
        FROM prediction_log WHERE {key} IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY model_name, {key} ORDER BY scored_at DESC, entry_id DESC
        ) = 1
    )"""


_YEAR_PAIRS = f"""(
    SELECT model_name, track_id, label, prediction,
           (label - prediction) * (label - prediction) AS squared_error
    FROM {latest_entries("track_id")} JOIN track_points USING (track_id)
    WHERE isfinite(label) AND isfinite(prediction)
)"""

_INCOME_PAIRS = f"""(
    SELECT model_name, record_id, {given.INCOME_LABEL} AS label, prediction, income
    FROM {latest_entries("record_id")} JOIN census_records USING (record_id)
    WHERE income IS NOT NULL AND prediction IN (0, 1)
)"""

ATTACH_LABELS = f"""
SELECT model_name, entry.track_id, entry_id, prediction,
       CASE WHEN isfinite(track.label) THEN track.label END AS label,
       CASE WHEN track.track_id IS NULL THEN 'no_track'
            WHEN isfinite(track.label) THEN 'matched'
            ELSE 'no_label' END AS status
FROM {latest_entries("track_id")} AS entry
LEFT JOIN track_points AS track ON track.track_id = entry.track_id
"""

PREDICTION_RESIDUALS = f"""
SELECT * EXCLUDE (low, high),
       CASE WHEN low < high THEN (squared_error - low) / (high - low) ELSE 0 END AS normalized_error
FROM (
    SELECT *, min(squared_error) OVER model AS low, max(squared_error) OVER model AS high
    FROM {_YEAR_PAIRS} WINDOW model AS (PARTITION BY model_name)
)
"""

MEAN_SQUARED_ERROR = f"""
SELECT model_name, count(*) AS n_pairs, avg(squared_error) AS mse, sqrt(mse) AS rmse
FROM {_YEAR_PAIRS} GROUP BY model_name
"""

PREDICTED_VS_ACTUAL_GRID = f"""
SELECT model_name, floor(label) AS actual_year, floor(prediction) AS predicted_year,
       count(*) AS n_pairs, avg(squared_error) AS mse
FROM {_YEAR_PAIRS} GROUP BY ALL
"""

LARGEST_RESIDUALS = f"""
SELECT model_name, label, (row_number() OVER worst_first)::INTEGER AS place, track_id, prediction,
       squared_error
FROM {_YEAR_PAIRS}
WINDOW worst_first AS (PARTITION BY model_name, label ORDER BY squared_error DESC, track_id)
QUALIFY place <= 20
"""

CLASSIFICATION_ACCURACY = f"""
SELECT model_name, count(*) AS n_pairs,
       count(*) FILTER (prediction = 1 AND label = 1) AS true_ones,
       count(*) FILTER (prediction = 1 AND label = 0) AS false_ones,
       count(*) FILTER (prediction = 0 AND label = 0) AS true_zeros,
       count(*) FILTER (prediction = 0 AND label = 1) AS false_zeros,
       avg((prediction = label)::INTEGER) AS accuracy,
       avg((prediction <> label)::INTEGER) AS error_rate
FROM {_INCOME_PAIRS} GROUP BY model_name
"""

MISCLASSIFIED_RECORDS = f"SELECT * FROM {_INCOME_PAIRS} WHERE prediction <> label"

ERROR_RATE_BY_CATEGORY = f"""
SELECT model_name, field_name, code, count(*) AS n_pairs,
       count(*) FILTER (prediction <> label) AS n_wrong, n_wrong / n_pairs AS error_rate
FROM {_INCOME_PAIRS} JOIN {CODED_CATEGORIES} USING (record_id)
GROUP BY model_name, field_name, code
"""
