"""DuckDB reference SQL for the final results of ``streams``, independent of batch boundaries."""

from fitloom.queries import inputs_sql as given
from fitloom.queries.classification_sql import bayes_model
from fitloom.queries.evaluation_sql import latest_entries


def _utc_date(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


STREAM_TRACK_INGEST = f"""
SELECT line_id, {_utc_date("arrived_at")} AS arrival_date, numbers[1] AS label,
       {given.ROUNDED_FEATURES} AS features
FROM {given.TRACK_LINE_NUMBERS} WHERE {given.is_vector("numbers", 13)}
"""

_NEWEST_MODEL = f"(SELECT * FROM {given.INCOME_MODELS} ORDER BY model_id DESC LIMIT 1)"

STREAM_INCOME_SCORING = f"""
SELECT line_id, model_id, 1 / (1 + exp(-{given.MARGIN})) AS probability,
       ({given.MARGIN} > 0)::DOUBLE AS prediction
FROM (SELECT *, {given.unnest_models(_NEWEST_MODEL)} FROM {given.CENSUS_LINE_POINTS})
"""

STREAM_LABEL_HISTOGRAM = f"""
SELECT {_utc_date("arrived_at")} AS arrival_date, label, count(*) AS n_rows
FROM track_points WHERE isfinite(label) GROUP BY ALL
"""

STREAM_FEATURE_STATISTICS = f"SELECT * FROM {given.TRACK_STATISTICS}"

STREAM_LATEST_PREDICTIONS = f"SELECT * FROM {latest_entries('track_id')}"

STREAM_DAILY_ERROR = f"""
SELECT model_name, {_utc_date("scored_at")} AS scored_date, count(*) AS n_entries,
       avg(pow(label - prediction, 2)) AS mse, sqrt(mse) AS rmse
FROM (SELECT DISTINCT ON (entry_id) * FROM prediction_log) JOIN track_points USING (track_id)
WHERE isfinite(label) AND isfinite(prediction) GROUP BY model_name, scored_date
"""

STREAM_BAYES_TRAINING = f"SELECT * FROM {bayes_model(given.CENSUS_LINE_POINTS)}"
