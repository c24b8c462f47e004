"""DuckDB reference SQL for the queries in ``preparation``."""

from fitloom.queries import inputs_sql as given

CENSUS_LABELED_POINTS = f"SELECT * FROM {given.CENSUS_POINTS}"

CENSUS_NORMALIZED_POINTS = f"""
WITH tolerant AS (
    SELECT line_id, dataset, ({given.strip_whitespace("income")} IN ('<=50K', '<=50K.'))::DOUBLE AS label,
           {given.census_features(given.strip_whitespace("{}"))} AS features
    FROM {given.CENSUS_LINES} WHERE status = 'ok'
)
SELECT tolerant.*, tolerant.label <> exact.label OR tolerant.features <> exact.features AS changed
FROM tolerant JOIN {given.CENSUS_LINE_POINTS} AS exact USING (line_id)
"""

CODED_CATEGORIES = """(
    SELECT record_id, field_name, category, list_position(categories, category) AS place,
           coalesce(place, other_code) AS code
    FROM census_records UNPIVOT INCLUDE NULLS (
        category FOR field_name IN (
            workclass, education, marital_status, occupation, relationship, race, sex,
            native_country
        )
    ) JOIN category_codes USING (field_name)
)"""

CATEGORY_COVERAGE = f"""
SELECT field_name, category, code, place IS NULL AS is_catch_all, count(*) AS n_records,
       count(*) / (SELECT count(*) FROM census_records) AS share
FROM {CODED_CATEGORIES} GROUP BY field_name, category, code, place
"""

DENSIFY_POINTS = f"SELECT * FROM {given.DENSIFIED_LINES}"

_LINE_CELLS = f"""(
    SELECT *, avg(x) OVER f AS mean,
           CASE WHEN min(x) OVER f < max(x) OVER f THEN stddev_samp(x) OVER f END AS std
    FROM (
        SELECT *, unnest(range(len(features)))::INTEGER AS feature, unnest(features) AS x
        FROM {given.DENSIFIED_LINES}
    )
    WINDOW f AS (PARTITION BY feature)
)"""

SCALE_UNIT_VARIANCE = f"""
SELECT line_id, feature, label, coalesce(x / std, 0) AS scaled FROM {_LINE_CELLS}
"""

STANDARDIZE_SPARSE_LINES = f"""
SELECT line_id, feature, label, coalesce((x - mean) / std, 0) AS z FROM {_LINE_CELLS}
"""

SCALE_SPARSE_POINTS = f"""
WITH cells AS {given.SPARSE_CELLS},
spread AS (SELECT feature, min(x) < max(x) AS varies, stddev_samp(x) AS std FROM cells GROUP BY ALL)
SELECT point_id, feature, CASE WHEN varies THEN amount / std ELSE 0 END AS scaled
FROM cells JOIN spread USING (feature) WHERE amount IS NOT NULL
"""

STANDARDIZE_FEATURES = f"""
SELECT track_id, feature, label, CASE WHEN std > 0 THEN (x - mean) / std ELSE 0 END AS z
FROM {given.TRACK_CELLS} JOIN {given.TRACK_STATISTICS} USING (feature)
"""

PROJECT_SCREENED_FEATURES = f"""
WITH screen AS (
    SELECT coalesce(list(feature ORDER BY feature), []) AS kept
    FROM {given.TRACK_STATISTICS} WHERE selected
)
SELECT track_id, label, kept, list_transform(kept, lambda j: features[j + 1]) AS features
FROM (SELECT *, (SELECT kept FROM screen) AS kept FROM {given.TRACKS})
"""

SPLIT_DATASET = f"SELECT track_id, label, {given.assign_split('track_id')} AS split FROM {given.TRACKS}"

SPLIT_COUNTS = f"""
SELECT name AS split, count(track_id) AS n_rows, n_rows / nullif(max(n_rows) OVER (), 0) AS share
FROM (VALUES ('train'), ('validation'), ('test'), ('total')) AS names(name)
LEFT JOIN ({SPLIT_DATASET}) AS sets ON name IN (sets.split, 'total')
GROUP BY name
"""

PREVIEW_POINTS = """
SELECT track_id, label, features, len(features)::INTEGER AS n_features
FROM track_points ORDER BY track_id LIMIT 5
"""
