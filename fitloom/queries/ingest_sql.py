"""DuckDB reference SQL for the queries in ``ingest``."""

from fitloom.queries import inputs_sql as given

TRACK_INGEST = f"""
WITH cut AS (
    SELECT *, arg_min(len(numbers), line_id)
              FILTER (len(numbers) >= 2 AND list_count(numbers) = len(numbers)) OVER () AS expected
    FROM {given.TRACK_LINE_NUMBERS}
)
SELECT line_id,
       CASE WHEN {given.IS_BLANK_LINE} THEN 'blank'
            WHEN list_count(numbers) < len(numbers) THEN 'not_number'
            WHEN len(numbers) = expected THEN 'ok'
            ELSE 'wrong_width' END AS status,
       CASE WHEN status = 'ok' THEN numbers[1] END AS label,
       CASE WHEN status = 'ok' THEN {given.ROUNDED_FEATURES} END AS features
FROM cut
"""

CENSUS_INGEST = f"""
SELECT line_id, dataset, status,
       CASE WHEN status = 'ok' THEN
           COLUMNS(* EXCLUDE (line_id, dataset, status, file_name, arrived_at, line, f)) END
FROM {given.CENSUS_LINES}
"""

SPARSE_INGEST = f"""
WITH judged AS {given.SPARSE_LINES},
points AS (
    SELECT line_id, label, coalesce(max(list_max(indices)) OVER () + 1, 0) AS width,
           indices, amounts
    FROM judged WHERE status = 'ok'
)
SELECT line_id, status, points.* EXCLUDE (line_id) FROM judged LEFT JOIN points USING (line_id)
"""

VECTOR_INGEST = f"SELECT line_id, status, features FROM {given.VECTOR_LINES}"

FILE_VALIDATION_REPORT = f"""
WITH judged(table_name, file_name, line_id, valid) AS (
    SELECT 'track_lines', file_name, line_id, coalesce({given.is_vector("numbers", 13)}, false)
    FROM {given.TRACK_LINE_NUMBERS}
    UNION ALL SELECT 'census_lines', file_name, line_id, status = 'ok' FROM {given.CENSUS_LINES}
    UNION ALL SELECT 'sparse_lines', file_name, line_id, status = 'ok' FROM {given.SPARSE_LINES}
    UNION ALL SELECT 'vector_lines', file_name, line_id, status = 'ok' FROM {given.VECTOR_LINES}
)
SELECT table_name, file_name, count(*) AS n_lines, count(*) FILTER (NOT valid) AS n_invalid,
       min(line_id) FILTER (NOT valid) AS first_invalid_line_id, bool_and(valid) AS loadable
FROM judged GROUP BY ALL
"""
