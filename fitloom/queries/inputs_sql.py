"""DuckDB reference SQL for the validated inputs in a data directory.

Each ``*_sql`` module defines the expected results used to test the corresponding Spark queries.
The SQL requires each table as a view of the same name and shares no logic with the Spark code.
"""

WHITESPACE_PATTERN = r"[ \t\r\n\v\f]"
IS_BLANK_LINE = f"(line IS NULL OR regexp_full_match(line, '{WHITESPACE_PATTERN}*'))"


def strip_whitespace(text: str) -> str:
    """Build SQL that strips leading and trailing whitespace."""
    return f"regexp_replace({text}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def number(text: str) -> str:
    """Build SQL that parses a decimal number, returning null if it is invalid or non-finite."""
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    value = f"try_cast({strip_whitespace(text)} AS DOUBLE)"
    matches = f"regexp_full_match({strip_whitespace(text)}, '{pattern}')"
    return f"CASE WHEN {matches} AND isfinite({value}) THEN {value} END"


def count_finite(values: str) -> str:
    """Build SQL that counts the finite elements in a list."""
    return f"len(list_filter({values}, lambda v: isfinite(v)))"


def is_vector(values: str, width: int) -> str:
    """Build SQL that checks whether a list has exactly ``width`` elements, all finite."""
    return f"(len({values}) = {width} AND {count_finite(values)} = {width})"


def is_strictly_ascending(values: str) -> str:
    """Build SQL that checks whether a list is strictly ascending."""
    in_order = f"list_filter({values}, lambda v, i: i = 1 OR v > {values}[i - 1])"
    return f"len({in_order}) = len({values})"


def unnest_models(models: str) -> str:
    """Build a SELECT expression that cross joins each row with the stored models."""
    return f"unnest((SELECT list(model) FROM {models} AS model), max_depth := 2)"


def assign_split(key: str) -> str:
    """Build SQL that assigns the train, validation or test split by hashing ``key``."""
    hash_fraction = f"('0x' || md5('42:' || {key})[:8])::BIGINT / 4294967296"
    return f"CASE WHEN {hash_fraction} < 0.8 THEN 'train' WHEN {hash_fraction} < 0.9 THEN 'validation' ELSE 'test' END"


def census_features(field_template: str = "{}") -> str:
    """Build SQL for the eleven features; ``field_template`` can clean each category first."""

    def encode_category(field_name: str) -> str:
        position = f"list_position(categories, {field_template.format(field_name)})"
        lookup = f"category_codes WHERE field_name = '{field_name}'"
        return f"(SELECT coalesce({position}, other_code) FROM {lookup})"

    demographic_codes = map(
        encode_category, ("marital_status", "occupation", "relationship", "race", "sex")
    )
    return (
        f"[age, {encode_category('workclass')}, {encode_category('education')}, education_num, {', '.join(demographic_codes)}, "
        f"hours_per_week, {encode_category('native_country')}]::DOUBLE[]"
    )


INCOME_LABEL = f"({strip_whitespace('income')} = '<=50K')::DOUBLE"

_ROUND_TO_FOUR_DECIMALS = "CASE WHEN abs(x) < 1e15 THEN round(x::VARCHAR::DECIMAL(38, 22), 4)::VARCHAR::DOUBLE ELSE x END"
ROUNDED_FEATURES = f"list_transform(numbers[2:], lambda x: {_ROUND_TO_FOUR_DECIMALS})"

TRACK_LINE_NUMBERS = f"""(
    SELECT *, list_transform(string_split(line, ','), lambda f: {number("f")}) AS numbers
    FROM track_lines
)"""

VECTOR_LINES = f"""(
    SELECT *, CASE WHEN status = 'ok' THEN numbers END AS features
    FROM (
        SELECT *, CASE WHEN {IS_BLANK_LINE} THEN 'blank'
                       WHEN list_count(numbers) < len(numbers) THEN 'not_number'
                       WHEN len(numbers) <> 8 THEN 'wrong_width'
                       ELSE 'ok' END AS status
        FROM (
            SELECT *, list_transform(string_split(line, ' '), lambda f: {number("f")}) AS numbers
            FROM vector_lines
        )
    )
)"""

CENSUS_LINES = f"""(
    SELECT *, CASE WHEN {IS_BLANK_LINE} THEN 'blank'
                   WHEN len(f) < 15 THEN 'too_short'
                   WHEN age >= 0 AND education_num >= 0 AND hours_per_week >= 0 THEN 'ok'
                   ELSE 'bad_number' END AS status
    FROM (
        SELECT *, {number("f[1]")} AS age, f[2] AS workclass, f[3] AS fnlwgt, f[4] AS education,
               {number("f[5]")} AS education_num, f[6] AS marital_status, f[7] AS occupation,
               f[8] AS relationship, f[9] AS race, f[10] AS sex, f[11] AS capital_gain,
               f[12] AS capital_loss, {number("f[13]")} AS hours_per_week,
               f[14] AS native_country, f[15] AS income
        FROM (SELECT *, string_split(line, ',') AS f FROM census_lines)
    )
)"""

SPARSE_LINES = f"""(
    SELECT *, CASE WHEN {IS_BLANK_LINE} THEN 'blank'
                   WHEN label IS NOT NULL AND list_count(amounts) = len(amounts)
                        AND len(list_filter(indices, lambda i: i >= 0)) = len(indices)
                        AND {is_strictly_ascending("indices")} THEN 'ok'
                   ELSE 'malformed' END AS status
    FROM (
        SELECT *, {number("words[1]")} AS label,
               list_transform(
                   words[2:], lambda w: try_cast(regexp_extract(w, '^([0-9]+):', 1) AS INTEGER) - 1
               ) AS indices,
               list_transform(
                   words[2:], lambda w: {number("regexp_extract(w, '^[0-9]+:(.*)', 1)")}
               ) AS amounts
        FROM (
            SELECT *, string_split_regex({strip_whitespace("line")}, '{WHITESPACE_PATTERN}+') AS words FROM sparse_lines
        )
    )
)"""

DENSIFIED_LINES = f"""(
    SELECT line_id, label,
           list_transform(
               range(coalesce(max(list_max(indices)) OVER () + 1, 0)),
               lambda j: coalesce(amounts[list_position(indices, j)], 0)
           ) AS features
    FROM {SPARSE_LINES} WHERE status = 'ok'
)"""

TRACKS = f"(SELECT * FROM track_points WHERE isfinite(label) AND {is_vector('features', 12)})"

TRACK_CELLS = f"""(
    SELECT track_id, label, unnest(range(12))::INTEGER AS feature, unnest(features) AS x
    FROM {TRACKS}
)"""

TRACK_STATISTICS = f"""(
    SELECT feature, count(*) AS n_rows, avg(x) AS mean,
           CASE WHEN min(x) < max(x) THEN stddev_samp(x) ELSE 0 END AS std,
           CASE WHEN min(x) < max(x) AND min(label) < max(label) THEN corr(x, label) END AS r,
           coalesce(abs(r) > 0.15, false) AS selected
    FROM {TRACK_CELLS} GROUP BY feature
)"""

SPARSE_POINTS = f"""(
    SELECT * FROM sparse_points
    WHERE len(indices) = len(amounts) AND {count_finite("amounts")} = len(amounts)
      AND len(list_filter(indices, lambda i: i BETWEEN 0 AND 1999)) = len(indices)
      AND {is_strictly_ascending("indices")}
)"""

SPARSE_CELLS = f"""(
    SELECT point_id, label, feature, amounts[list_position(indices, feature)] AS amount,
           coalesce(amount, 0) AS x
    FROM (SELECT *, unnest(range(2000))::INTEGER AS feature FROM {SPARSE_POINTS})
)"""

CENSUS_POINTS = f"""(
    SELECT record_id, dataset, {INCOME_LABEL} AS label, {census_features()} AS features
    FROM census_records
    WHERE {is_vector("[age, education_num, hours_per_week]", 3)}
      AND least(age, education_num, hours_per_week) >= 0
)"""

CENSUS_LINE_POINTS = f"""(
    SELECT line_id, dataset, {INCOME_LABEL} AS label, {census_features()} AS features
    FROM {CENSUS_LINES} WHERE status = 'ok'
)"""

INCOME_MODELS = f"""(
    SELECT * FROM linear_models
    WHERE task = 'income' AND isfinite(intercept) AND {is_vector("weights", 11)}
)"""

MARGIN = "(intercept + list_sum(list_transform(weights, lambda w, i: w * features[i])))"
