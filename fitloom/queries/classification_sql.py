"""DuckDB reference SQL for the ``classification`` queries that have exact results."""

from fitloom.queries import inputs_sql as given


def bayes_model(points: str) -> str:
    """Build SQL that fits naive Bayes on the labelled training rows of ``points``.

    The query returns one row per class and feature.
    """
    return f"""(
        WITH train AS (SELECT * FROM {points} WHERE dataset = 'train' AND label IS NOT NULL),
        sums AS (
            SELECT label, feature, count(*) AS n_rows, sum(x) AS total
            FROM (SELECT *, unnest(range(11))::INTEGER AS feature, unnest(features) AS x FROM train)
            GROUP BY ALL
        )
        SELECT label, feature, n_rows,
               ln((n_rows + 1) / (SELECT count(*) + count(DISTINCT label) FROM train)) AS log_prior,
               ln((total + 1) / (sum(total) OVER (PARTITION BY label) + 11)) AS log_theta
        FROM sums
    )"""


def _bayes_predictions(points: str, key: str) -> str:
    return f"""(
        WITH cells AS (
            SELECT {key}, label, unnest(range(11)) AS feature, unnest(features) AS x
            FROM {points} WHERE dataset = 'test'
        ),
        scores AS (
            SELECT {key}, cells.label, model.label AS class, log_prior + sum(x * log_theta) AS score
            FROM cells JOIN {bayes_model(points)} AS model USING (feature)
            GROUP BY {key}, cells.label, model.label, log_prior
        )
        SELECT {key}, label, first(class ORDER BY score DESC, class) AS prediction,
               sum(class * odds) / sum(odds) AS probability
        FROM (SELECT *, exp(score - max(score) OVER (PARTITION BY {key})) AS odds FROM scores)
        GROUP BY ALL
    )"""


BAYES_FIT = f"SELECT * FROM {bayes_model(given.CENSUS_POINTS)}"

BAYES_SCORE = f"SELECT * FROM {_bayes_predictions(given.CENSUS_POINTS, 'record_id')}"

INCOME_BAYES_STUDY = f"""
WITH points AS {given.CENSUS_LINE_POINTS}
SELECT (SELECT count(*) FROM points WHERE dataset = 'train') AS n_train,
       (SELECT count(*) FROM points WHERE dataset = 'test') AS n_test,
       sum((label = prediction)::INTEGER)::BIGINT AS n_correct,
       avg((label = prediction)::INTEGER) AS accuracy
FROM {_bayes_predictions("points", "line_id")}
"""

INCOME_BAYES_ERRORS = f"""
WITH points AS {given.CENSUS_LINE_POINTS}
SELECT line_id, label, prediction, pow(label - prediction, 2) AS squared_error,
       squared_error - min(squared_error) OVER () AS normalized_error
FROM {_bayes_predictions("points", "line_id")}
"""

LOGISTIC_SCORE = f"""
SELECT model_id, record_id, 1 / (1 + exp(-{given.MARGIN})) AS probability,
       ({given.MARGIN} > 0)::DOUBLE AS prediction
FROM (SELECT *, {given.unnest_models(given.INCOME_MODELS)} FROM {given.CENSUS_POINTS})
"""

_TREE_WALKS = f"""
WITH RECURSIVE nodes AS (
    SELECT * FROM tree_nodes
    WHERE (feature IS NULL AND leaf_class IN (0, 1))
       OR (feature BETWEEN 0 AND 10 AND isfinite(threshold))
),
starts AS (
    SELECT *, unnest((SELECT list(DISTINCT tree_name) FROM tree_nodes)) AS tree_name
    FROM {given.CENSUS_POINTS}
),
walks AS (
    SELECT *, 1::HUGEINT AS node_no FROM starts
    UNION ALL
    SELECT walks.* REPLACE (2 * walks.node_no + (features[feature + 1] > threshold)::INT AS node_no)
    FROM walks JOIN nodes USING (tree_name, node_no) WHERE feature IS NOT NULL
),
ends AS (
    SELECT tree_name, record_id, dataset, label, nodes.node_no AS leaf_no, leaf_class AS prediction
    FROM walks JOIN nodes USING (tree_name, node_no) WHERE feature IS NULL
)
"""

TREE_SCORE = f"""
{_TREE_WALKS}
SELECT tree_name, record_id, leaf_no, prediction
FROM starts LEFT JOIN ends USING (tree_name, record_id)
"""

TREE_LEAF_REPORT = f"""
{_TREE_WALKS},
linked AS (
    SELECT *, []::VARCHAR[] AS conditions FROM nodes WHERE node_no = 1
    UNION ALL
    SELECT child.*, list_append(conditions, concat_ws(' ',
        ['age', 'workclass', 'education', 'education_num', 'marital_status', 'occupation',
         'relationship', 'race', 'sex', 'hours_per_week', 'native_country'][parent.feature + 1],
        ['<=', '>'][child.node_no % 2 + 1], parent.threshold))
    FROM linked AS parent
    JOIN nodes AS child
      ON child.tree_name = parent.tree_name AND child.node_no // 2 = parent.node_no
    WHERE parent.feature IS NOT NULL
),
leaves AS (
    SELECT tree_name, node_no AS leaf_no, len(conditions)::INTEGER AS depth, leaf_class,
           CASE WHEN depth = 0 THEN 'always'
                ELSE array_to_string(conditions, ' and ') END AS rule_text
    FROM linked WHERE feature IS NULL
)
SELECT leaves.*, count(label) AS n_records, count(*) FILTER (label <> leaf_class) AS n_wrong,
       avg((label <> leaf_class)::INTEGER) AS error_rate
FROM leaves LEFT JOIN (SELECT * FROM ends WHERE dataset = 'test') USING (tree_name, leaf_no)
GROUP BY ALL
"""

TREE_SPLIT_IMPURITIES = f"""
WITH cells AS (
    SELECT label::INTEGER AS label, unnest(range(11))::INTEGER AS feature,
           unnest(features) AS threshold
    FROM {given.CENSUS_POINTS} WHERE dataset = 'train' AND label IS NOT NULL
),
sides AS (
    SELECT DISTINCT feature, threshold,
           count(*) OVER up_to AS n_left, count(*) OVER whole - n_left AS n_right,
           (sum(label) OVER up_to)::BIGINT AS n_left_ones,
           (sum(label) OVER whole)::BIGINT - n_left_ones AS n_right_ones
    FROM cells
    WINDOW whole AS (PARTITION BY feature), up_to AS (PARTITION BY feature ORDER BY threshold)
)
SELECT *, (2 * n_left_ones * (1 - n_left_ones / n_left)
           + 2 * n_right_ones * (1 - n_right_ones / n_right)) / (n_left + n_right) AS impurity
FROM sides WHERE n_right > 0
"""
