"""Test queries on small synthetic tables against hand-computed results."""

from datetime import timedelta
from math import inf, nan

import pytest

from fitloom.queries import (
    classification,
    evaluation,
    ingest,
    preparation,
    regression,
    statistics,
)
from tests.support import folders
from tests.support.compare import assert_rows_equal
from tests.support.folders import CENSUS_LINE, START_TIME

ONE_HOUR_LATER = START_TIME + timedelta(hours=1)
NEXT_DAY = START_TIME + timedelta(days=1)


def make_census_record(record_id, dataset, age, sex, income):
    fields = CENSUS_LINE.split(",")
    fields[0], fields[4], fields[9], fields[12], fields[14] = (
        age,
        13.0,
        sex,
        45.0,
        income,
    )
    return record_id, dataset, *fields, START_TIME


def make_track(track_id, label, feature_0, feature_1, arrived_at=START_TIME):
    return track_id, label, [feature_0, feature_1, *[5.0] * 10], arrived_at


TABLES = {
    "category_codes": folders.settings_tables()["category_codes"],
    "linear_models": [(1, "income", [-1.0] + [0.0] * 10, 40.0)],
    "tree_nodes": [
        ("aged", 1, 0, 35.0, None),
        ("aged", 2, None, None, 1.0),
        ("aged", 3, 8, 0.5, None),
        ("aged", 7, None, None, 0.0),
    ],
    "track_points": [
        make_track(1, 2000.0, 1.0, 1.0),
        make_track(2, 2000.0, 1.0, 3.0),
        make_track(3, 2003.0, 4.0, 2.0, NEXT_DAY),
        (4, nan, None, START_TIME),
    ],
    "census_records": [
        make_census_record(1, "test", 30.0, "Male", " <=50K\t"),
        make_census_record(2, "test", 40.0, "male", "<=50K."),
        make_census_record(3, "test", 40.0, None, "<=50K"),
        make_census_record(4, "test", 50.0, "", None),
        make_census_record(5, "train", 30.0, "Male", "<=50K"),
        make_census_record(6, "train", 50.0, "Male", ">50K"),
        make_census_record(7, "train", 60.0, "Male", ">50K"),
        make_census_record(8, "train", 60.0, None, "<=50K"),
    ],
    "prediction_log": [
        # Track 1: keep the latest prediction even though it arrived first, and drop its duplicate.
        (2, "m", 1, None, 1900.0, START_TIME, ONE_HOUR_LATER),
        *[(1, "m", 1, None, 2001.5, ONE_HOUR_LATER, START_TIME)] * 2,
        # Track 2: break timestamp ties by the highest entry ID.
        (3, "m", 2, None, 1900.0, START_TIME, START_TIME),
        (4, "m", 2, None, 1998.5, START_TIME, START_TIME),
        (5, "m", 3, None, 2003.0, START_TIME, START_TIME),
        (6, "m", 4, None, 2000.0, START_TIME, START_TIME),
        (7, "m", 99, None, 2000.0, START_TIME, START_TIME),
        # Model "M": an invalid latest prediction does not fall back to an older one.
        (8, "M", 1, None, 2000.0, START_TIME, START_TIME),
        (9, "M", 1, None, inf, ONE_HOUR_LATER, ONE_HOUR_LATER),
        (10, "M", 3, None, 2001.0, START_TIME, START_TIME),
        # Income predictions: record 1 is rescored, record 4 has no label, and 0.5 is not a class.
        (11, "c", None, 1, 0.0, START_TIME, START_TIME),
        (12, "c", None, 1, 1.0, ONE_HOUR_LATER, ONE_HOUR_LATER),
        *[(13, "c", None, 2, 1.0, START_TIME, START_TIME)] * 2,
        (14, "c", None, 3, 0.0, START_TIME, START_TIME),
        (15, "c", None, 4, 0.0, START_TIME, START_TIME),
        (16, "c", None, 5, 0.5, START_TIME, START_TIME),
        (17, "c", None, 6, 0.0, START_TIME, START_TIME),
    ],
    "sparse_points": [
        *[(point_id, 1.0, [0, 2], [2.0, 1.0]) for point_id in (1, 2)],
        (3, -1.0, [0, 1, 2], [0.0, 4.0, 1.0]),
        (4, -1.0, [2], [1.0]),
        (5, 1.0, [1, 1], [9.0, 9.0]),
    ],
    "sparse_lines": folders.make_line_rows(
        ["1 1:2", " 0\t3:4 ", "2 1:4 3:2", "1 2:1 2:1", None]
    ),
    "track_lines": folders.make_line_rows(
        ["1999" + ",0.00015" * 12, "1,2", "year,f0", " "]
    ),
    "vector_lines": folders.make_line_rows(
        ["1 2 3 4 5 6 7 8e1", "1 2 3 4 5 6 7  8", "1 2"]
    ),
    "census_lines": [
        (1, "train", "file", START_TIME, CENSUS_LINE),
        (2, "test", "file", START_TIME, CENSUS_LINE + ",extra"),
        (3, "test", "file", START_TIME, CENSUS_LINE.replace(">50K", "<=50K")),
        (4, "test", "file", START_TIME, "-" + CENSUS_LINE),
        (5, "test", "file", START_TIME, "41,Private"),
    ],
}

# Maps each query to (row filter, selected columns, expected rows).
CASES = {
    evaluation.attach_labels: (
        "true",
        "*",
        [
            ("M", 1, 9, inf, 2000.0, "matched"),
            ("M", 3, 10, 2001.0, 2003.0, "matched"),
            ("m", 1, 1, 2001.5, 2000.0, "matched"),
            ("m", 2, 4, 1998.5, 2000.0, "matched"),
            ("m", 3, 5, 2003.0, 2003.0, "matched"),
            ("m", 4, 6, 2000.0, None, "no_label"),
            ("m", 99, 7, 2000.0, None, "no_track"),
        ],
    ),
    evaluation.prediction_residuals: (
        "true",
        "*",
        [
            ("M", 3, 2003, 2001, 4, 0),
            ("m", 1, 2000, 2001.5, 2.25, 1),
            ("m", 2, 2000, 1998.5, 2.25, 1),
            ("m", 3, 2003, 2003, 0, 0),
        ],
    ),
    evaluation.mean_squared_error: (
        "true",
        "*",
        [("M", 1, 4, 2), ("m", 3, 1.5, 1.5**0.5)],
    ),
    evaluation.predicted_vs_actual_grid: (
        "model_name = 'm'",
        "*",
        [
            ("m", 2000, 1998, 1, 2.25),
            ("m", 2000, 2001, 1, 2.25),
            ("m", 2003, 2003, 1, 0),
        ],
    ),
    evaluation.largest_residuals: (
        "model_name = 'm'",
        "label place track_id",
        [
            (2000, 1, 1),
            (2000, 2, 2),
            (2003, 1, 3),
        ],
    ),
    evaluation.classification_accuracy: ("true", "*", [("c", 4, 1, 1, 1, 1, 0.5, 0.5)]),
    evaluation.misclassified_records: (
        "true",
        "*",
        [
            ("c", 2, 0, 1, "<=50K."),
            ("c", 3, 1, 0, "<=50K"),
        ],
    ),
    evaluation.error_rate_by_category: (
        "field_name IN ('race', 'sex')",
        "*",
        [
            ("c", "race", 1, 4, 2, 0.5),
            ("c", "sex", 0, 2, 2, 1),
            ("c", "sex", 1, 2, 0, 0),
        ],
    ),
    preparation.category_coverage: (
        "field_name = 'sex'",
        "*",
        [
            ("sex", None, 0, True, 2, 0.25),
            ("sex", "", 0, True, 1, 0.125),
            ("sex", "Male", 1, False, 4, 0.5),
            ("sex", "male", 0, True, 1, 0.125),
        ],
    ),
    preparation.census_labeled_points: (
        "record_id <= 2",
        "record_id label features",
        [
            (1, 1, [30, 1, 3, 13, 1, 5, 1, 1, 1, 45, 1]),
            (2, 0, [40, 1, 3, 13, 1, 5, 1, 1, 0, 45, 1]),
        ],
    ),
    preparation.densify_points: (
        "true",
        "line_id features",
        [
            (1, [2, 0, 0]),
            (2, [0, 0, 4]),
            (3, [4, 0, 2]),
        ],
    ),
    preparation.standardize_sparse_lines: (
        "line_id < 3",
        "line_id feature z",
        [
            (1, 0, 0.0),
            (1, 1, 0.0),
            (1, 2, -1.0),
            (2, 0, -1.0),
            (2, 1, 0.0),
            (2, 2, 1.0),
        ],
    ),
    preparation.preview_points: (
        "track_id > 2",
        "track_id n_features",
        [(3, 12), (4, None)],
    ),
    preparation.project_screened_features: (
        "true",
        "track_id kept features",
        [
            (1, [0], [1]),
            (2, [0], [1]),
            (3, [0], [4]),
        ],
    ),
    statistics.screen_sparse_features: (
        "true",
        "*",
        [
            (-1, 0, -1.0),
            (-1, 1, 3**-0.5),
            (1, 0, 1.0),
            (1, 1, -(3**-0.5)),
        ],
    ),
    statistics.sparse_feature_moments: (
        "feature BETWEEN 1 AND 3",
        "*",
        [
            (1, 4, 1, 1.0, 2.0),
            (2, 4, 4, 1, 0),
            (3, 4, 0, 0, 0),
        ],
    ),
    statistics.feature_moments: (
        "feature IN (1, 2)",
        "*",
        [(1, 3, 2, 1.0), (2, 3, 5, 0)],
    ),
    statistics.feature_correlations: (
        "feature < 3",
        "*",
        [
            (0, 3, 1.0, True),
            (1, 3, 0.0, False),
            (2, 3, None, False),
        ],
    ),
    statistics.feature_correlation_matrix: (
        "feature_b < 3",
        "*",
        [
            (0, 1, 0.0, 0.0),
            (0, 2, 0, None),
            (1, 2, 0, None),
        ],
    ),
    ingest.track_ingest: (
        "true",
        "line_id status",
        [
            (1, "ok"),
            (2, "wrong_width"),
            (3, "not_number"),
            (4, "blank"),
        ],
    ),
    ingest.vector_ingest: (
        "true",
        "line_id status",
        [
            (1, "ok"),
            (2, "not_number"),
            (3, "wrong_width"),
        ],
    ),
    ingest.sparse_ingest: (
        "line_id != 3",
        "line_id status indices",
        [
            (1, "ok", [0]),
            (2, "ok", [2]),
            (4, "malformed", None),
            (5, "blank", None),
        ],
    ),
    ingest.census_ingest: (
        "line_id IN (2, 4, 5)",
        "line_id status income",
        [
            (2, "ok", ">50K"),
            (4, "bad_number", None),
            (5, "too_short", None),
        ],
    ),
    classification.income_bayes_study: ("true", "*", [(1, 2, 1, 0.5)]),
    classification.income_bayes_errors: (
        "true",
        "*",
        [(2, 0, 0, 0, 0), (3, 1, 0, 1, 1)],
    ),
    classification.income_roc_curve: (
        "true",
        "*",
        [
            (1, 1, 10, 1, 0, 1, 0.5, 0, 0.75),
            (1, 2, 0, 2, 1, 2 / 3, 1, 1, 0.75),
        ],
    ),
    classification.tree_feature_importance: (
        "feature IN (0, 1, 8)",
        "*",
        [
            ("aged", 0, "age", 3, 1, 4 / 3, 1),
            ("aged", 1, "workclass", 3, 0, 0, 0),
            ("aged", 8, "sex", 3, 1, 0, 0),
        ],
    ),
    regression.year_model_backtest: (
        "true",
        "*",
        [
            (START_TIME.date(), 2, 0, None, None, None),
            (NEXT_DAY.date(), 1, 2, 9.0, 9.0, 9.0),
        ],
    ),
}


@pytest.fixture(scope="module")
def worked_dir(tmp_path_factory) -> str:
    return folders.write_folder(tmp_path_factory.mktemp("worked"), TABLES)


@pytest.mark.parametrize("query", CASES)
def test_query_returns_expected_rows(spark, worked_dir, query):
    predicate, columns, expected = CASES[query]
    assert_rows_equal(
        query(spark, worked_dir).filter(predicate).select(columns.split()), expected
    )
