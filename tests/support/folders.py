"""Builders for small test data directories. All rows, including malformed text, are synthetic."""

import random
from datetime import UTC, datetime, timedelta
from math import inf, nan
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from fitloom.sources.census import FIELDS, NUMERIC_FIELDS, STANDARD_CODEBOOK
from fitloom.sources.tables import SCHEMAS

Tables = dict[str, list[tuple]]

START_TIME = datetime(2024, 3, 1, tzinfo=UTC)
CENSUS_LINE = (
    "41,Private,120000,Bachelors,13,Married-civ-spouse,Sales,Husband,White,Male,0,0,45,"
    "United-States,>50K"
)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_ARROW_TYPES |= {
    f"array<{name}>": pa.list_(element) for name, element in _ARROW_TYPES.items()
}

_BLANK_LINES = [None, "", " ", "\t\r", "\x0b\f\n", "\u00a0", "\ufeff", "\x1c"]
_UNUSUAL_NUMBERS = [
    *("+1", "5.", ".5", "1e-3", "2E+0", "007", "-0"),
    *("\t3\r", "\x0b4\f", "1\n", "1e-999"),
]
_INVALID_NUMBERS = [
    *(
        "",
        ".",
        "-",
        "e5",
        "1e",
        "1e+",
        "--1",
        "1.2.3",
        "1d",
        "1f",
        "0x1p3",
        "1_0",
        "NaN",
        "inf",
    ),
    *(
        "Infinity",
        "1e999",
        "9" * 400,
        "\u0663",
        "\uff11",
        "1\u00a0",
        "\ufeff1",
        "\x001",
        "1\x1f",
    ),
]
_ROUNDING_EDGE_CASES = [
    "0.00015",
    "-0.03125",
    "2.00005",
    "-0.00005",
    "0.00004999",
    "1.00115",
    "-0.00001",
]


def write_file(path: Path, table_name: str, rows: list[tuple]) -> None:
    """Write rows to a single Parquet file using the schema of ``table_name``."""
    fields = [column.split() for column in SCHEMAS[table_name].split(", ")]
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in fields])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path
    )


def write_folder(folder: Path, tables: Tables, files: int = 3) -> str:
    """Write every table as part files with rows in random order. Omitted tables are written empty."""
    for name in SCHEMAS:
        rows = list(tables.get(name, []))
        random.Random(0).shuffle(rows)
        for part in range(files):
            write_file(
                folder / f"{name}.parquet" / f"{part}.parquet", name, rows[part::files]
            )
    return str(folder)


def make_line_rows(lines: list[str | None]) -> list[tuple]:
    return [
        (i, f"file-{i // 150}", _timestamp_at(i // 150 * 11), line)
        for i, line in enumerate(lines, 1)
    ]


def settings_tables() -> Tables:
    """Return category codebooks and stored models, including invalid models."""
    year_weights = [2.0, -1.0, 0.5, 0.0, 0.0, 0.0, 0.1, 0.0, 0.0, 1.0, 0.0, 0.0]
    income_weights = [-0.04, 0.0, 0.02, -0.4, 0.9, 0.1, 0.1, 0.0, 0.0, -0.04, 0.01]
    identity = np.eye(8).ravel().tolist()
    deep_tree_nodes = [
        ("chain", 2**level, 0, 95.0 - level, None) for level in range(63)
    ]
    deep_tree_nodes += [
        ("chain", 2**level + 1, None, None, level % 2) for level in range(1, 63)
    ]
    return {
        "category_codes": [
            (name, *encoding) for name, encoding in STANDARD_CODEBOOK.items()
        ],
        "linear_models": [
            (1, "year", [0.0] * 12, 1990.0),
            (2, "year", year_weights, 1995.0),
            (3, "year", year_weights, 1995.0),
            (4, "year", [nan] * 12, 1.0),
            (5, "year", year_weights[:11], 1.0),
            (6, "year", [None, *year_weights[1:]], 1.0),
            (7, "year", year_weights, inf),
            (8, "year", [1e200] * 12, 0.0),
            (9, "income", income_weights, 5.5),
            (10, "income", [0.0] * 11, 0.0),
            (11, "income", [200 * weight for weight in income_weights], 1000.5),
            (12, "income", [], 0.0),
            (13, "Income", income_weights, 0.0),
        ],
        "tree_nodes": [
            ("stump", 1, 0, 40.0, None),
            ("stump", 2, None, None, 1.0),
            ("stump", 3, None, None, 0.0),
            ("stump", 6, None, None, 1.0),
            ("Stump", 1, None, None, 0.0),
            ("holes", 1, 8, 0.0, None),
            ("holes", 2, 3, 9.5, None),
            ("holes", 3, 9, 40.0, None),
            ("holes", 4, 11, 1.0, None),
            ("holes", 5, None, None, 2.0),
            ("holes", 7, None, None, 1.0),
            ("holes", 8, None, None, 1.0),
            ("rootless", 1, 0, nan, None),
            ("rootless", 0, None, None, 1.0),
            ("rootless", -1, None, None, 1.0),
            *deep_tree_nodes,
        ],
        "cluster_starts": [
            (-4, 2.0, [0.0] * 8, identity),
            (7, 1.0, [4.0] * 8, [2 * value for value in identity]),
            (8, 1.0, [4.0] * 8, identity),
            (2**40, 0.5, [8.0, 0.0] * 4, identity),
            (20, 0.5, [1e4] * 8, identity),
            (30, 0.0, [1.0] * 8, identity),
            (31, nan, [1.0] * 8, identity),
            (32, 1.0, [1.0] * 7, identity),
            (33, 1.0, [1.0] * 8, [1.0] * 64),
            (34, 1.0, [1.0] * 8, [1.0, 0.5, *identity[2:]]),
            (35, 1.0, [None] * 8, identity),
        ],
    }


def single_row_tables() -> Tables:
    """Return the settings tables plus one valid row in each data table."""
    return settings_tables() | {
        "track_lines": make_line_rows(["2001" + ",0.1" * 12]),
        "census_lines": [(1, "train", "file", START_TIME, CENSUS_LINE)],
        "sparse_lines": make_line_rows(["1 2:0.1"]),
        "vector_lines": make_line_rows(["1 2 3 4 5 6 7 8"]),
        "track_points": [(1, 2001.0, [0.1] * 12, START_TIME)],
        "census_records": [_build_census_record(1, "train", CENSUS_LINE.split(","))],
        "sparse_points": [(1, 1.0, [5], [0.1])],
        "prediction_log": [(1, "model", 1, 1, 1.0, START_TIME, START_TIME)],
    }


def edge_case_tables() -> Tables:
    """Return tables mixing learnable and malformed rows. Duplicates fill a third of each data table."""
    rng = random.Random(7)
    return settings_tables() | {
        "track_lines": _generate_track_lines(rng),
        "census_lines": _generate_census_lines(rng),
        "sparse_lines": _generate_sparse_lines(rng),
        "vector_lines": _generate_vector_lines(rng),
        "track_points": _generate_track_points(rng),
        "census_records": _generate_census_records(rng),
        "sparse_points": _generate_sparse_points(rng),
        "prediction_log": _generate_prediction_log(rng),
    }


def _timestamp_at(hours: float) -> datetime:
    return START_TIME + timedelta(hours=hours)


def _with_duplicates(rows: list) -> list:
    return rows + rows[:1] * (len(rows) // 2)


def _dataset_name(row_id: int) -> str:
    return {0: "", 1: "Train", 2: "a/b=c"}.get(
        row_id % 50, "train" if row_id % 3 else "test"
    )


def _generate_track(rng: random.Random) -> tuple[float, list[float]]:
    features = [rng.gauss(0, 1) for _ in range(12)]
    # The offset makes a long gradient descent run with a very large step size overflow. Without it,
    # the weights would grow and then shrink, leaving rounding noise that depends on row order.
    features[2] += 5
    features[9] = 0.1
    year = round(1995 + 2 * features[0] - features[1] + rng.gauss(0, 2))
    return float(year), features


def _generate_track_points(rng: random.Random) -> list[tuple]:
    rows = [_generate_track(rng) for _ in range(400)]
    features = rows[1][1]
    rows += [(label, features) for label in (None, nan, inf, -inf, 1999.5)]
    rows += [(label, None) for label in (0.0, -0.0, -3.5, 1e30, None)]
    rows += [(2000.0, [invalid, *features[1:]]) for invalid in (None, nan, inf, -inf)]
    rows += [(2000.0, []), (2000.0, features[:11]), (None, features * 200)]
    return [
        (i - 3, *row, _timestamp_at(i / 7))
        for i, row in enumerate(_with_duplicates(rows)[::-1])
    ]


def _generate_track_lines(rng: random.Random) -> list[tuple]:
    def make_line(first_feature: str | None = None) -> str:
        year, features = _generate_track(rng)
        fields = [f"{year:g}", *(f"{value:.5f}" for value in features)]
        fields[1] = fields[1] if first_feature is None else first_feature
        return ",".join(fields)

    lines = [make_line() for _ in range(400)]
    lines += map(
        make_line,
        [
            *_UNUSUAL_NUMBERS,
            *_INVALID_NUMBERS,
            *_ROUNDING_EDGE_CASES,
            " 1 ",
            "1 2",
            "1,2",
        ],
    )
    lines += [
        *_BLANK_LINES,
        make_line() + ",",
        make_line() + "\r\n",
        "1,2",
        ",".join([make_line()] * 3000),
    ]
    return make_line_rows(["year,f0", "1999", *_with_duplicates(lines)])


def _generate_census_fields(rng: random.Random) -> list[str]:
    fields = dict(zip(FIELDS, CENSUS_LINE.split(",")))
    for name, encoding in STANDARD_CODEBOOK.items():
        category = encoding.categories[0]
        unlisted = [
            "?",
            "",
            category.lower(),
            f" {category}",
            f"{category}\u00a0",
            "Z\u00fcrich",
        ]
        fields[name] = rng.choice([*encoding.categories * 4, *unlisted])
    age = rng.randint(17, 90)
    education_num = rng.randint(1, 16)
    hours = rng.randint(2, 120) / 2
    is_low_income = age / 20 + education_num / 3 + rng.gauss(0, 1) < 6.5
    label_format = rng.choice(
        ["{}"] * 12 + [" {}\t", "{}.", "{}..", " {}. ", "{} .", "{}\u00a0"]
    )
    fields |= {
        "age": str(age),
        "education_num": str(education_num),
        "hours_per_week": str(hours),
    }
    fields["income"] = label_format.format("<=50K" if is_low_income else ">50K")
    return list(fields.values())


def _build_census_record(record_id: int, dataset: str, fields: list) -> tuple:
    typed_fields = [
        float(value) if name in NUMERIC_FIELDS and value is not None else value
        for name, value in zip(FIELDS, fields)
    ]
    return record_id, dataset, *typed_fields, _timestamp_at(record_id / 9)


def _generate_census_records(rng: random.Random) -> list[tuple]:
    rows = [_generate_census_fields(rng) for _ in range(500)]
    for index, row in enumerate(rows[10:70]):
        row[index % len(FIELDS)] = None
    for edge_value, row in zip(["nan", "inf", "-1", "-0.0", "0"] * 3, rows[70:]):
        row[rng.choice([0, 4, 12])] = edge_value
    return [
        _build_census_record(i, _dataset_name(i), row)
        for i, row in enumerate(_with_duplicates(rows))
    ]


def _generate_census_lines(rng: random.Random) -> list[tuple]:
    lines = [",".join(_generate_census_fields(rng)) for _ in range(500)]
    line_without_age = CENSUS_LINE.partition(",")[2]
    lines += [
        f"{age},{line_without_age}"
        for age in [*_UNUSUAL_NUMBERS, *_INVALID_NUMBERS, "-1"]
    ]
    lines += [
        *_BLANK_LINES,
        line_without_age,
        ",".join(FIELDS),
        "," * 14,
        "1,,,,1,,,,,,,,1,,",
        "| banner",
    ]
    lines += [
        CENSUS_LINE.replace(",", ", "),
        CENSUS_LINE.replace("Sales", '"Sales, retail"'),
    ]
    lines += [CENSUS_LINE.replace(">", "<=") + ",extra" * 5000]
    return [
        (i, _dataset_name(i), *row)
        for i, *row in make_line_rows(_with_duplicates(lines))
    ]


def _generate_cluster_point(
    rng: random.Random, n_features: int
) -> tuple[int, list[float]]:
    cluster_id = rng.randrange(4)
    centre = [(0, 0), (4, 4), (8, 0), (0, 9)][cluster_id]
    return cluster_id, [
        round(rng.gauss(centre[j % 2], 1), 3) for j in range(n_features)
    ]


def _generate_sparse_lines(rng: random.Random) -> list[tuple]:
    lines = []
    for _ in range(400):
        cluster_id, values = _generate_cluster_point(rng, 4)
        pairs = [
            f"{j}:{x * 10**j:g}"
            for j, x in zip((1, 2, 4, 5), values)
            if rng.random() < 0.9
        ]
        lines.append(" ".join([str(cluster_id), *pairs]))
    lines += [f"1 2:{value}" for value in [*_UNUSUAL_NUMBERS, *_INVALID_NUMBERS]]
    lines += [f"{label} 2:1" for label in [*_UNUSUAL_NUMBERS, *_INVALID_NUMBERS]]
    lines += [
        *_BLANK_LINES,
        "2",
        " 2\t1:1  2:0 \r",
        "1 6:0",
        f"1 {'0' * 30}2:1",
        "1 1:1 # note",
    ]
    lines += [
        "1 0:1",
        "1 2:1 1:1",
        "1 9:1 9:1",
        "1 1:",
        "1 :1",
        "1:1",
        "1 1:1:1",
        "1 +1:1",
    ]
    lines += ["1 1.0:1", "1 2147483648:1", f"1 1:1 {'9' * 30}:1", "1 \u0661:1"]
    lines += ["1" + " 1:1" * 20000]
    return make_line_rows(_with_duplicates(lines))


def _generate_vector_lines(rng: random.Random) -> list[tuple]:
    lines = [" ".join(map(str, _generate_cluster_point(rng, 8)[1])) for _ in range(500)]
    lines += [
        f"{first} 1 2 3 4 5 6 7"
        for first in [*_UNUSUAL_NUMBERS, *_INVALID_NUMBERS, " 1", "1 "]
    ]
    lines += [*_BLANK_LINES, "1 2 3", "1 2 3 4 5 6 7 8 ", "\t".join("12345678")]
    lines += [
        " ".join("1" * 30000),
        " ".join("2" * 8),
        " ".join("0" * 8),
        " ".join(["-300"] * 8),
    ]
    return make_line_rows(_with_duplicates(lines))


def _generate_sparse_points(rng: random.Random) -> list[tuple]:
    rows = []
    for _ in range(200):
        label = rng.choice([-1.0, 1.0, 1.0, 7.0])
        signal_indices = [
            j for j in range(12) if j % 3 != label % 5 % 3 and rng.random() < 0.8
        ]
        indices = sorted({*signal_indices, *rng.sample(range(2000), 4)})
        rows.append((label, indices, [float(rng.randint(0, 3)) for _ in indices]))
    rows += [
        (label, [0, 1999], [1.0, 2.0]) for label in (None, nan, inf, 0.0, -0.0, 2.5)
    ]
    rows += [(1.0, [], [])] * 12 + [
        (1.0, [3], [-2.0]),
        (1.0, None, []),
        (1.0, [], None),
    ]
    invalid_indices = [1], [1, 1], [2, 1], [-1, 1], [1, 2000], [None, 1], [1, None]
    rows += [(1.0, indices, [1.0, 1.0]) for indices in invalid_indices]
    rows += [(1.0, [1, 2], [1.0, invalid]) for invalid in (None, nan, inf)] + [
        (1.0, [None], [1.0])
    ]
    return [(i, *row) for i, row in enumerate(_with_duplicates(rows))]


def _generate_prediction_log(rng: random.Random) -> list[tuple]:
    rows = []
    for _ in range(900):
        model = rng.choice(["alder", "Alder", "alder ", ""])
        year = rng.choice(
            [rng.gauss(1995, 5)] * 12 + [2000.0] * 4 + [None, nan, inf, -0.5, 1e30]
        )
        rows.append((model, rng.choice([rng.randrange(-5, 640), 300]), None, year))
        predicted_label = rng.choice([0.0, 1.0] * 6 + [None, nan, 0.5, -0.0])
        rows.append((model, None, rng.randrange(770), predicted_label))
    rows += [
        ("both", 5, 5, 1.0),
        ("neither", None, None, 1.0),
        ("lost", 10**12, 10**12, 1.0),
    ]
    entries = [
        (i, *row, _timestamp_at(rng.randrange(6) * 7), _timestamp_at(i % 90))
        for i, row in enumerate(rows)
    ]
    return _with_duplicates(entries + entries[::20])
