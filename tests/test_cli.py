"""End-to-end tests for each CLI command, from input text files to saved reports."""

import numpy as np
import pytest

from fitloom.cli import main
from tests.support import folders


@pytest.fixture(scope="module")
def files(spark, tmp_path_factory):
    """Write the synthetic line tables as text files and return their paths."""
    folder = tmp_path_factory.mktemp("text")
    paths = {}
    for name, rows in folders.edge_case_tables().items():
        if name.endswith("_lines"):
            (folder / name).write_text(
                "\n".join(row[-1] or "" for row in rows), encoding="utf-8"
            )
            paths[name.removesuffix("_lines")] = str(folder / name)
    return paths


@pytest.mark.parametrize(
    ("command", "n_rows"),
    [
        ("regression {track} {out} --scaled", 4),
        ("classify bayes {census} {census} {out} --normalize", 1),
        (
            "classify tree {census} {census} {out} --codes {data}/category_codes.parquet",
            1,
        ),
        ("classify logistic {census} {census} {out}", 1),
        ("mixture {sparse} {out} -k 2 --centre", 2 * 6 * 6),
        ("elbow {sparse} {out}", 10),
        ("elbow {sparse} {out} --ks 3 7 --runs 2 --rounds 1", 2),
        ("select-clustering {sparse} {out} --ks 4 -k 2 --runs 1 --mixture-rounds 2", 2),
        (
            "tune-tree {census} {census} {out} --impurities gini --depths 1 2 --bin-counts 4",
            2,
        ),
        ("kmeans {vector} {out} -k 3", 3),
    ],
)
def test_study_writes_summary_and_quarantine(
    spark, files, empty_dir, tmp_path, command, n_rows
):
    assert main(command.format(out=tmp_path, data=empty_dir, **files).split()) == 0
    assert spark.read.parquet(str(tmp_path / "summary")).count() == n_rows
    quarantine_df = spark.read.parquet(str(tmp_path / "lines" / "part=quarantine"))
    assert quarantine_df.filter("line LIKE '%NaN%'").count() > 0


def test_hyperparameter_options_are_applied(spark, files, tmp_path):
    def run_and_read_report(command: str, report_name: str) -> list:
        output_dir = tmp_path / command.split()[1].strip("{}")
        assert main(command.format(out=output_dir, **files).split()) == 0
        return spark.read.parquet(str(output_dir / report_name)).collect()

    tree_command = "classify tree {census} {census} {out} --impurity entropy --max-depth 2 --max-bins 4"
    assert (
        max(
            row.rule.count(" and ")
            for row in run_and_read_report(tree_command, "rules")
        )
        == 1
    )
    bayes_rows = run_and_read_report(
        "classify bayes {census} {census} {out} --smoothing 1e15", "model"
    )
    assert [row.log_theta for row in bayes_rows] == pytest.approx([-np.log(11)] * 22)
    mixture_rows = run_and_read_report(
        "mixture {sparse} {out} -k 1 --centre --tolerance 1e9", "summary"
    )
    assert [row.mean_i for row in mixture_rows] == pytest.approx([0] * 36, abs=1e-9)


def test_score_command_uses_selected_classifier(spark, files, tmp_path):
    study_dir = str(tmp_path / "study")
    scores_dir = str(tmp_path / "scores")
    census_path = files["census"]
    main(
        [
            "select-classifier",
            census_path,
            census_path,
            study_dir,
            "--smoothings",
            "2",
            "--penalties",
            "1",
        ]
    )
    main(["score", study_dir, census_path, scores_dir])
    summary = spark.read.parquet(f"{study_dir}/summary").collect()
    assert [(row.model_name, row.setting) for row in summary] == [
        ("bayes", 2),
        ("logistic", 1),
    ]
    assert spark.read.parquet(scores_dir).count() == summary[0].n_train


def test_regression_accepts_custom_feature_and_iteration_counts(
    spark, tmp_path, capsys
):
    rows = np.random.default_rng(0).normal(size=(200, 91))
    np.savetxt(tmp_path / "wide.csv", rows, delimiter=",")
    main(
        [
            "regression",
            str(tmp_path / "wide.csv"),
            str(tmp_path / "out"),
            "--iterations",
            "9",
        ]
    )
    fits = sorted(spark.read.parquet(str(tmp_path / "out" / "summary")).collect())
    assert [fit.iterations for fit in fits] == [9, 5, 5, 5, 5, 500, 5, 500]
    assert spark.read.parquet(str(tmp_path / "out" / "first_fit")).count() == 91
    assert "validation_residuals" in capsys.readouterr().out


def test_strict_validation_fails_and_reports_file_name(files, capsys):
    assert main(["validate", "libsvm", files["sparse"]]) == 0
    assert main(["validate", "libsvm", files["sparse"], "--strict"]) == 1
    assert files["sparse"] in capsys.readouterr().err


def test_existing_output_is_not_overwritten(spark, files, tmp_path):
    command = ["ingest", "vectors", files["vector"], str(tmp_path / "out")]
    assert main(command) == 0
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        main(command)


@pytest.mark.parametrize(
    ("name", "n_rows"), [("split_counts", 4), ("split_dataset", 1)]
)
def test_query_writes_to_output_directory(spark, single_dir, tmp_path, name, n_rows):
    assert main(["query", name, single_dir, "--output", str(tmp_path / "out")]) == 0
    assert spark.read.parquet(str(tmp_path / "out")).count() == n_rows
