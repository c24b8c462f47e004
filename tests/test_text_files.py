"""Tests for the text file readers. All input lines, including malformed ones, are synthetic."""

import gzip

import pytest

from fitloom.errors import InvalidLineError, ModelTooLargeError
from fitloom.operators.features import densify, sparse_width
from fitloom.queries import ingest, inputs
from fitloom.sources import readers, text_files
from fitloom.sources.census import STANDARD_CODEBOOK, encode_census, normalize_census
from fitloom.sources.text_files import read_lines
from tests.support.compare import assert_rows_equal
from tests.support.folders import CENSUS_LINE


def write_text_file(directory, *lines, name="lines.txt"):
    (directory / name).write_text("".join(f"{line}\n" for line in lines))
    return str(directory / name)


@pytest.mark.parametrize("split_bytes", [300, 2**27])
def test_line_ids_follow_file_order_regardless_of_split_size(
    spark, tmp_path, split_bytes
):
    lines = [f"line {i}" * (i % 4) for i in range(500)]
    write_text_file(tmp_path, *lines[:300], name="a b.txt")
    write_text_file(tmp_path, name="b.txt")
    (tmp_path / "c.txt.gz").write_bytes(
        gzip.compress("\r\n".join(lines[300:]).encode())
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    assert_rows_equal(
        read_lines(session, str(tmp_path)).select("line_id", "line"),
        enumerate(lines, 1),
    )


def test_multi_file_line_numbering_does_not_copy_or_shuffle_text(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(text_files, "FILES_PER_SCAN", 2)
    lines = [f"line {i}" for i in range(250)]
    for part in range(5):
        write_text_file(
            tmp_path, *lines[50 * part : 50 * part + 50], name=f"part {part}.txt"
        )
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    numbered_df = read_lines(session, str(tmp_path))

    session.conf.set("spark.sql.files.maxPartitionBytes", 100)
    assert_rows_equal(numbered_df.select("line_id", "line"), enumerate(lines, 1))
    plan = numbered_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == plan.count("BroadcastExchange") == 3
    assert "parquet" not in plan.lower()


def test_labeled_csv_rounds_features_but_not_labels(spark, tmp_path):
    path = write_text_file(
        tmp_path, "2001.00005,0.123456,-7.5,3", " 1987 ,0.00015,-0.03125,1e-3"
    )
    points = readers.read_labeled_csv(spark, path).select("label", "features").collect()
    assert sorted(points) == [
        (1987, [0.0002, -0.0313, 0.001]),
        (2001.00005, [0.1235, -7.5, 3]),
    ]


def test_feature_count_is_inferred_after_long_preamble(spark, tmp_path):
    path = write_text_file(tmp_path, *["# note"] * 1500, "7", "1,2,3", "1,2", "4,5,6")
    points = readers.read_labeled_csv(spark, path, strict=False)
    assert_rows_equal(
        points.select("line_id", "features"), [(1502, [2.0, 3.0]), (1504, [5.0, 6.0])]
    )


def test_strict_read_error_includes_file_name_and_line_number(spark, tmp_path):
    write_text_file(tmp_path, "0.5 -1 2e1", name="good.txt")
    write_text_file(tmp_path, "1 2 3", "1  2 3", "1 2", name="spoilt.txt")
    with pytest.raises(InvalidLineError, match=r"spoilt\.txt: line 2 .*not_number"):
        readers.read_dense_vectors(spark, str(tmp_path))


def test_strict_validation_raises_only_on_invalid_input(spark, awkward_dir, single_dir):
    assert ingest.file_validation_report(spark, single_dir, strict=True).count() == 4
    with pytest.raises(InvalidLineError, match="file-0"):
        ingest.file_validation_report(spark, awkward_dir, strict=True)


def test_libsvm_reader_matches_spark_builtin(spark, tmp_path):
    path = write_text_file(tmp_path, "1 1:2.0 3:4.5", "-1 2:1.0", "2 1:1.0 5:3.0", "3")
    points = readers.read_libsvm(spark, path)
    expected_rows = spark.read.format("libsvm").load(path).collect()
    assert_rows_equal(
        densify(points, sparse_width(points)).select("label", "features"),
        [(label, features.toArray().tolist()) for label, features in expected_rows],
    )


def test_max_feature_index_loads_but_densify_raises(spark, tmp_path):
    points = readers.read_libsvm(spark, write_text_file(tmp_path, "1 2147483647:1"))
    assert sparse_width(points) == 2**31 - 1
    with pytest.raises(ModelTooLargeError):
        densify(points, sparse_width(points))


def test_census_encoding_requires_exact_match_unless_normalized(spark, tmp_path):
    padded_line = CENSUS_LINE.replace(",", ", ").replace(">50K", "<=50K.")
    records = readers.read_census_csv(
        spark, write_text_file(tmp_path, CENSUS_LINE, padded_line)
    )
    known = [41, 1, 3, 13, 1, 5, 1, 1, 1, 45, 1]
    unknown = [41, 7, 7, 13, 7, 7, 6, 5, 0, 45, 7]
    for df, expected_padded in (
        (records, (0, unknown)),
        (normalize_census(records), (1, known)),
    ):
        points = encode_census(df).select("line_id", "label", "features")
        assert_rows_equal(points, [(1, 0, known), (2, *expected_padded)])


def test_standard_codebook_matches_stored_codebook(spark, sample_dir):
    assert inputs.read_codebook(spark, sample_dir) == STANDARD_CODEBOOK


def test_ingest_partitions_output_into_train_test_and_quarantine(spark, tmp_path):
    negative_age_line = f"-{CENSUS_LINE}"
    train_path = write_text_file(
        tmp_path, CENSUS_LINE, negative_age_line, CENSUS_LINE, name="train.txt"
    )
    test_path = write_text_file(tmp_path, "| banner", CENSUS_LINE, name="test.txt")
    result = readers.ingest_files(
        spark, "census", train_path, str(tmp_path / "out"), test_path
    )
    quarantined_df = result.quarantined().select("status", "line")
    assert_rows_equal(
        quarantined_df, [("bad_number", negative_age_line), ("too_short", "| banner")]
    )
    for partition, n_rows in (("train", 2), ("test", 1)):
        partition_df = spark.read.parquet(str(tmp_path / "out" / f"part={partition}"))
        assert_rows_equal(
            partition_df.select("dataset", "age"), [(partition, 41.0)] * n_rows
        )
