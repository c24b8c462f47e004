"""Tests for streaming queries across multiple micro-batches, restarts and batch replays."""

import os
import random
import re
from datetime import date

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from fitloom.queries import inputs, streams, streams_sql
from fitloom.queries.inputs_sql import CENSUS_LINES
from fitloom.runtime import files
from fitloom.runtime.frames import create_local_frame
from fitloom.sources.census import STANDARD_CODEBOOK
from fitloom.sources.tables import stream_table
from fitloom.streaming.batch_tables import BatchTable, MergeOnReadTable
from fitloom.streaming.learning import BayesLearner, LogisticLearner, RidgeLearner
from fitloom.streaming.ledger import SeenKeyStore
from fitloom.streaming.loading import LabeledLineLoader
from tests.support import folders, plain
from tests.support.compare import assert_matches_sql, assert_rows_equal

N_FILES = 3


@pytest.fixture
def landing(tmp_path):
    """Create a landing directory with only the settings tables populated."""
    return folders.write_folder(tmp_path / "data", folders.settings_tables(), files=1)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def land(tmp_path, landing):
    """Return a function that writes a random shard of a table, with older mtimes for later files."""

    def write_landing_file(table, file_index):
        rows = folders.edge_case_tables()[table]
        random.Random(1).shuffle(rows)
        path = tmp_path / "data" / f"{table}.parquet" / f"landed-{file_index}.parquet"
        folders.write_file(path, table, rows[file_index::N_FILES])
        mtime = folders.START_TIME.timestamp() - file_index * 30 * 86_400
        os.utime(path, (mtime, mtime))

    return write_landing_file


@pytest.fixture
def run_in_steps(spark, landing, land, output, monkeypatch):
    """Run a query once per file. By default, the second run crashes after its first table commit."""
    original_publish = files.publish

    def publish_then_fail(*args):
        original_publish(*args)
        raise RuntimeError("stopped by the test")

    def run(query, table, crash=True):
        for file_index in range(N_FILES):
            land(table, file_index)
            if crash and file_index == 1:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException
                ):
                    patch.setattr(files, "publish", publish_then_fail)
                    query(spark, landing, output)
            result = query(spark, landing, output)
            assert not result.isEmpty()
        return result

    return run


@pytest.mark.parametrize(
    ("query", "table"),
    [
        (streams.stream_label_histogram, "track_points"),
        (streams.stream_feature_statistics, "track_points"),
        (streams.stream_latest_predictions, "prediction_log"),
    ],
)
def test_streaming_monitors_match_batch_results(run_in_steps, landing, query, table):
    sql = getattr(streams_sql, query.__name__.upper())
    assert_matches_sql(run_in_steps(query, table), sql, landing)


def test_daily_error_deduplicates_across_batches(run_in_steps, land, landing):
    for file_index in range(N_FILES):
        land("track_points", file_index)
    errors = run_in_steps(streams.stream_daily_error, "prediction_log")
    assert_matches_sql(errors, streams_sql.STREAM_DAILY_ERROR, landing)


def test_compacted_key_store_prunes_date_partitions(spark, output, monkeypatch):
    schema = "id bigint, day date"
    read_dfs = []
    read_parts = BatchTable.read_parts
    key_store = SeenKeyStore(spark, output, schema, "id", "day", max_parts=2)
    monkeypatch.setattr(
        BatchTable,
        "read_parts",
        lambda *args: read_dfs.append(read_parts(*args)) or read_dfs[-1],
    )

    def deduplicate(batch_id, *ids):
        batch_df = create_local_frame(
            spark, [(key, date(2024, 3, key // 10)) for key in ids], schema
        )
        return sorted(row.id for row in key_store.admit(batch_df, batch_id).collect())

    for batch_id, key in enumerate([10, 20, 30, 40, 41, 42]):
        assert deduplicate(batch_id, key, key) == [key]
    assert deduplicate(6, 10, 40, 43) == deduplicate(6, 10, 40, 43) == [43]
    partitions = {
        re.search(r"batch=.*(?=/)", file)[0] for file in read_dfs[-1].inputFiles()
    }
    assert partitions == {"batch=0/day=2024-03-01", "batch=5/day=2024-03-04"}
    assert deduplicate(7, 10, 41, 42, 43) == [] and deduplicate(8, 40, 43, 44) == [44]


def test_track_lines_are_loaded_or_quarantined_exactly_once(
    spark, run_in_steps, landing, output
):
    loaded_df = run_in_steps(streams.stream_track_ingest, "track_lines", crash=False)
    assert_matches_sql(loaded_df, streams_sql.STREAM_TRACK_INGEST, landing)
    quarantined_df = (
        LabeledLineLoader(spark, output, 12).quarantined().select("line_id", "line")
    )
    anti_join = f"ANTI JOIN ({streams_sql.STREAM_TRACK_INGEST}) USING (line_id)"
    assert_matches_sql(
        quarantined_df, f"SELECT line_id, line FROM track_lines {anti_join}", landing
    )


def test_census_lines_are_scored_exactly_once(run_in_steps, landing):
    scored_df = run_in_steps(streams.stream_income_scoring, "census_lines", crash=False)
    assert_matches_sql(scored_df, streams_sql.STREAM_INCOME_SCORING, landing)


def test_bayes_model_and_quarantine_count_each_line_once(
    spark, run_in_steps, landing, output
):
    model = run_in_steps(streams.stream_bayes_training, "census_lines")
    assert_matches_sql(model, streams_sql.STREAM_BAYES_TRAINING, landing)
    quarantined_df = BayesLearner(spark, output, STANDARD_CODEBOOK).quarantined()
    invalid_sql = f"{CENSUS_LINES} WHERE status <> 'ok'"
    assert_matches_sql(
        quarantined_df,
        f"SELECT line_id, file_name, status, line FROM {invalid_sql}",
        landing,
    )


def test_streaming_ridge_matches_batch_optimum(run_in_steps, landing):
    model = run_in_steps(streams.stream_ridge_refit, "track_points")
    x, y, _ = plain.load_tracks(landing)
    assert_rows_equal(
        model, [(j, w, len(y)) for j, w in enumerate(plain.fit_ridge(x, y, 0.1))]
    )


def test_streaming_kmeans_preserves_global_count_and_mean(run_in_steps, landing):
    centres = run_in_steps(streams.stream_kmeans_update, "vector_lines")
    x, _ = plain.vectors(landing)
    totals = centres.groupBy("feature", "n_total").agg(
        F.sum("n_points"), F.sum(F.col("n_points") * F.col("coordinate"))
    )
    assert_rows_equal(
        totals, [(j, len(x), len(x), total) for j, total in enumerate(x.sum(axis=0))]
    )


def test_logistic_training_resumes_and_reduces_loss_across_restarts(
    spark, run_in_steps, landing, output
):
    run_in_steps(streams.stream_logistic_update, "census_lines")
    x, y = plain.census_lines(landing, "train")
    models_df = LogisticLearner(spark, output, STANDARD_CODEBOOK).models.read()
    versions = models_df.orderBy("n_rows").collect()
    margins = [x @ version.weights + version.intercept for version in versions]
    losses = [np.mean(np.logaddexp(0, margin) - y * margin) for margin in margins]
    assert [version.n_steps for version in versions] == [10, 20, 30]
    assert versions[-1].n_rows == len(y)
    assert losses[-1] < losses[0] < np.log(2)


def test_running_stream_publishes_model_after_each_batch(spark, landing, land, output):
    learner = RidgeLearner(spark, output, 12)
    tracks = inputs.valid_tracks(stream_table(spark, landing, "track_points"))
    query = learner.start(tracks, every="100 milliseconds")
    try:
        for file_index in range(2):
            land("track_points", file_index)
            query.processAllAvailable()
            assert learner.current().first().n_rows == len(
                plain.load_tracks(landing)[0]
            )
    finally:
        query.stop()


def test_batch_writes_are_atomic_and_idempotent(spark, output, monkeypatch):
    table = BatchTable(spark, output, "id bigint")
    with monkeypatch.context() as patch:
        patch.setattr(files, "publish", lambda *_: None)
        table.write(spark.range(5), 0)
    assert table.read().isEmpty()
    table.write(spark.range(2), 0)
    table.write(spark.range(9), 0)
    assert_rows_equal(table.read(), [(0,), (1,)])


def test_snapshots_compact_changes_without_double_counting(spark, output):
    schema = "key int, n bigint"
    table = MergeOnReadTable(
        spark,
        output,
        schema,
        lambda df: df.groupBy("key").agg(F.sum("n").alias("n")),
        2,
    )
    for batch_id in (0, 1, 1, 2, 3, 3, 4):
        table.upsert(
            create_local_frame(spark, [(0, 1), (1 + batch_id % 2, 10)], schema),
            batch_id,
        )
    assert_rows_equal(table.read(), [(0, 5), (1, 30), (2, 20)])
    assert sum("/changes/" in file for file in table.read().inputFiles()) == 1
