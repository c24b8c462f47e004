import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from fitloom.llm import queries
from fitloom.llm.common.buckets import write_bucketed
from fitloom.llm.dedup import exact
from fitloom.llm.dedup.fuse_filter import FuseFilter
from fitloom.runtime.workspace import stage
from tests.llm.corpora import (
    to_multiset,
    by_id,
    documents,
    make_document_rows,
    edge_case_rows,
    generate_text,
    split_words,
)

COLUMNS = ("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def reference_duplicate_groups(rows: list[tuple]) -> Counter:
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: (-len(row[1] or ""), by_id(row))):
        groups["".join(split_words(row[1]))].append(row[0])
    return Counter(
        (doc_id, ids[0], len(ids), rank == 0, hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items()
        for rank, doc_id in enumerate(ids)
    )


def shuffled_bytes(plan) -> int:
    """Return the total uncompressed bytes shuffled by an executed plan."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return shuffled_bytes(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return shuffled_bytes(plan.plan())
    node_bytes = (
        plan.metrics().apply("dataSize").value() if plan.nodeName() == "Exchange" else 0
    )
    children = plan.children()
    return node_bytes + sum(
        shuffled_bytes(children.apply(i)) for i in range(children.size())
    )


def record_shuffles(spark, monkeypatch) -> list[int]:
    """Patch DataFrame.write to append each write's shuffled bytes to the returned list."""
    shuffle_sizes, df_class = [], type(spark.range(0))
    original_write = df_class.write.fget

    def instrumented_write(df):
        execution = df._jdf.queryExecution()
        execution.toRdd().count()
        shuffle_sizes.append(shuffled_bytes(execution.executedPlan()))
        return original_write(df)

    monkeypatch.setattr(df_class, "write", property(instrumented_write))
    return shuffle_sizes


@pytest.mark.parametrize("n", [0, 1, 2, 3, 10, 1000, 200_000])
def test_fuse_filter_has_no_false_negatives_and_few_false_positives(n):
    keys = np.random.default_rng(n).integers(2**64, size=n + 100_000, dtype=np.uint64)
    fuse_filter = FuseFilter.build(np.tile(keys[:n], 2))
    assert fuse_filter.may_contain(keys[:n]).all()
    assert fuse_filter.may_contain(keys[n:]).mean() == pytest.approx(1 / 256, rel=0.2)
    assert n < 200_000 or fuse_filter.table.nbytes < 1.2 * n


def test_edge_cases_ties_and_skewed_group(spark):
    variants = ["ab é", "a bé", "abé", "ab é", "AB é", "a\tb\r\né", "🙂  x", "🙂 x "]
    rows = edge_case_rows() + make_document_rows(variants + ["one hot text"] * 300)
    result_df = exact.find_exact_duplicates(documents(spark, rows), batches=3)
    assert to_multiset(result_df, *COLUMNS) == reference_duplicate_groups(rows)


def test_deduplicates_new_batch_against_stored_snapshot(spark, tmp_path):
    old_rows = make_document_rows(generate_text(seed, 20) for seed in range(100))
    new_rows = make_document_rows(
        (generate_text(seed % 300, 20) + " " * (seed % 2) for seed in range(80, 390)),
        1000,
    )
    exact.add_snapshot(
        documents(spark, old_rows), str(tmp_path / "it's old"), keys_per_task=40
    )
    mtimes = {
        path: path.stat().st_mtime_ns for path in (tmp_path / "it's old").rglob("*")
    }

    session = spark.newSession()
    old_snapshot = exact.Snapshot.open(session, str(tmp_path / "it's old"))
    new_snapshot = exact.add_snapshot(
        documents(session, new_rows), str(tmp_path / "new"), [old_snapshot], 40
    )
    assert to_multiset(
        exact.get_duplicate_groups([old_snapshot, new_snapshot]), *COLUMNS
    ) == reference_duplicate_groups(old_rows + new_rows)
    assert mtimes == {
        path: path.stat().st_mtime_ns for path in (tmp_path / "it's old").rglob("*")
    }
    assert spark.catalog.listTables() == []


def test_byte_comparison_rejects_hash_collisions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(exact, "_digest", lambda content: F.substring(content, 1, 1))
    batches = [
        make_document_rows(["apple", "berry"]),
        make_document_rows(["apricot", "ber ry"], 2),
    ]
    snapshots = []
    for name, rows in zip("ab", batches):
        docs_df = documents(spark, rows)
        snapshots.append(exact.add_snapshot(docs_df, f"{tmp_path}/{name}", snapshots))
    keep_ids = dict(
        exact.get_duplicate_groups(snapshots).select("doc_id", "keep_id").collect()
    )
    assert keep_ids == {0: 0, 1: 3, 2: 2, 3: 3}


def test_texts_without_cross_batch_duplicates_are_not_shuffled(spark, monkeypatch):
    rows = make_document_rows(generate_text(seed % 190, 2000) for seed in range(200))
    docs_df = stage(documents(spark, rows), "documents")
    shuffle_sizes = record_shuffles(spark, monkeypatch)
    assert to_multiset(
        exact.find_exact_duplicates(docs_df), *COLUMNS
    ) == reference_duplicate_groups(rows)
    assert 0 < sum(shuffle_sizes) < sum(len(row[1]) for row in rows) / 4


def test_edge_cases_repeated_across_snapshots_resolve_to_first_snapshot(
    spark, tmp_path
):
    batches = [edge_case_rows(), [], edge_case_rows(), edge_case_rows()]
    snapshots = []
    for name, rows in zip("abcd", batches):
        docs_df = documents(spark, rows)
        snapshots.append(exact.add_snapshot(docs_df, f"{tmp_path}/{name}", snapshots))
    assert set(to_multiset(snapshots[-1].table("homes"), "home")) == {(0,)}
    assert to_multiset(
        exact.get_duplicate_groups(snapshots), *COLUMNS
    ) == reference_duplicate_groups(edge_case_rows() * 3)


def test_deduplicates_against_snapshot_with_texts_bucketed_by_digest(spark, tmp_path):
    old_rows = make_document_rows(["apple", "berry", None])
    new_rows = make_document_rows(["ber ry", "cherry", ""], 3)
    template = exact.add_snapshot(documents(spark, old_rows), f"{tmp_path}/model")
    texts_df = template.texts().select("digest", "content")
    write_bucketed(texts_df, f"{tmp_path}/old/texts", "digest", template.buckets)
    for name in ("filters", "homes", "members", "manifest"):
        template.table(name).drop("texts_by").write.parquet(f"{tmp_path}/old/{name}")

    old_snapshot = exact.Snapshot.open(spark, f"{tmp_path}/old")
    new_snapshot = exact.add_snapshot(
        documents(spark, new_rows), f"{tmp_path}/new", [old_snapshot]
    )
    assert to_multiset(
        exact.get_duplicate_groups([old_snapshot, new_snapshot]), *COLUMNS
    ) == reference_duplicate_groups(old_rows + new_rows)


def test_empty_table(spark):
    assert exact.find_exact_duplicates(documents(spark, [])).isEmpty()


def test_query_on_sample_data(spark, sample_dir, sample_rows):
    assert to_multiset(
        queries.exact_dedup(spark, sample_dir), "*"
    ) == reference_duplicate_groups(sample_rows)
