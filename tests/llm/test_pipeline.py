from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from fitloom.llm.common.columns import full_row_key
from fitloom.llm.common.joins import replicate_rows
from fitloom.llm.mixing import mix_sources
from tests.llm.corpora import (
    to_multiset,
    documents,
    make_document_rows,
    edge_case_rows,
    generate_text,
    split_words,
)
from tests.llm.vocabularies import rank_encoding


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    clean_rows = [
        (seed, generate_text(seed, 200), "en", f"source {seed % 3}")
        for seed in range(90)
    ]
    injected_texts = [
        " | ".join(split_words(generate_text(100, 200))),
        generate_text(1, 200) + "\n",
        generate_text(2, 195),
    ]
    docs_df = documents(
        spark, clean_rows + make_document_rows(injected_texts, 100) + edge_case_rows()
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    encoded_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))

    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES
    ]
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs[:-1])
    raw, filtered, exact_deduped, near_deduped, mixed = (
        to_multiset(df, "doc_id", "text") for df in [docs_df, *stage_dfs[:-1]]
    )
    assert raw >= filtered >= exact_deduped >= near_deduped

    def get_dropped_ids(before: Counter, after: Counter) -> Counter:
        return Counter(doc_id for doc_id, _ in (before - after).elements())

    assert get_dropped_ids(raw, filtered) == Counter(
        [100, 9001, 9002, 9003, 9004, None]
    )
    assert get_dropped_ids(filtered, exact_deduped) == Counter([1, 9007, None])
    assert get_dropped_ids(exact_deduped, near_deduped) == Counter([102])
    assert set(mixed) <= set(near_deduped) and max(mixed.values()) == 2
    expected = Counter(
        (doc_id, *rank_encoding().encode_ordinary(text))
        for doc_id, text in mixed.elements()
    )
    assert Counter((row.doc_id, *row.ids) for row in encoded_df.collect()) == expected

    resumed_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
    assert resumed_df.inputFiles() == encoded_df.inputFiles()


def test_downstream_stages_handle_unfiltered_edge_cases(spark):
    docs_df = documents(spark, edge_case_rows())
    row_counts = {
        name: run_stage(spark, docs_df, "").count()
        for name, run_stage in corpus_pipeline.STAGES[1:]
    }
    expected = {
        "exact_dedup": 9,
        "near_duplicates": 12,
        "source_mixture": 27,
        "bpe_encoding": 14,
    }
    assert row_counts == expected


def test_rows_differing_only_in_extra_column_remain_distinct(spark):
    docs_df = documents(spark, make_document_rows([generate_text(1, 30)])).select(
        "doc_id", "text", "source"
    )
    variants_df = docs_df.selectExpr(
        "*", "explode(array(map('k', 1), map('k', 2))) AS `extra.map`"
    )
    mixed_rows = mix_sources(variants_df, [1], budget=2).collect()
    assert sorted(row["extra.map"]["k"] for row in mixed_rows) == [1, 1, 2, 2]


def test_replicate_rows_spreads_skewed_key_across_partitions(spark):
    docs_df = documents(
        spark,
        make_document_rows(["hot"]) * 50_001
        + make_document_rows(["kept", "dropped"], 1),
    )
    report_df = docs_df.select(full_row_key(), "doc_id")
    replicated_df = replicate_rows(docs_df, report_df, 2 - F.col("doc_id"))
    assert replicated_df.dtypes == docs_df.dtypes
    assert dict(replicated_df.groupBy("text").count().collect()) == {
        "hot": 100_002,
        "kept": 1,
    }
    assert (
        max(
            n
            for _, n in replicated_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 40_000
    )


def test_replicate_rows_joins_distinct_rows_without_sorting(spark, capsys):
    docs_df = documents(spark, make_document_rows(["dropped", "once", "twice"]))
    replicated_df = replicate_rows(
        docs_df, docs_df.select(full_row_key(), "doc_id"), F.col("doc_id")
    )
    assert to_multiset(replicated_df, "text") == {("once",): 1, ("twice",): 2}
    replicated_df.explain()
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin" in plan and "Sort" not in plan


def test_empty_corpus(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
