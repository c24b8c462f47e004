import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fitloom.llm import queries
from fitloom.llm.filters.covariance import chi_square_quantile, fit_mcd
from fitloom.llm.filters.quality import evaluate_quality
from fitloom.runtime.workspace import scratch_space
from tests.llm.corpora import (
    to_multiset,
    documents,
    make_document_rows,
    edge_case_rows,
    generate_text,
    split_words,
)

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_counts(doc_id, text, *_) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def generate_table_text(seed: int) -> str:
    """Generate synthetic low-quality text made of pipe-delimited words."""
    return " | ".join(split_words(generate_text(seed, 150)))


def test_chi_square_quantiles():
    quantiles = [chi_square_quantile(0.975, 2), chi_square_quantile(0.999, 7)]
    assert quantiles == pytest.approx([7.378, 24.322], abs=1e-3)


def test_mcd_is_robust_to_20_percent_outliers_per_group(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[400, 300, 0], [300, 400, 0], [0, 0, 0]])
    means = {1: [0, 0, 5], 2: [900, -500, 7]}
    groups, vectors = [], []
    for group, mean in means.items():
        points = rng.multivariate_normal(mean, covariance, 5000)
        points[:1000] += [150, -150, 0]
        groups += [group] * len(points)
        vectors += points.tolist()
    points = spark.createDataFrame(pa.table({"group": groups, "x": vectors}))
    with scratch_space(spark, "test") as scratch:
        estimates = fit_mcd(points, 3, scratch).collect()
    assert {row.group for row in estimates} == set(means)
    for group, mean, precision in estimates:
        np.testing.assert_allclose(mean, means[group], atol=1.5)
        estimated_covariance = np.linalg.inv(np.reshape(precision, (3, 3)))
        np.testing.assert_allclose(
            estimated_covariance, covariance + np.eye(3), rtol=0.12, atol=1e-3
        )


def test_detects_outliers_within_peer_groups(spark):
    web_rows = make_document_rows(
        [generate_text(seed, 30 + 3 * seed) for seed in range(120)]
    )
    table_rows = [
        (200 + seed, generate_table_text(seed), "en", "tables") for seed in range(20)
    ]
    anomalous_rows = [
        (300, generate_table_text(300), "en", "web"),
        (301, generate_text(301, 150).upper(), "en", "web"),
        (302, generate_table_text(302), "en", "tiny source"),
        (303, generate_table_text(303), "rare language", "web"),
    ]
    boundary_texts = [f"a b c d e {generate_text(400, n)} a b c d e" for n in (39, 40)]
    short_texts = [
        generate_text(402, 9),
        generate_text(403, 10),
        "x\nx\r\n\n \n \nx\n",
        "a " * 11,
    ]
    rows = (
        web_rows
        + table_rows
        + anomalous_rows
        + make_document_rows(boundary_texts + short_texts, 400)
        + edge_case_rows()
    )

    quality_df = evaluate_quality(documents(spark, rows), min_group_rows=20)
    assert to_multiset(quality_df, "doc_id", *METRIC_COLUMNS) == Counter(
        reference_counts(*row) for row in rows
    )
    assert quality_df.filter("base_failed AND kept").isEmpty()
    outliers_df = quality_df.filter("NOT base_failed AND NOT kept")
    assert sorted(row.doc_id for row in outliers_df.collect()) == [300, 301, 302]


def test_empty_table(spark):
    assert evaluate_quality(documents(spark, [])).isEmpty()


def test_query_on_sample_data_agrees_with_held_out_labels(
    spark, sample_dir, sample_rows
):
    quality_df = queries.quality_rules(spark, sample_dir)
    assert to_multiset(quality_df, "doc_id", *METRIC_COLUMNS) == Counter(
        reference_counts(*row) for row in sample_rows
    )
    kept_by_id = dict(
        quality_df.filter("NOT base_failed").select("doc_id", "kept").collect()
    )
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    confusion_matrix = Counter(
        (row["quality"], kept_by_id.get(row["doc_id"])) for row in labels
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
