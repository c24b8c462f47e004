from collections import Counter
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from fitloom.llm import queries
from fitloom.llm.mixing import plan_mixture
from tests.llm.corpora import (
    to_multiset,
    documents,
    edge_case_rows,
    generate_text,
    split_words,
)


def reference_targets(sizes: Counter) -> dict:
    sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights, targets, remaining_budget = (
        dict(zip(sources, cycle([3, 1, 2]))),
        {},
        1.5 * sizes.total(),
    )
    while weights:
        shares = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source for source in weights if shares[source] > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | shares
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            remaining_budget -= targets[source]
            del weights[source]
    return targets


def assert_meets_targets(plan_df, rows):
    doc_sizes = [
        (doc_id, source, len(split_words(text))) for doc_id, text, _, source in rows
    ]
    assert to_multiset(plan_df, "doc_id", "source", "size") == Counter(doc_sizes)
    sizes = Counter()
    for _, source, size in doc_sizes:
        sizes[source] += size
    plan_rows = plan_df.collect()
    for source, target in reference_targets(sizes).items():
        source_rows = [row for row in plan_rows if row.source == source]
        for row in source_rows:
            assert (row.source_size, row.target) == (
                sizes[source],
                pytest.approx(target, 1e-12),
            )
            assert row.taken == row.copies * row.size and row.copies <= 2
        assert (
            max(row.copies for row in source_rows)
            - min(row.copies for row in source_rows)
            <= 1
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )


def test_edge_cases_meet_targets_regardless_of_partitioning(spark):
    sources = ["hot"] * 6 + ["Z", "a", "", "ﬁ", "🙂", None]
    rows = [
        (n, generate_text(n, 5 + n % 90), "en", sources[n % 12]) for n in range(600)
    ]
    rows += edge_case_rows() + [(700, None, "en", "wordless")]
    plan_df = plan_mixture(documents(spark, rows), **queries.MIXTURE)
    assert_meets_targets(plan_df, rows)

    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    repartitioned_plan_df = plan_mixture(
        documents(session, rows[::-1], partitions=7), **queries.MIXTURE
    )
    assert to_multiset(
        repartitioned_plan_df, "doc_id", "size", "copies"
    ) == to_multiset(plan_df, "doc_id", "size", "copies")


def test_weighted_sample_has_fixed_size_and_expected_inclusion_probabilities(spark):
    docs_df = spark.range(24_000).selectExpr(
        "id AS doc_id",
        "'' AS text",
        "if(id < 20000, 'wanted', 'other') AS source",
        "array(1, 2, 4, 64)[id % 4] AS score",
    )
    plan_df = plan_mixture(
        docs_df, {"wanted": 1}, budget=0.5, size=F.lit(1), importance=F.col("score")
    )
    assert dict(plan_df.groupBy("source").sum("copies").collect()) == {
        "wanted": 12_000,
        "other": 0,
    }
    rates_df = plan_df.filter("source = 'wanted'").groupBy("probability").avg("copies")
    probabilities, observed_rates = zip(*sorted(rates_df.collect()))
    assert probabilities == pytest.approx([0.2, 0.4, 0.8, 1.0])
    assert observed_rates == pytest.approx(probabilities, abs=0.02)


def test_oversized_budget_caps_every_source_at_max_copies(spark):
    plan_df = plan_mixture(
        documents(spark, edge_case_rows()), [1], budget=5, max_copies=3
    )
    assert plan_df.filter("taken != 3 * size").isEmpty()


def test_empty_table(spark):
    assert plan_mixture(documents(spark, []), **queries.MIXTURE).isEmpty()


def test_query_on_sample_data(spark, sample_dir, sample_rows):
    assert_meets_targets(queries.source_mixture(spark, sample_dir), sample_rows)
