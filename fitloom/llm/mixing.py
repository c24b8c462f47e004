"""Mix sources to target weights with whole copies and a Pareto order sample (Rosén, 1997)."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fitloom.llm.common.columns import row_key, full_row_key, text_or_empty, words
from fitloom.llm.common.joins import (
    broadcast_or_salted_join,
    replicate_rows,
    with_exclusive_prefix_sum,
)
from fitloom.runtime.workspace import ScratchSpace, scratch_space, stage

# Weights by source name, or assigned round-robin to sources in code point order, nulls last.
Weights = Mapping[str | None, float] | Sequence[float]

# Importance is quantized to this many levels per doubling to bound each source's histogram size.
_LEVELS_PER_DOUBLING = 16


def plan_mixture(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_copies: int = 2,
    size: Column | None = None,
    importance: Column | None = None,
    seed: int = 42,
    key: Column | None = None,
) -> DataFrame:
    """Compute how many ``copies`` of each document to include; ``taken`` is their total size.

    ``budget`` times the corpus size is allocated to sources by weight. Each ``target`` is capped at
    ``max_copies`` times its ``source_size``, and the excess is redistributed to the other sources.
    Each source is first replicated in full as many times as fits in its target. The remainder is a
    fixed-size sample: documents get an inclusion ``probability`` proportional to ``importance``,
    are ranked by the ratio of random odds to inclusion odds, and are selected in that order until
    the sample is full. A source therefore misses its target by at most half a document.

    ``size`` defaults to the word count; with a size of 1, targets and samples count documents.
    ``importance`` defaults to the square root of the size. Documents with null or non-positive
    importance rank last within their source.

    A null text has size 0, and documents of size 0 get only the whole copies. A null source is
    treated as a regular value, and sources missing from a ``weights`` mapping get weight 0. Null
    ids are preserved, and duplicate rows are all counted. Random draws are derived from row hashes,
    so results are deterministic regardless of partitioning. ``key`` overrides the ``row_key`` in
    the output.
    """
    size = (
        F.size(words(text_or_empty())) if size is None else F.coalesce(size, F.lit(0))
    )
    importance = F.sqrt(size) if importance is None else importance
    log_importance = (
        F.rint(F.log2(importance) * _LEVELS_PER_DOUBLING) / _LEVELS_PER_DOUBLING
    )
    doc_stats = docs.select(
        row_key("text") if key is None else key,
        F.xxhash64(F.lit(seed), row_key("text", "source")).alias("draw"),
        F.struct(F.col("source").cast("string").alias("name")).alias("source"),
        size.cast("long").alias("size"),
        F.pow(2, log_importance).alias("importance"),
    )
    with scratch_space(docs.sparkSession, "mixture") as scratch:
        doc_stats = scratch.stage(doc_stats)
        sources = doc_stats.groupBy("source").agg(F.sum("size").alias("source_size"))
        sources = scratch.stage(_with_weights(sources, weights, scratch))
        targets = _with_targets(sources, budget, max_copies)
        quotas = scratch.stage(
            targets.join(_inclusion_scales(doc_stats, targets), "source", "left")
        )

        ranked = _with_ranks(broadcast_or_salted_join(doc_stats, quotas, "source"))
        sort_keys = ["source", F.col("rank").asc_nulls_last(), "draw", "row_key"]
        doc_offsets = scratch.stage(
            with_exclusive_prefix_sum(
                ranked, sort_keys, F.col("size"), "ahead", scratch
            )
        )
        source_offsets = scratch.stage(
            doc_offsets.groupBy("source").agg(F.min("ahead").alias("front"))
        )
        is_sampled = F.expr("size > 0 AND ahead - front + size / 2 < sample_size")
        plan = (
            broadcast_or_salted_join(doc_offsets, source_offsets, "source")
            .withColumn("copies", F.col("whole_copies") + is_sampled.cast("long"))
            .withColumn("taken", F.col("copies") * F.col("size"))
        )
        metric_cols = (
            "size",
            "source_size",
            "target",
            "taken",
            "copies",
            "probability",
        )
        source = F.col("source.name").alias("source")
        return stage(
            plan.select("row_key.doc_id", *metric_cols, source, "row_key"), "mixture"
        )


def mix_sources(docs: DataFrame, weights: Weights, **settings) -> DataFrame:
    """Replicate each row, with all its columns, as many times as ``plan_mixture`` specifies."""
    plan = plan_mixture(docs, weights, key=full_row_key(), **settings)
    return replicate_rows(docs, plan, F.col("copies"))


def _with_weights(
    sources: DataFrame, weights: Weights, scratch: ScratchSpace
) -> DataFrame:
    name = F.col("source.name")
    if isinstance(weights, Mapping):
        weight_cases = (
            F.when(name.eqNullSafe(key), float(weight))
            for key, weight in weights.items()
        )
        return sources.withColumn("weight", F.coalesce(*weight_cases, F.lit(0.0)))
    indexed_sources = with_exclusive_prefix_sum(
        sources, [name.asc_nulls_last()], F.lit(1), "place", scratch
    )
    weight = F.lit([float(weight) for weight in weights])[F.col("place") % len(weights)]
    return indexed_sources.withColumn("weight", weight).drop("place")


def _with_targets(sources: DataFrame, budget: float, max_copies: int) -> DataFrame:
    """Allocate the budget by weight, iteratively redistributing the excess from capped sources."""
    limit = max_copies * F.col("source_size")
    weight = F.col("weight")
    size_per_weight = 0.0
    while True:
        is_capped = weight * size_per_weight >= limit
        remaining_budget = budget * F.sum("source_size") - F.sum(
            F.when(is_capped, limit).otherwise(0)
        )
        next_size_per_weight = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_size_per_weight is None or next_size_per_weight <= size_per_weight * (
            1 + 1e-14
        ):
            break
        size_per_weight = next_size_per_weight
    return (
        sources.select(
            "source",
            "source_size",
            F.least(weight * size_per_weight, limit).alias("target"),
        )
        .withColumn(
            "whole_copies",
            F.expr("coalesce(floor(try_divide(target, source_size)), 0)"),
        )
        .withColumn("sample_size", F.expr("target - whole_copies * source_size"))
    )


def _inclusion_scales(doc_stats: DataFrame, targets: DataFrame) -> DataFrame:
    """Solve for the ``scale`` at which each source's expected sample size equals ``sample_size``.

    The inclusion probability is min(1, scale * importance). Each candidate cutoff for which
    importance levels have probability 1 yields a scale, and the correct cutoff yields the largest.
    """
    histogram = (
        doc_stats.filter("importance > 0 AND size > 0")
        .groupBy("source", "importance")
        .agg(F.sum("size").alias("size"))
    )
    by_source = Window.partitionBy("source")
    capped_size = F.sum("size").over(by_source.orderBy(F.desc("importance"))) - F.col(
        "size"
    )
    uncapped_mass = F.sum(F.col("size") * F.col("importance")).over(
        by_source.orderBy("importance")
    )
    scale = (F.col("sample_size") - capped_size) / uncapped_mass
    candidate_scales = histogram.join(targets, "source").select(
        "source", scale.alias("scale")
    )
    return candidate_scales.groupBy("source").agg(F.max("scale").alias("scale"))


def _with_ranks(docs: DataFrame) -> DataFrame:
    """Add the inclusion ``probability`` and Pareto ``rank`` (0 at probability 1, null at 0)."""
    uniform = (F.shiftrightunsigned("draw", 12) + 0.5) / 2**52
    probability = F.expr("least(1D, coalesce(scale * importance, 0D))")
    rank = uniform / (1 - uniform) * F.try_divide(1 - probability, probability)
    return docs.withColumns({"probability": probability, "rank": rank})
