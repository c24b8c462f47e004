"""Filter documents with two fixed rules and outlier detection per language and source."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.llm.common.columns import (
    WORD_PATTERN,
    let,
    row_key,
    full_row_key,
    text_or_empty,
    remove_whitespace,
    words,
)
from fitloom.llm.common.joins import broadcast_or_salted_join, replicate_rows
from fitloom.llm.filters.covariance import (
    chi_square_quantile,
    fit_mcd,
    squared_mahalanobis_distance,
)
from fitloom.runtime.workspace import scratch_space, stage

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW_WORDS = 5

# Feature expressions, each mapped to the minimum standard deviation assumed within a group. The
# arcsine square root transform stabilizes the variance of proportions, and the pseudocounts smooth
# the ratios of short texts.
FEATURES = {
    "ln((word_chars + 100) / (n_words + 20))": 0.06,
    "ln(n_distinct_words + 20) / ln(n_words + 20)": 0.03,
    "asin(sqrt(n_symbols / (word_chars + 100)))": 0.035,
    "asin(sqrt(n_capitals / (word_chars + 100)))": 0.06,
    "asin(sqrt(n_non_letters / (word_chars + 100)))": 0.06,
    "asin(sqrt(n_dup_lines / (n_lines + 5)))": 0.15,
    "asin(sqrt(n_repeat_words / (n_words + 20)))": 0.15,
}


def text_statistics(docs: DataFrame, *passthrough_cols: Column | str) -> DataFrame:
    """Return ``passthrough_cols`` and statistics over each full text; a null text has no words.

    ``n_dup_lines`` counts lines that contain a word and duplicate an earlier line.
    ``n_repeat_words`` counts words covered by a 5-gram that occurs more than once in the text.
    """
    text = text_or_empty()
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    tokenized = docs.select(
        F.struct(*passthrough_cols).alias("carried"),
        text.alias("text"),
        words(text).alias("words"),
        lines.alias("lines"),
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(remove_whitespace(F.col("text"))),
        "n_symbols": F.regexp_count("text", F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": let(
            _word_ngrams(F.col("words")), _count_repeated_ngram_words
        ),
        "n_distinct_words": F.size(F.array_distinct("words")),
        "n_lines": F.size("lines"),
        "n_capitals": F.regexp_count("text", F.lit(r"\p{Lu}")),
        "n_non_letters": F.regexp_count("text", F.lit(r"[^\p{L}\s\p{M}]")),
    }
    return tokenized.select(
        "carried.*", *(n.cast("long").alias(name) for name, n in counts.items())
    )


def evaluate_quality(
    docs: DataFrame,
    level: float = 0.9999,
    support: float = 0.75,
    min_group_rows: int = 50,
    key: Column | None = None,
) -> DataFrame:
    """Return each document's statistics, ``base_failed``, ``kept`` and robust ``distance``.

    A text fails the base rules if it has fewer than ten words or more than 20% repeated words, so
    null and empty texts fail. The remaining texts are used to fit one robust estimate per language
    and source, and are kept unless their squared Mahalanobis distance exceeds the chi-square
    quantile at ``level``.

    A source with fewer than ``min_group_rows`` such texts in a language falls back to the estimate
    for the whole language. If the language is also too small, its texts are kept with a null
    distance. A null language or source is treated as a regular value. Null ids are preserved, and
    duplicate rows are all counted and get the same result. ``key`` overrides the ``row_key`` in
    the output.
    """
    n_features = len(FEATURES)
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col(
        "n_words"
    )
    derived_cols = {
        "base_failed": (F.col("n_words") < MIN_WORDS) | too_repetitive,
        # Sums of multiples of 1/64 are exact, so the fit does not depend on the partitioning.
        "x": F.array(
            *(F.rint(F.expr(sql) / scale * 64) / 64 for sql, scale in FEATURES.items())
        ),
    }
    lang_source_id = _group_id("lang", "source").alias("cell")
    lang_id = _group_id("lang").alias("language")
    doc_stats = text_statistics(
        docs, row_key("text") if key is None else key, lang_source_id, lang_id
    )
    stat_cols = doc_stats.drop("row_key", "cell", "language").columns

    with scratch_space(docs.sparkSession, "quality") as scratch:
        doc_features = scratch.stage(doc_stats.withColumns(derived_cols))
        valid_docs = doc_features.filter("NOT base_failed").select(
            "cell", "language", "x"
        )
        reference_groups = scratch.stage(
            _assign_reference_groups(valid_docs, min_group_rows)
        )
        group_members = valid_docs.select(
            F.explode(F.array("cell", "language")).alias("group"), "x"
        )
        points = broadcast_or_salted_join(
            group_members, reference_groups.select("group").distinct(), "group"
        )
        estimates = fit_mcd(scratch.stage(points), n_features, scratch, support)

        scored = broadcast_or_salted_join(
            broadcast_or_salted_join(doc_features, reference_groups, "cell", "left"),
            estimates,
            "group",
            "left",
        )
        scored = scored.withColumn(
            "distance", F.sqrt(squared_mahalanobis_distance(n_features))
        )
        is_inlier = (
            F.coalesce("distance", F.lit(0.0))
            <= chi_square_quantile(level, n_features) ** 0.5
        )
        is_kept = (~F.col("base_failed") & is_inlier).alias("kept")
        report = scored.select(
            "row_key.doc_id", *stat_cols, "base_failed", is_kept, "distance", "row_key"
        )
        return stage(report, "quality")


def drop_low_quality(docs: DataFrame, **settings: float) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with all their columns."""
    return replicate_rows(
        docs, evaluate_quality(docs, key=full_row_key(), **settings), F.col("kept")
    )


def _word_ngrams(all_words: Column) -> Column:
    ngram_pattern = " ".join(["[^ ]+"] * WINDOW_WORDS)
    return F.regexp_extract_all(
        F.concat_ws(" ", all_words), F.lit(rf"\G(?=({ngram_pattern}))[^ ]+ "), 1
    )


def _count_repeated_ngram_words(windows: Column) -> Column:
    """Count the words covered by repeated n-grams, sorting to find duplicates in O(n log n)."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            before = F.get(sorted_ngrams, i - 1)
            after = F.get(sorted_ngrams, i + 1)
            return (entry["window"] == before["window"]) | (
                entry["window"] == after["window"]
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(F.lit(WINDOW_WORDS), start - F.get(starts, i - 1)),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    indexed_ngrams = F.transform(
        windows, lambda ngram, i: F.struct(ngram.alias("window"), i.alias("start"))
    )
    all_distinct = F.size(F.array_distinct(windows)) == F.size(windows)
    return F.when(all_distinct, 0).otherwise(
        let(
            let(F.sort_array(indexed_ngrams), find_duplicate_starts),
            count_covered_words,
        )
    )


def _group_id(*col_names: str) -> Column:
    return F.xxhash64(
        F.to_json(F.array(*(F.col(name).cast("string") for name in col_names)))
    )


def _assign_reference_groups(valid_docs: DataFrame, min_rows: int) -> DataFrame:
    """Map each ``cell`` (a language and source pair) to the ``group`` it is scored against."""
    cell_counts = valid_docs.groupBy("language", "cell").agg(
        F.count("*").alias("in_cell")
    )
    eligible_languages = (
        valid_docs.groupBy("language").count().filter(F.col("count") >= min_rows)
    )
    group = F.when(F.col("in_cell") >= min_rows, F.col("cell")).otherwise(
        F.col("language")
    )
    return cell_counts.join(eligible_languages, "language").select(
        "cell", group.alias("group")
    )
