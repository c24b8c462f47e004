"""Ready-made corpus jobs over a data folder with ``documents.parquet`` and ``pages.parquet``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.llm.dedup.exact import find_exact_duplicates
from fitloom.llm.dedup.near import jaccard_join
from fitloom.llm.dedup.passages import remove_repeated_passages
from fitloom.llm.filters.quality import evaluate_quality
from fitloom.llm.filters.secrets import BASE_RULES, scan_secrets
from fitloom.llm.filters.urls import CRAWL_PATTERNS, filter_urls, build_rule_table
from fitloom.llm.mixing import plan_mixture
from fitloom.llm.tokens.bpe import encode_texts
from fitloom.llm.tokens.counting import count_tokens
from fitloom.llm.tokens.shards import write_training_shards
from fitloom.llm.tokens.vocabulary import vocabulary_path
from fitloom.runtime.workspace import make_unique_path

ENCODING_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
COUNTING_VOCABULARY = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024

SITE_RULES = {
    "net/": "block",
    "example.net/en/": "allow",
    "example.com/de/": "block",
    "org/fr/": "allow",
}

# Source weights cycle through 3, 1, 2, with a budget of 150% of the corpus and at most two copies
# of each document.
MIXTURE = {"weights": (3, 1, 2), "budget": 1.5, "max_copies": 2}


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus with ``doc_id``, ``text``, ``lang``, ``source`` and any extra columns."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the rules and outlier test."""
    stat_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    report = evaluate_quality(read_documents(spark, data_dir))
    return report.select("doc_id", *stat_cols, "base_failed", "kept", "distance")


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with live and example counts.

    Each source is treated as an owner, and each document as a repository. In ``spans``, a likely
    live secret gets an additional span of kind ``live``, which marks the text to redact.
    """

    def filter_findings(field: str, *values: str) -> Column:
        return F.filter("findings", lambda finding: finding[field].isin(*values))

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return F.array_join(spans, ",")

    def count_findings(field: str, value: str) -> Column:
        return F.size(filter_findings(field, value)).cast("long").alias(f"n_{value}")

    live_spans = F.transform(
        filter_findings("status", "live"), lambda f: f.withField("kind", F.lit("live"))
    )
    all_spans = F.array_sort(
        F.concat("findings", live_spans), lambda a, b: a["start"] - b["start"]
    )
    base_kinds = [rule.name for rule in BASE_RULES]
    scanned = scan_secrets(
        read_documents(spark, data_dir), repository="doc_id", owner="source"
    )
    return scanned.select(
        "doc_id",
        *(count_findings("kind", kind) for kind in base_kinds),
        F.sha2(format_spans(filter_findings("kind", *base_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(all_spans).alias("spans"),
        count_findings("status", "live"),
        count_findings("status", "example"),
    )


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's verdict from the site rules, falling back to the crawl patterns."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    return filter_urls(
        pages,
        build_rule_table(spark, SITE_RULES),
        build_rule_table(spark, CRAWL_PATTERNS),
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical one among its exact duplicates, ignoring whitespace."""
    return find_exact_duplicates(read_documents(spark, data_dir)).drop("row_key")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document adds to the training mix, with its source's target."""
    return plan_mixture(read_documents(spark, data_dir), **MIXTURE).drop("row_key")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and links at Jaccard similarity 0.8 on five-word shingles."""
    return jaccard_join(read_documents(spark, data_dir)).drop("row_key")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 100-byte passage that occurred earlier and report the removals per document."""
    return remove_repeated_passages(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("remaining", 256).alias("kept_sha256"),
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizers: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    return tokenize_documents(read_documents(spark, data_dir), tokenizers).drop(
        "ids", "starts", "ends"
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizers: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those exceeding a 1,024-token context."""
    vocab_path = vocabulary_path(COUNTING_VOCABULARY, tokenizers)
    counts = count_tokens(read_documents(spark, data_dir), vocab_path)
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def training_shards(
    spark: SparkSession,
    data_dir: str,
    tokenizers: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write the corpus as shuffled shards of 2,048-token sequences, and return their index."""
    vocab_path = vocabulary_path(ENCODING_VOCABULARY, tokenizers)
    output_dir = output or make_unique_path(spark, "training-shards")
    return write_training_shards(
        read_documents(spark, data_dir), vocab_path, output_dir
    )


def tokenize_documents(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Return token ids and offsets, with a token count and digests for verification."""
    vocab_path = vocabulary_path(ENCODING_VOCABULARY, tokenizers)
    return encode_texts(docs, vocab_path, with_decoded=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
        "starts",
        "ends",
    )
