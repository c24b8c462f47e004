"""Detect credentials and use owner counts to distinguish likely live secrets from examples.

A key copied from documentation appears under many owners, whereas a leaked key appears under one
owner, possibly in many repositories. Only hashes of the candidates are ever shuffled or stored.
"""

import operator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.llm.common.columns import let, prefix_scan, text_or_empty
from fitloom.llm.common.joins import salted_join
from fitloom.runtime.workspace import stage


class SecretRule(NamedTuple):
    """A regex rule whose ``value_group`` must capture at least ``min_length`` characters."""

    name: str
    pattern: str
    value_group: int = 0
    min_length: int = 0


# Always reported.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        value_group=2,
        min_length=12,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", "[0-9a-f]{16,}"),
)

# Reported only when classified as live across the corpus: keys with a well-known vendor prefix,
# passwords in URLs, and long strings that mix uppercase letters, lowercase letters and digits.
EXTENDED_RULES = (
    SecretRule(
        "vendor",
        r"(?<!\w)(?:gh[pousr]_|glpat-|xox[abprs]-|[sr]k_live_|sk-|AIza)[\w-]{16,}",
    ),
    SecretRule("url", r"://[^\s:/@]+:([^\s/@]+)@", value_group=1, min_length=8),
    SecretRule(
        "opaque",
        r"(?<![\w+-])(?=[\w+-]{24})(?=[\w+-]*[0-9])(?=[\w+-]*[a-z])(?=[\w+-]+[A-Z])[\w+-]+",
    ),
)

_ALL_RULES = BASE_RULES + EXTENDED_RULES
_PLACEHOLDER_PATTERN = (
    "(?i)example|sample|placeholder|changeme|dummy|redacted|your[_-]|xxxx|12345678"
)
_MIN_BITS_PER_CHARACTER = 2.5


def scan_secrets(
    docs: DataFrame,
    repository: Column | str = "repository",
    owner: Column | str = "owner",
    example_owners: int = 3,
    example_repositories: int = 10,
) -> DataFrame:
    """Return each document's ``doc_id`` and its ``findings``, ordered by start and then kind.

    A finding has ``start``, ``kind``, ``end`` (code points, end exclusive), ``secret_sha256``,
    ``n_repositories``, ``n_owners`` and a ``status``:

    - ``example``: appears under at least ``example_owners`` owners, or under multiple owners and
      in at least ``example_repositories`` repositories;
    - ``implausible``: a placeholder, only digits, or too low in entropy to be a generated secret;
    - ``live``: anything else.

    Null and empty texts have no findings. All null owners count as one owner, and an owner's null
    repositories count as one repository. Null ids are preserved. Duplicate rows are each reported
    but do not increase the owner or repository counts.
    """
    texts = docs.select("doc_id", owner, repository, text_or_empty())
    texts = texts.toDF("doc_id", "owner", "repository", "text")
    candidates = F.concat(*(_find_matches(F.col("text"), rule) for rule in _ALL_RULES))
    scanned = stage(
        texts.withColumn("row_no", F.monotonically_increasing_id())
        .select("*", F.posexplode_outer(candidates).alias("place", "candidate"))
        .select("row_no", "doc_id", "owner", "repository", "place", "candidate.*"),
        "secret-candidates",
    )
    matches = scanned.filter("place IS NOT NULL")

    is_example = (F.col("n_owners") >= example_owners) | (
        (F.col("n_owners") > 1) & (F.col("n_repositories") >= example_repositories)
    )
    status = F.when(is_example, "example").when(F.col("plausible"), "live")
    fields = ("kind", "end", "secret_sha256", "n_repositories", "n_owners", "status")
    sorted_findings = F.sort_array(
        F.collect_list(F.struct("start", "kind_no", *fields))
    )
    findings = (
        salted_join(matches, _count_repositories_and_owners(matches), "secret_sha256")
        .withColumn("status", status.otherwise("implausible"))
        .filter((F.col("kind_no") < len(BASE_RULES)) | (F.col("status") == "live"))
        .groupBy("row_no")
        .agg(
            F.transform(
                sorted_findings, lambda finding: finding.dropFields("kind_no")
            ).alias("findings")
        )
    )
    all_docs = scanned.filter("coalesce(place, 0) = 0").select("row_no", "doc_id")
    return all_docs.join(findings, "row_no", "left").select(
        "doc_id", F.coalesce("findings", F.array()).alias("findings")
    )


def _count_repositories_and_owners(matches: DataFrame) -> DataFrame:
    """Count distinct repositories and owners per secret, pre-aggregating before each shuffle."""
    secret_repositories = matches.select(
        "secret_sha256", "owner", "repository"
    ).distinct()
    counts_by_owner = secret_repositories.groupBy("secret_sha256", "owner").count()
    return counts_by_owner.groupBy("secret_sha256").agg(
        F.sum("count").alias("n_repositories"), F.count("*").alias("n_owners")
    )


def _find_matches(text: Column, rule: SecretRule) -> Column:
    """Find leftmost non-overlapping matches; offsets are prefix sums of match and gap lengths."""

    def extract_value(match: Column) -> Column:
        return F.regexp_extract(match, rule.pattern, rule.value_group)

    def build_candidate(match: Column, end: Column) -> Column:
        candidate = F.struct(
            (end - F.length(match)).alias("start"),
            end.alias("end"),
            F.lit(_ALL_RULES.index(rule)).alias("kind_no"),
            F.lit(rule.name).alias("kind"),
            F.sha2(extract_value(match), 256).alias("secret_sha256"),
            let(extract_value(match), _is_plausible_secret).alias("plausible"),
        )
        return F.when(F.length(extract_value(match)) >= rule.min_length, candidate)

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, rule.pattern), 1, F.size(matches))
        offset_deltas = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        candidates = F.zip_with(
            matches, prefix_scan(offset_deltas, operator.add), build_candidate
        )
        return F.when(F.size(matches) > 0, F.array_compact(candidates)).otherwise(
            F.array()
        )

    return let(F.regexp_extract_all(text, F.lit(rule.pattern), 0), locate_matches)


def _is_plausible_secret(value: Column) -> Column:
    def add_entropy_term(acc: Column, character: Column) -> Column:
        probability = 1 - F.length(F.replace(value, character)) / F.length(value)
        return acc - probability * F.log2(probability)

    entropy = F.aggregate(
        F.array_distinct(F.split(value, "")), F.lit(0.0), add_entropy_term
    )
    return (
        (entropy >= _MIN_BITS_PER_CHARACTER)
        & value.rlike(r"\D")
        & ~value.rlike(_PLACEHOLDER_PATTERN)
    )
