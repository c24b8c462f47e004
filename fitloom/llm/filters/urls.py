"""Allow or block URLs using a rule list of any length.

Each rule is indexed by its literal token that occurs in the fewest URLs. Joining a URL's tokens to
this index yields a few candidate rules, and only their regular expressions are evaluated.
"""

import string
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.llm.common.joins import broadcast_or_salted_join
from fitloom.runtime.workspace import stage

# Patterns for pages that rarely contain useful training text, and exceptions to them.
CRAWL_PATTERNS = {
    "||ads.": "block",
    "||tracker.": "block",
    "/banners/": "block",
    "^casino^": "block",
    "^porn^": "block",
    "/login^": "block",
    "/signup^": "block",
    "/cart^": "block",
    "/checkout^": "block",
    "/wp-admin/": "block",
    "/search?*q=": "block",
    "/tag/*/feed^": "block",
    "^page=*&ref=": "block",
    "^replytocom=": "block",
    "^sessionid=": "block",
    ".exe|": "block",
    ".zip|": "block",
    "/docs/*/login^": "allow",
    "/wiki/casino^": "allow",
}

# Added to every URL's tokens, so a rule without a literal token is checked against all URLs.
_WILDCARD_TOKEN = ""
_URL_PARTS = r"(?s)://([^/?#]*)([^?#]*)(.*)"
_HOST_OR_SUBDOMAIN = r"\A(?:[^/?#]*?\.)??"
_SEPARATOR = r"(?:\A|[^A-Za-z0-9]|\z)"


def build_rule_table(spark: SparkSession, verdicts: Mapping[str, str]) -> DataFrame:
    """Convert a small mapping of rules to a DataFrame of ``rule`` and ``verdict``."""
    rule_map = F.create_map(
        *(F.lit(part) for pair in verdicts.items() for part in pair)
    )
    entries = F.explode(rule_map.cast("map<string,string>")).alias("rule", "verdict")
    return spark.range(1, numPartitions=1).select(entries)


def filter_urls(
    pages: DataFrame,
    site_rules: DataFrame,
    pattern_rules: DataFrame,
    default: str = "allow",
) -> DataFrame:
    """Return each page's ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``pattern``.

    Both rule tables have ``rule`` and ``verdict``; rows with a null in either are ignored.

    - A site rule such as ``example.com/de/`` matches that host and its subdomains if the path has
      the given prefix. The longest match is returned as ``rule`` and determines the verdict.
    - Otherwise the longest matching ``pattern`` applies, falling back to ``default``. Patterns are
      searched for in everything after ``://``, ignoring ASCII case. ``*`` matches any text, and
      ``^`` matches the start, the end or one non-alphanumeric character. A leading ``||`` anchors
      to the start of a host label, and ``|`` anchors either end.

    Blocking rules take precedence among rules of equal length. A null URL or one without ``://``
    has an empty host and path. Null ids and duplicate rows are preserved.
    """
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    host, path, suffix = (
        F.regexp_extract(url, _URL_PARTS, group) for group in (1, 2, 3)
    )
    urls = pages.select("page_id", _ascii_lower(host), path, suffix).toDF(
        "page_id", "host", "path", "rest"
    )
    # Join verdicts back on row number to avoid skew when one id or URL dominates the table.
    urls = stage(urls.withColumn("row_no", F.monotonically_increasing_id()), "urls")
    address = F.concat("host", "path", "rest")
    address_tokens = F.regexp_extract_all(_ascii_lower(address), F.lit("[a-z0-9]+"), 0)
    token = F.explode(F.array_append(F.array_distinct(address_tokens), _WILDCARD_TOKEN))
    url_tokens = urls.select("row_no", address.alias("address"), token.alias("token"))

    rules = (
        _compile_site_rules(site_rules)
        .unionByName(_compile_pattern_rules(pattern_rules))
        .dropna()
        .distinct()
    )
    rule_index = stage(_index_rules_by_token(rules, url_tokens), "url-rules")
    precedence = F.struct(
        F.length("rule"), F.col("verdict") == "block", "rule", "verdict"
    )
    best_matches = (
        broadcast_or_salted_join(url_tokens, rule_index, "token")
        .filter(F.regexp_like("address", "regex"))
        .groupBy("row_no")
        .agg(
            F.max(F.when(F.col("is_site"), precedence)).alias("by_site"),
            F.max(F.when(~F.col("is_site"), precedence)).alias("by_pattern"),
        )
    )
    return urls.join(best_matches, "row_no", "left").select(
        "page_id",
        "host",
        "path",
        "by_site.rule",
        F.coalesce("by_site.verdict", "by_pattern.verdict", F.lit(default)).alias(
            "verdict"
        ),
        F.col("by_pattern.rule").alias("pattern"),
    )


def _index_rules_by_token(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Index each rule by its least frequent ``token`` across all URLs.

    An alphanumeric run is guaranteed to be a whole token of a matching URL only if the rule
    delimits it on both sides with something other than a wildcard.
    """
    delimited_token_pattern = "(?<=[^a-z0-9*])[a-z0-9]++(?=[^*])"
    literal_tokens = F.regexp_extract_all(
        _ascii_lower(F.col("outline")), F.lit(delimited_token_pattern), 0
    )
    rule_tokens = rules.withColumn("token", F.explode_outer(literal_tokens)).fillna(
        {"token": _WILDCARD_TOKEN}
    )
    distinct_tokens = rule_tokens.select("token").distinct()
    frequencies = (
        broadcast_or_salted_join(url_tokens, distinct_tokens, "token")
        .groupBy("token")
        .count()
    )
    sort_key = F.struct(F.coalesce("count", F.lit(0)), -F.length("token"), "token")
    return (
        rule_tokens.join(frequencies, "token", "left")
        .groupBy("rule", "verdict", "is_site", "regex")
        .agg(F.min_by("token", sort_key).alias("token"))
    )


def _compile_site_rules(site_rules: DataFrame) -> DataFrame:
    host = _ascii_lower(F.substring_index("rule", "/", 1))
    path = F.regexp_extract("rule", "(?s)/.*", 0)
    regex = F.concat(
        F.lit(_HOST_OR_SUBDOMAIN),
        _escape_regex(host),
        F.lit("(?![^/?#])"),
        _escape_regex(path),
    )
    return site_rules.select(
        "rule",
        "verdict",
        F.lit(True).alias("is_site"),
        regex.alias("regex"),
        F.concat(F.lit("||"), host, F.lit("^"), path).alias("outline"),
    )


def _compile_pattern_rules(pattern_rules: DataFrame) -> DataFrame:
    def to_regex(part: Column, index: Column) -> Column:
        return (
            F.when((part == "||") & (index == 0), _HOST_OR_SUBDOMAIN)
            .when(part == "|", F.when(index == 0, r"\A").otherwise(r"\z"))
            .when(part == "^", _SEPARATOR)
            .when(part.startswith("*"), ")(?>.*?")
            .otherwise(_escape_regex(part))
        )

    # Each segment between wildcards is an atomic group that commits to its earliest match. This
    # matches the same URLs as backtracking would, in time linear in the URL length.
    parts = F.regexp_extract_all("rule", F.lit(r"\|\|?|\^|\*+|[^|^*]+"), 0)
    body = F.array_join(F.transform(parts, to_regex), "")
    return pattern_rules.select(
        "rule",
        "verdict",
        F.lit(False).alias("is_site"),
        F.concat(F.lit(r"(?is)\A(?>.*?"), body, F.lit(")")).alias("regex"),
        F.col("rule").alias("outline"),
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _escape_regex(text: Column) -> Column:
    return F.regexp_replace(text, r"\p{Punct}", r"\\$0")
