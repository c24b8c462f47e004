"""Tests for URL filtering. All URLs here are synthetic."""

import random
import re
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fitloom.llm import queries
from fitloom.llm.common import joins
from fitloom.llm.filters.urls import CRAWL_PATTERNS, filter_urls, build_rule_table
from tests.llm.corpora import to_multiset

EDGE_CASE_URLS = [None, "", "http://a\n.org/fr/\n", "http://a.com/" + "tag/" * 500]
EDGE_CASE_URLS += """
    example.net/en/ :// http://net http://net/ http://magnet/ ://net/ x://É.ORG/fr/ http://.net/#?
    HTTP://WWW.Example.NET/en/x http://example.net/EN/ http://notexample.net/en/
    http://example.net:80/en/ http://example.net?/en/ http://a.com/b.net/ a://b://example.com/de/
    http://example.com/de http://a.com/docs/v2/login http://a.com/LOGIN?x http://ads.a.com
    http://roads.a.io
""".split()


def matches_pattern(pattern: str, address: str) -> bool:
    regex = re.escape(pattern.strip("|")).replace(r"\*", ".*")
    regex = regex.replace(r"\^", r"(?:[^a-z0-9]|\A|\Z)") + r"\Z" * pattern.endswith("|")
    start_anchor = r"\A" * pattern.startswith(
        "|"
    ) + r"(?:[^/?#]*\.)?" * pattern.startswith("||")
    return bool(re.search(f"(?ais){start_anchor}{regex}", address))


def reference_verdict(page_id, url, patterns) -> tuple:
    address = (url or "").partition("://")[2]
    host, path = re.match("([^/?#]*)([^?#]*)", address).groups()
    host = host.encode().lower().decode()
    site_matches = [
        rule
        for rule in queries.SITE_RULES
        for domain, slash, path_prefix in [rule.partition("/")]
        if f".{host}".endswith(f".{domain}") and path.startswith(slash + path_prefix)
    ]
    rule = max(site_matches, key=len, default=None)
    pattern_matches = [
        (len(p), patterns[p] == "block", p)
        for p in patterns
        if matches_pattern(p, address)
    ]
    pattern = max(pattern_matches, default=[None])[-1]
    verdict = queries.SITE_RULES.get(rule) or patterns.get(pattern, "allow")
    return page_id, host, path, rule, verdict, pattern


def run_url_filter(spark, rows, patterns):
    schema = pa.schema({"page_id": pa.int64(), "url": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    conflicting_columns = {
        name: F.lit(1) for name in ("host", "rule", "page", "row_no", "address")
    }
    pages_df = spark.createDataFrame(table).withColumns(conflicting_columns)
    return filter_urls(
        pages_df,
        build_rule_table(spark, queries.SITE_RULES),
        build_rule_table(spark, patterns),
    )


def test_edge_case_and_duplicate_urls(spark):
    rows = [
        *enumerate(EDGE_CASE_URLS),
        *[(None, "http://a.net/")] * 2,
        (0, "http://a.org/fr/"),
    ]
    expected = Counter(reference_verdict(*row, CRAWL_PATTERNS) for row in rows)
    assert to_multiset(run_url_filter(spark, rows, CRAWL_PATTERNS), "*") == expected


@pytest.mark.parametrize("broadcast_bytes", [0, 2**24])
def test_index_lookup_matches_brute_force(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(broadcast_bytes)
    fragments = ["ad", "Ad", "s", "x1", *"..//?=(é"]
    patterns = {
        rng.choice(["", "", "|", "||"])
        + "".join(rng.choices([*fragments, "*", "^"], k=rng.randint(3, 7)))
        + rng.choice(["", "", "|"]): rng.choice(["allow", "block"])
        for _ in range(300)
    }
    rows = [(n, "http://" + "".join(rng.choices(fragments, k=12))) for n in range(400)]
    expected = Counter(reference_verdict(*row, patterns) for row in rows)
    assert to_multiset(run_url_filter(spark, rows, patterns), "*") == expected


def test_rule_is_indexed_by_rarest_complete_token(spark):
    rows = list(
        enumerate(["http://a.com/shopping/item"] * 5 + ["http://a.com/shopping/ad/"])
    )
    result_df = run_url_filter(
        spark, rows, dict.fromkeys(["/shopping/ad/", "/shopping/ad*", "ad"], "block")
    )
    index_files = [name for name in result_df.inputFiles() if "url-rules" in name]
    index_df = spark.read.parquet(*index_files).filter("NOT is_site")
    token_by_rule = dict(index_df.select("rule", "token").collect())
    assert token_by_rule == {
        "/shopping/ad/": "ad",
        "/shopping/ad*": "shopping",
        "ad": "",
    }


def test_empty_tables(spark):
    assert run_url_filter(spark, [], {}).isEmpty()


def test_query_on_sample_data(spark, sample_dir):
    pages = pq.read_table(
        f"{sample_dir}/pages.parquet", columns=["page_id", "url"]
    ).to_pylist()
    expected = Counter(
        reference_verdict(**page, patterns=CRAWL_PATTERNS) for page in pages
    )
    assert to_multiset(queries.url_filter(spark, sample_dir), "*") == expected
