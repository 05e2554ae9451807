"""Test URL classification against brute-force rule matching, with sparse and saturated Bloom filters."""

from itertools import product

import duckdb
import pytest

from scoremill.llm import queries, queries_sql
from scoremill.llm.url_filter import (
    build_bloom_filter,
    classify_urls,
    probe_bloom_filter,
)
from tests.helpers import assert_same_rows, get_physical_plan
from tests.llm.corpora import create_dataframe

PAGES = "page_id long, url string"
LISTED = "url string, verdict string"

# All hosts and paths are synthetic.
HOSTS = [
    "com",
    "a.com",
    "ba.com",
    "B.A.com",
    "c.b.a.com",
    "a.com:80",
    "É.org",
    "",
    "x." * 3000 + "a.com",
]
PATHS = [
    "",
    "/",
    "/en",
    "/en/",
    "/EN/",
    "/en/x",
    "/en/xy",
    "/en/x/y",
    "/f/",
    "//",
    "/p" * 3000,
]
RULES = [
    ("com", "/", "allow"),
    ("a.com", "/en/", "block"),
    ("b.a.com", "/en/", "allow"),
    ("a.com", "/en/x", "allow"),
    ("a.com", "/f/", "allow"),
    ("b.a.com", "/", "block"),
    ("É.org", "", "block"),
    ("É.org", "", "allow"),
]


def brute_force_rule_match(host, path):
    matches = [
        (len(domain + rule_path), verdict, domain + rule_path)
        for domain, rule_path, verdict in RULES
        if f".{host}".endswith(f".{domain}")
        and (path.startswith(rule_path) if rule_path[-1:] in "/" else path == rule_path)
    ]
    _, verdict, rule = max(matches, default=(0, "allow", None))
    return host, path, rule, verdict


@pytest.mark.parametrize("max_blocks", [1 << 20, 1])
def test_applies_longest_matching_rule_regardless_of_filter_saturation(
    spark, max_blocks
):
    rules = [
        (f"https://{host.replace('a', 'A')}{path}?x=://", verdict)
        for host, path, verdict in RULES[:3]
    ]
    rules += [(host + path, verdict) for host, path, verdict in RULES[3:]]
    rules += [(f"other{n}.net/", "block") for n in range(300)] + [
        (None, "block"),
        ("", "block"),
        ("org", None),
    ]
    pages = [(None, None), (None, "a.com/en/")]
    expected = [(None, "", "", None, "allow")] * 2
    for n, (host, path, suffix) in enumerate(
        product(HOSTS, PATHS, ["", "?q=http://a.com/en/", "#/en/"])
    ):
        pages.append((n // 2, f"HTTP://{host}{path}{suffix}"))
        expected.append(
            (n // 2, *brute_force_rule_match(host.replace("B.A", "b.a"), path))
        )
    classified_df = classify_urls(
        create_dataframe(spark, pages, PAGES),
        create_dataframe(spark, rules, LISTED),
        max_blocks=max_blocks,
    )
    assert_same_rows(classified_df, expected)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    rules_df = spark.range(200_000).selectExpr(
        "id", "'host' || id || '.example/' AS rule"
    )
    matched_df = probe_bloom_filter(
        rules_df, build_bloom_filter(rules_df.filter("id < 16000"), 1000), 1000
    )
    assert matched_df.filter("id < 16000").count() == 16_000
    assert 0 < matched_df.filter("id >= 16000").count() < 600


def test_empty_tables(spark):
    classified_df = classify_urls(
        create_dataframe(spark, [(1, "x://a/b")], PAGES),
        create_dataframe(spark, [], LISTED),
        default="block",
    )
    assert_same_rows(classified_df, [(1, "a", "/b", None, "block")])
    assert classify_urls(
        create_dataframe(spark, [], PAGES),
        create_dataframe(spark, [("a/", "block")], LISTED),
    ).isEmpty()


def test_query_matches_reference_sql_without_python_udfs(spark, ordinary_dir):
    verdicts_df = queries.url_verdicts(spark, ordinary_dir)
    expected = duckdb.read_parquet(f"{ordinary_dir}/pages.parquet").query(
        "pages", queries_sql.URL_VERDICTS
    )
    assert_same_rows(verdicts_df, expected.fetchall())
    assert not any(
        name in get_physical_plan(verdicts_df)
        for name in ("Python", "Arrow", "RDD", "NestedLoop")
    )
