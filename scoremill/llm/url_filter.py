"""Classify URLs against an allow/block list of any size, using only built-in Spark functions.

Each URL is expanded into every canonical rule that could match it. A blocked Bloom filter of the list discards nearly
all candidates before the shuffle, and an exact hash join removes the few remaining false positives.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    expr,
    length,
    lit,
    pmod,
    regexp_count,
    regexp_extract,
    struct,
    translate,
    when,
    xxhash64,
)

from scoremill.llm.spread import salted_join

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_BLOCK_WORDS = 4
_BLOCK_BITS = 64 * _BLOCK_WORDS


def classify_urls(
    pages: DataFrame,
    url_rules: DataFrame,
    default: str = "allow",
    bits_per_entry: float = 16,
    max_blocks: int = 1 << 20,
) -> DataFrame:
    """Classify ``pages`` (page_id, url) against ``url_rules`` (url, verdict).

    Returns page_id, host, path, rule and verdict for each input row.

    The canonical form of a URL is its ASCII-lowercased host plus its path; the scheme is optional in rules. A rule
    matches its host and all subdomains. Its path is matched as a prefix if it is empty or ends in a slash, and exactly
    otherwise. The longest matching rule applies; if none matches, the verdict is ``default``.

    The Bloom filter has at most ``max_blocks`` blocks of 32 bytes. Exceeding its capacity only sends more rows to the
    join.

    A URL that is null or has no ``://`` has an empty host and path, and no rule. Rules without a host or a verdict are
    ignored. Among rules of equal length, including duplicates, ``block`` takes precedence over ``allow``. Ids are
    passed through unchanged and may be null or duplicated. Other columns are ignored.
    """
    with_scheme = when(col("url").rlike("^[^/?#]*://"), col("url")).otherwise(
        concat(lit("://"), "url")
    )
    rules = url_rules.select(*_host_and_path(with_scheme), "verdict").filter(
        "host != '' AND verdict IS NOT NULL"
    )
    n_rules, max_dots, max_slashes = rules.agg(
        count("*"),
        F.max(regexp_count("host", lit("[.]"))),
        F.max(regexp_count("path", lit("/"))),
    ).first()
    rules = rules.select(concat("host", "path").alias("rule"), "verdict")
    n_blocks = min(int(n_rules * bits_per_entry) // _BLOCK_BITS + 1, max_blocks)

    urls = pages.select("page_id", *_host_and_path(col("url")))
    expanded = _expand_candidate_rules(
        urls.select("host", "path"), (max_dots or 0) + 1, max_slashes or 0
    )
    candidates = probe_bloom_filter(
        expanded, build_bloom_filter(rules, n_blocks), n_blocks
    ).distinct()
    verdicts = (
        rules.groupBy("rule")
        .agg(F.max("verdict").alias("verdict"))
        .hint("shuffle_hash")
    )
    matches = salted_join(
        candidates.withColumn("spread", xxhash64("host", "path")),
        verdicts,
        ["rule"],
        "spread",
    )
    best_matches = matches.groupBy("host", "path").agg(
        F.max(struct(length("rule"), "verdict", "rule")).alias("best")
    )
    classified = salted_join(urls, best_matches, ["host", "path"], "page_id", "left")
    verdict = coalesce("best.verdict", lit(default)).alias("verdict")
    return classified.select("page_id", "host", "path", "best.rule", verdict)


def build_bloom_filter(rules: DataFrame, n_blocks: int) -> DataFrame:
    """Return the non-empty blocks of a Bloom filter on ``rule``. Each rule sets two bits in each word of one block."""
    words = [
        bit_or(_bit_mask(word)).alias(f"word_{word}") for word in range(_BLOCK_WORDS)
    ]
    return _with_bloom_hashes(rules, n_blocks).groupBy("block").agg(*words)


def probe_bloom_filter(df: DataFrame, blocks: DataFrame, n_blocks: int) -> DataFrame:
    """Return the rows whose ``rule`` may be in the Bloom filter. A single block lookup fetches all required bits."""
    probed = _with_bloom_hashes(df, n_blocks).join(broadcast(blocks), "block")
    for word in range(_BLOCK_WORDS):
        probed = probed.filter(
            col(f"word_{word}").bitwiseAND(_bit_mask(word)) == _bit_mask(word)
        )
    return probed.select(*df.columns)


def _with_bloom_hashes(df: DataFrame, n_blocks: int) -> DataFrame:
    rule_hash = xxhash64("rule")
    return df.withColumns(
        {"block": pmod(rule_hash, lit(n_blocks)), "bits": xxhash64(rule_hash)}
    )


def _bit_mask(word: int) -> Column:
    bits = (
        f"shiftleft(1L, int(shiftright(bits, {12 * word + shift}) & 63))"
        for shift in (0, 6)
    )
    return expr(" | ".join(bits))


def _host_and_path(url: Column) -> tuple[Column, Column]:
    host, path = (
        regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    return translate(host, string.ascii_uppercase, string.ascii_lowercase).alias(
        "host"
    ), path.alias("path")


def _expand_candidate_rules(
    urls: DataFrame, max_labels: int, max_slashes: int
) -> DataFrame:
    """Explode each URL into every ``rule`` that could match it, up to the list's maximum domain and path depths."""

    def build_per_level_sql(depth: str, element_sql: str) -> str:
        return f"transform(slice(sequence(0, {depth}), 2, {depth}), n -> {element_sql})"

    domains = build_per_level_sql(
        f"least(regexp_count(host, '[.]') + 1, {max_labels})",
        "substring_index(host, '.', -n)",
    )
    prefixes = build_per_level_sql(
        f"least(regexp_count(path, '/'), {max_slashes})",
        "substring_index(path, '/', n) || '/'",
    )
    return (
        urls.selectExpr("*", f"array_union(array('', path), {prefixes}) AS starts")
        .selectExpr("*", f"explode({domains}) AS domain")
        .selectExpr("*", "explode(starts) AS start")
        .selectExpr(*urls.columns, "domain || start AS rule")
    )
