"""Tests that URL rules and blocklists give exact results despite Bloom filter false positives."""

from itertools import product

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quireflow.llm.bloom import BlockedBloomFilter
from quireflow.llm.urls import UrlRule, canonical_url, judge_urls, build_rule_table
from tests.llm.corpora import assert_same_rows, to_tuples, with_clashing_columns

# All URLs here are synthetic test data.
RULES = [
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
    UrlRule("block", "a.example.net", "/en/pri"),
    UrlRule("block", "tie.test", "/"),
    UrlRule("allow", "tie.test", "/"),
    UrlRule("block", "whole.test"),
]


def pages(spark, urls: list):
    ids = pa.array(
        [None if n % 50 == 7 else n // 2 for n in range(len(urls))], pa.int64()
    )
    table = pa.table({"page_id": ids, "url": pa.array(urls, pa.string())})
    return with_clashing_columns(spark.createDataFrame(table))


def reference_verdict(url: str | None, is_listed: bool) -> tuple:
    address = (url or "").partition("://")[2].partition("#")[0].partition("?")[0]
    host, slash, rest = address.partition("/")
    host, path = host.encode().lower().decode(), slash + rest
    matching_rules = [
        (len(rule.host + rule.path), rule.action, rule.host + rule.path)
        for rule in RULES
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    _, verdict, rule = max(
        matching_rules, default=(0, "block" if is_listed else "allow", None)
    )
    return url, host, path, rule, verdict, is_listed


@pytest.mark.parametrize("filter_blocks", [1, 1 << 20])
def test_verdicts_match_reference(spark, sample_data, slicing, filter_blocks):
    hosts = [
        "net",
        "Example.NET",
        "a.example.net",
        "badexample.net",
        "planet",
        "x.net:81",
        ".net",
    ]
    hosts += [
        "É.example.com",
        "x.org",
        "tie.test",
        "w.whole.test",
        "",
        "a." * 5000 + "net",
    ]
    suffixes = [
        "",
        "/",
        "/en",
        "/en/",
        "/EN/x",
        "/en/private/",
        "/de/1?a=/fr/",
        "?x=/en/",
        "#/",
        "//en/",
    ]
    urls = [
        f"https://{host}{suffix}"
        for host, suffix in product(hosts, [*suffixes, "/fr" + "/x" * 5000])
    ]
    urls += [
        None,
        "",
        "example.net/en/",
        "a?u=http://b.net/c://d",
        "x://line\nbreak.net/\n",
    ]
    urls += pq.read_table(sample_data / "sf0.01/pages.parquet")["url"].to_pylist()
    listed_urls = [f"http://shop.example/item/{i}" for i in range(0, 3000, 2)]
    listed_urls += ["http://z.org/fr/listed", "http://hot.example/"]
    urls += [f"http://shop.example/item/{i}" for i in range(200)]
    urls += ["http://z.org/fr/listed", *["http://hot.example/"] * 400]

    blocklist_df = pages(spark, [*listed_urls, *listed_urls[:9], None, "no scheme"])
    verdicts_df = judge_urls(
        pages(spark, urls), blocklist_df, build_rule_table(spark, RULES), filter_blocks
    )
    assert_same_rows(
        verdicts_df.select("url", "host", "path", "rule", "verdict", "listed", "entry"),
        [(*reference_verdict(url, url in listed_urls), "mine") for url in urls],
    )


def test_canonical_url_normalizes_url_variants(spark):
    expected = {
        "HTTPS://me@WWW.Shop.example:443/a/?utm_source=x&b=2&a=1#top": "shop.example/a?a=1&b=2",
        "http://shop.example./a?a=1&&b=2&ref=mail": "shop.example/a?a=1&b=2",
        "http://shop.example:8080/A?preference=1": "shop.example:8080/A?preference=1",
        "http://shop.example/#?a=1": "shop.example",
        "shop.example/a": None,
    }
    result_df = pages(spark, list(expected)).select("url", canonical_url(F.col("url")))
    assert dict(to_tuples(result_df)) == expected


def test_handles_empty_pages_blocklist_and_rules(spark):
    empty_df = pages(spark, [])
    single_page_df = pages(spark, ["http://a.net/"])
    assert (
        judge_urls(empty_df, single_page_df, build_rule_table(spark, RULES)).collect()
        == []
    )
    assert (
        judge_urls(single_page_df, empty_df, build_rule_table(spark, []))
        .first()
        .verdict
        == "allow"
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom = BlockedBloomFilter.of(spark.range(20_000), "id", 20_000)
    candidates_df = bloom.possible_hits(spark.range(220_000), "id")
    is_member = F.col("id") < 20_000
    true_positives, false_positives = candidates_df.agg(
        F.count_if(is_member), F.count_if(~is_member)
    ).first()
    assert true_positives == 20_000
    assert false_positives < 0.003 * 200_000
