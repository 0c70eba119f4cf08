"""Test URL rule matching with both the memory-mapped index and join strategies."""

import pytest
from pyspark.sql import functions as F

from hoopmart.expected import expected_sql
from hoopmart.llm import queries, url_filter
from tests.compare import assert_rows
from tests.llm.samples import run_corpus_sql, with_conflicting_columns

RULES = [
    ("org", "/", "allow"),
    ("Example.org", "/es/", "block"),
    ("example.org", "/es/open", "allow"),
    ("ads.example", None, "block"),
    ("b.test", "/xy", "block"),
    ("a.b.test", "/", "allow"),
    ("both.test", "/", "allow"),
    ("both.test", "/", "block"),
    ("both.test", "/", "block"),
    ("ne", "t/", "block"),
    (None, "/", "block"),
    ("net", "/", None),
]

CASES = [
    (
        "https://WWW.Example.ORG/es/1?a=/b#c",
        "www.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    (
        "http://example.org/es/opened",
        "example.org",
        "/es/opened",
        "example.org/es/open",
        "allow",
    ),
    ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
    ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
    ("http://example.org?to=http://a.org/es/", "example.org", "", None, "unknown"),
    ("http://example.org:80/es/", "example.org:80", "/es/", None, "unknown"),
    ("x://É.ads.example#/", "É.ads.example", "", "ads.example", "block"),
    ("x://a.b.test/xy", "a.b.test", "/xy", "a.b.test/", "allow"),
    ("x://both.test/\n", "both.test", "/\n", "both.test/", "block"),
    ("x://both.test/\n", "both.test", "/\n", "both.test/", "block"),
    ("x://" + "a." * 50_000 + "org/", "a." * 50_000 + "org", "/", "org/", "allow"),
    ("x://net/", "net", "/", None, "unknown"),
    ("example.org/es/", "", "", None, "unknown"),
    ("", "", "", None, "unknown"),
    (None, "", "", None, "unknown"),
]


def judged(spark, cases, rules, **options):
    pages_df = with_conflicting_columns(
        spark.createDataFrame([case[:1] for case in cases], "url string")
    )
    pages_df = pages_df.withColumn("rule", F.lit(1))
    rules = with_conflicting_columns(
        spark.createDataFrame(rules, "host string, path string, verdict string")
    )
    result_df = url_filter.apply_url_rules(
        pages_df, rules, default="unknown", **options
    )
    assert result_df.columns == [*pages_df.columns, "host", "path", "verdict"]
    return result_df.select("url", "host", "path", "rule", "verdict")


def test_sample_pages_match_reference_sql(spark, data_dir):
    expected = run_corpus_sql(expected_sql("url_verdicts"), data_dir)
    assert_rows(queries.url_verdicts(spark, data_dir), expected)


@pytest.mark.parametrize("max_index_bytes", [2**20, 0], ids=["index", "join"])
def test_longest_matching_rule_takes_precedence(spark, max_index_bytes):
    assert_rows(judged(spark, CASES, RULES, max_index_bytes=max_index_bytes), CASES)


def test_resolves_hash_collisions_across_index_shards(spark, monkeypatch):
    monkeypatch.setattr(
        url_filter, "_digest", lambda rule: F.xxhash64(F.length(rule) % 3)
    )
    monkeypatch.setattr(url_filter, "_SHARD_BYTES", 10)
    assert_rows(judged(spark, CASES, RULES), CASES)


def test_handles_empty_rules_and_empty_pages(spark):
    assert_rows(
        judged(spark, CASES, []), [(*case[:3], None, "unknown") for case in CASES]
    )
    assert_rows(judged(spark, [], RULES), [])
