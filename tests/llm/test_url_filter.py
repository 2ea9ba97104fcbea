"""Tests for URL filtering. All URLs are synthetic."""

import pytest

from riskframe.llm.jobs import SITE_RULES
from riskframe.llm.url_filter import UrlRule, Vocabulary, filter_urls
from riskframe.runtime.workspace import create_local_df
from tests.helpers import assert_rows_equal


def run_url_filter(spark, rows, **options):
    return filter_urls(
        create_local_df(spark, [row[:1] for row in rows], "url string"), **options
    )


def test_longest_matching_rule_takes_precedence(spark):
    rows = [
        (None, "", "", None, "allow"),
        ("example.net/en/", "", "", None, "allow"),
        (
            "http://A.Example.NET/en/x?q=/de/#y",
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://notexample.net/en/", "notexample.net", "/en/", "net/", "block"),
        ("http://example.net?x=/en/", "example.net", "", None, "allow"),
        ("http://net/", "net", "/", "net/", "block"),
        ("http://É.planet/", "É.planet", "/", None, "allow"),
        ("x://example.com:80/de/", "example.com:80", "/de/", None, "allow"),
        (
            "://example.com/de/\nhttp://a.org/fr/",
            "example.com",
            "/de/\nhttp://a.org/fr/",
            "example.com/de/",
            "block",
        ),
        ("https://casino.org/fr/1", "casino.org", "/fr/1", "org/fr/", "allow"),
        ("https://casino.org/en/1", "casino.org", "/en/1", None, "block"),
    ]
    assert_rows_equal(
        run_url_filter(spark, rows, rules=SITE_RULES).select(
            "url", "host", "path", "rule", "verdict"
        ),
        rows,
    )


def test_blocks_on_one_strict_term_or_multiple_distinct_soft_terms(spark):
    vocabulary = Vocabulary(
        ["Bad", "very-odd"],
        {"sex": 5.0, "odd": 1.0, "free": 0.5, "win": 0.5},
        soft_limit=1.5,
    )
    rows = [
        ("bad", "block", 1, 0),
        ("http://a.test/%42AD7", "block", 1, 0),
        ("http://sinbad.test/badge/ébad", "allow", 0, 0),
        ("http://sussex.test/free", "allow", 0, 1),
        ("http://a.test/sex/sex/sex", "allow", 0, 1),
        ("http://free.test/win", "allow", 0, 2),
        ("http://free.test/?odd=1", "block", 0, 2),
        ("http://very-odd.test", "block", 1, 1),
        ("http://a.test/" + "a/" * 600_000 + "bad", "block", 1, 0),
    ]
    assert_rows_equal(
        run_url_filter(spark, rows, vocabulary=vocabulary).select(
            "url", "verdict", "strict_hits", "soft_hits"
        ),
        rows,
    )


def test_tied_rules_block_and_empty_vocabulary_allows(spark):
    rules = [UrlRule("allow", "a.test", "/"), UrlRule("block", "a.test", "/")]
    rows = [("x://a.test/", "block"), ("x://casino.test/", "allow")]
    assert_rows_equal(
        run_url_filter(spark, rows, vocabulary=Vocabulary([], {}), rules=rules).select(
            "url", "verdict"
        ),
        rows,
    )
    with pytest.raises(ValueError, match="verdict"):
        run_url_filter(spark, rows, rules=[UrlRule("maybe", "a.test", "/")])


def test_scales_to_100k_rules(spark):
    rules = [UrlRule("block", f"site{index}.example", "/") for index in range(50_000)]
    rules += [
        UrlRule("allow", "Site7.example", f"/page{index}/") for index in range(50_000)
    ]
    expected = [
        ("https://www.site49999.example/a", "site49999.example/", "block"),
        ("https://SITE7.example/page123/a", "Site7.example/page123/", "allow"),
        ("https://site7.example/page123", "site7.example/", "block"),
        ("https://mysite7.example/", None, "allow"),
        (f"https://{'a.' * 200_000}site8.example/", "site8.example/", "block"),
    ]
    urls_df = create_local_df(
        spark, [row[:1] for row in expected], "url string"
    ).coalesce(1)
    assert_rows_equal(
        filter_urls(urls_df, rules=rules).select("url", "rule", "verdict"), expected
    )
