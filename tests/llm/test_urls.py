"""Tests for URL rules, host segmentation and naive Bayes: hand-computed cases, synthetic hosts."""

from __future__ import annotations

import math
from itertools import product

import pytest
from hypothesis import given
from hypothesis import strategies as st

from flightlake.llm.queries import URL_RULES, url_verdicts
from flightlake.llm.segmentation import viterbi_split
from flightlake.llm.urls import classify_urls, parse_url_rules
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import read_rows

WORD_COUNTS = {
    "cheap": 40,
    "pills": 9,
    "pill": 20,
    "s": 5,
    "city": 30,
    "library": 12,
    "test": 50,
}


def collect_url_verdicts(spark, urls, rules):
    pages_df = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    pages_df = pages_df.selectExpr(
        "*", "'old' AS host", "'mine' AS address", "'mine' AS judgement"
    )
    counts_df = spark.createDataFrame(
        list(WORD_COUNTS.items()), "word string, count bigint"
    )
    return (
        classify_urls(pages_df, parse_url_rules(spark, rules), counts_df)
        .orderBy("page_id")
        .collect()
    )


@given(st.text("abc", min_size=1, max_size=8))
def test_viterbi_returns_most_probable_split(text):
    counts = {"a": 30, "ab": 20, "abc": 3, "bc": 25, "ca": 10, "cc": 10}

    def probability(words):
        return math.prod(counts.get(word, 10.0 ** -len(word)) / 100 for word in words)

    all_splits = (
        "".join(map(str.__add__, text, (*separators, ""))).split()
        for separators in product(("", " "), repeat=len(text) - 1)
    )
    best_split = viterbi_split(text, counts, total=98)
    assert "".join(best_split) == text
    assert math.isclose(probability(best_split), max(map(probability, all_splits)))


def test_longest_matching_rule_takes_precedence(spark):
    long_host = "x" * 200_000 + ".ab" * 50_000 + ".net"
    long_path = "/fr" * 100_000
    cases = {
        "https://Example.COM/en/A?x=/y#z": ("example.com", "/en/A", "example.com/en/"),
        "http://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
        ),
        "http://awww.example.com/en/1": (
            "awww.example.com",
            "/en/1",
            "example.com/en/",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/"),
        "http://example.com?/en/": ("example.com", "", None),
        "http://example.com:80/en/": ("example.com:80", "/en/", None),
        "ftp://net/es/\n#://b": ("net", "/es/\n", "net/es/"),
        "://ÉA.planet/fr/": ("Éa.planet", "/fr/", None),
        f"http://{long_host}{long_path}": (long_host, long_path, "net/fr/"),
        "example.com/en/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    verdict_by_rule = dict(reversed(line.split()) for line in URL_RULES)
    results = collect_url_verdicts(spark, [*cases, *cases], URL_RULES)
    assert [(row.host, row.path, row.rule) for row in results] == [*cases.values()] * 2
    for row in results:
        score_verdict = "block" if row.block_score > 0.5 else "allow"
        assert row.verdict == verdict_by_rule.get(row.rule, score_verdict)
        assert (row.address, row.judgement) == ("mine", "mine")


def test_classifier_generalizes_rules_to_hosts_with_shared_tokens(spark):
    rules = [
        "block cheappills.test",
        "allow cheappills.test",
        "allow citylibrary.test/",
    ]
    urls = [
        "x://cheappills.test/buy",
        "x://citylibrary.test/",
        "x://pillsqqqcheap.invalid/buy",
    ]
    blocked, _, similar_to_blocked, similar_to_allowed = collect_url_verdicts(
        spark, [*urls, "x://library-4u.invalid"], rules
    )
    assert (blocked.verdict, blocked.host_words) == (
        "block",
        ["cheap", "pills", "test"],
    )
    assert similar_to_blocked.host_words == ["pills", "qqq", "cheap", "invalid"]
    assert (similar_to_blocked.verdict, similar_to_allowed.verdict) == (
        "block",
        "allow",
    )
    # The vocabulary has six tokens: four in the block class and three in the allow class.
    # Three of this URL's tokens occur in the training data, once each.
    odds = ((2 / 10) / (1 / 9)) ** 3
    assert similar_to_blocked.block_score == pytest.approx(odds / (1 + odds))


def test_defaults_to_allow_without_rules(spark):
    (row,) = collect_url_verdicts(spark, ["x://a/"], [])
    assert (row.verdict, row.block_score) == ("allow", 0.5)


def test_empty_input_returns_no_rows_and_invalid_rule_raises(spark):
    assert collect_url_verdicts(spark, [], URL_RULES) == []
    with pytest.raises(ValueError, match="not a rule"):
        parse_url_rules(spark, ["deny example.com"])


def test_returns_one_verdict_per_page(spark, small_dir):
    results = collect_sorted_rows(url_verdicts(spark, small_dir), "page_id", "verdict")
    assert [row[:1] for row in results] == sorted(
        read_rows(small_dir, "pages", "page_id")
    )
    assert {verdict for _, verdict in results} == {"allow", "block"}
