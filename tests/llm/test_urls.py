"""Tests for URL classification. All URLs are synthetic."""

import itertools

import pytest

from rxgradient.llm.urls import UrlRule, classify_urls, train_url_model
from tests.llm import corpus
from tests.support import make_df

RULES = [
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("allow", "tie.org"),
    UrlRule("block", "tie.org"),
]


def judged(spark, urls, model, rules=()):
    pages_df = corpus.with_conflicting_columns(
        make_df(spark, "id INT, url STRING", enumerate(urls))
    )
    rows_by_id = corpus.collect_by_key(classify_urls(pages_df, model, rules), "id")
    return [rows_by_id[i] for i in range(len(urls))]


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    expected = {
        "HTTP://É.Example.NET/en/A?/de/#": (
            "É.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://example.net?a=http://b.net/": ("example.net", "", None, "allow"),
        "://net/\n": ("net", "/\n", "net/", "block"),
        "http://tie.org": ("tie.org", "", "tie.org", "block"),
        "http://a.com/" + "é" * 200_000: ("a.com", "/" + "é" * 200_000, None, "allow"),
        **dict.fromkeys(["example.net/", "", None], ("", "", None, "allow")),
    }
    rows = judged(spark, [*expected] * 2, [0.0] * 8, RULES)
    actual = [(row["host"], row["path"], row["rule"], row["verdict"]) for row in rows]
    assert actual == [*expected.values()] * 2


def test_model_classifies_unseen_urls_by_host_and_path(spark):
    benign_words = "garden museum recipes history library travel".split()
    spam_words = ["casino", "pills"]
    examples = [
        (
            f"https://{site}-{name}.example/{page}",
            site in spam_words or page in spam_words,
        )
        for site, name, page in itertools.product(
            benign_words + spam_words, benign_words, benign_words + spam_words
        )
    ]
    test_examples = [example for example in examples if "-travel." in example[0]]
    train_examples = [
        *(set(examples) - set(test_examples)),
        ("https://a.example/", None),
        (None, False),
    ]
    model = train_url_model(
        make_df(spark, "url STRING, blocked BOOLEAN", train_examples), features=2048
    )
    rows = judged(spark, [url for url, _ in test_examples], model)
    assert [row["verdict"] == "block" for row in rows] == [
        blocked for _, blocked in test_examples
    ]


def test_handles_empty_inputs(spark):
    model = train_url_model(
        make_df(spark, "url STRING, blocked BOOLEAN", []), features=8
    )
    assert judged(spark, ["http://a.example/"], model)[0]["score"] == pytest.approx(0.5)
    assert judged(spark, [], model) == []
