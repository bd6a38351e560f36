"""Tests for URL classification. All URLs are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from gapwatch.llm.logistic import SparseRows, fit_logistic
from gapwatch.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls, train_url_model
from tests.comparing import assert_same_rows
from tests.llm.corpus import make_df, get_executed_plan, generate_words

LABELLED_URLS_SCHEMA = "url string, blocked boolean"
RULES = [
    Rule(ALLOW, "com"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
]


def labelled(seed: int, count: int) -> list[tuple[str, bool]]:
    """Generate labelled URLs from random words plus one predictive keyword in the host or path."""
    rng, rows = random.Random(seed), []
    for _ in range(count):
        blocked = rng.random() < 0.3
        keyword = rng.choice(
            ["casino", "pills", "warez"] if blocked else ["library", "news", "wiki"]
        )
        a, b, c = generate_words(rng.random(), 3)
        variants = [
            f"{a}{keyword}.example.org/{b}/{c}",
            f"{a}.example.org/{b}-{keyword}/{c}",
        ]
        rows.append((f"https://{rng.choice(variants)}", blocked))
    return rows


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *labelled(0, 1500),
        (None, False),
        ("https://unlabelled.example.org/", None),
    ]
    return train_url_model(
        make_df(spark, rows, LABELLED_URLS_SCHEMA), max_examples=1000
    )


def test_fit_logistic_converges_to_minimum_loss():
    rng = np.random.default_rng(0)
    dense = rng.normal(size=(300, 6))
    labels = dense[:, 0] - dense[:, 1] + rng.normal(size=300) > 0.5
    features = SparseRows(*np.nonzero(dense), dense.ravel(), *dense.shape)
    train_mask = np.arange(300) % 3 > 0
    classifier = fit_logistic(features, labels, 2.0, train_mask)
    residuals = train_mask * (classifier.probabilities(features) - labels)
    assert (
        np.abs(residuals @ dense + 2.0 * classifier.weights).max()
        < 0.01
        > abs(residuals.sum())
    )


def test_classifies_unseen_urls_accurately_without_shuffle(spark, model):
    classified_df = classify_urls(
        make_df(spark, labelled(1, 1000), LABELLED_URLS_SCHEMA), model
    )
    assert (
        classified_df.filter((F.col("verdict") == BLOCK) == F.col("blocked")).count()
        >= 980
    )
    assert "Exchange" not in get_executed_plan(classified_df)


def test_longest_matching_rule_overrides_model(spark, model):
    long_path = "/" + "ab/" * 200_000
    expected = [
        ("http://casino.COM/x?y#z", "casino.com", "/x", "com/", ALLOW),
        (
            "http://news.example.com/en/a",
            "news.example.com",
            "/en/a",
            "example.com/en/",
            BLOCK,
        ),
        (
            "x://m.WWW.example.com/en/",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        ("http://myexample.com/en/", "myexample.com", "/en/", "com/", ALLOW),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", ALLOW),
        ("://net/es/?u=http://a.com/", "net", "/es/", "net/es/", BLOCK),
        ("http://Écasino.com?/en/", "Écasino.com", "", None, BLOCK),
        ("http://wiki.net:80/es/\n", "wiki.net:80", "/es/\n", None, ALLOW),
        (f"http://a.com{long_path}", "a.com", long_path, "com/", ALLOW),
        ("example.com/en/", "", "", None, ALLOW),
        ("", "", "", None, ALLOW),
        (None, "", "", None, ALLOW),
        (None, "", "", None, ALLOW),
    ]
    pages_df = make_df(
        spark, [(row[0], 1, 2) for row in expected], "url string, host int, text int"
    )
    classified_df = classify_urls(pages_df, model, RULES).filter("text = 2")
    assert_same_rows(
        classified_df.select("url", "host", "path", "rule", "verdict"), expected
    )


def test_handles_empty_inputs(spark):
    empty_df = make_df(spark, [], LABELLED_URLS_SCHEMA)
    untrained_model = train_url_model(empty_df)
    assert classify_urls(empty_df, untrained_model).collect() == []
    assert (
        classify_urls(
            make_df(spark, labelled(2, 1), LABELLED_URLS_SCHEMA), untrained_model
        )
        .first()
        .verdict
        == ALLOW
    )
