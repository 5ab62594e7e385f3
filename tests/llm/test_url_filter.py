"""Tests for URL classification against Python reference implementations and held-out URLs.

All URLs are synthetic, including the deceptive ones.
"""

import math
import re
from collections import Counter
from dataclasses import astuple
from random import Random
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import table, words
from tests.tables import assert_same_rows, sample_dir, query_rows
from tideline.llm import reports, reports_sql
from tideline.llm.boosted_trees import BoostingParams, Split
from tideline.llm.url_filter import (
    UrlRule,
    lexical_features,
    train_url_model,
    classify_urls,
)
from tideline.llm.url_lists import match_url_rules

LABELS_SCHEMA = "url string, label int"
RULES_SCHEMA = "verdict string, host string, path string"


def made_up_url(seed: int) -> tuple[str, int]:
    """Generate a synthetic (url, label) pair with a unique host.

    URLs labelled for blocking follow one of four patterns, each with one distinguishing feature.
    """
    rng, (domain, *segments) = Random(seed), words(seed, 9)
    variant = seed % 8
    tld = rng.choice(["com", "org", "test"])
    host = f"{domain}{rng.randrange(10**5) if variant == 0 else ''}.{'invalid' if variant == 1 else tld}"
    depth = rng.randint(6, 8) if variant == 2 else rng.randint(0, 4)
    n_params = rng.randint(4, 6) if variant == 3 else seed % 3
    query = "&".join(f"{name}={rng.randrange(99)}" for name in segments[:n_params])
    return f"https://{host}/{'/'.join(segments[:depth])}?{query}", int(variant < 4)


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [
        (None, 1),
        ("https://unlabelled.test/", None),
        ("https://both.test/", 0),
        ("https://both.test/", 1),
    ]
    return train_url_model(
        table(spark, [*map(made_up_url, range(1500)), *edge_cases] * 2, LABELS_SCHEMA),
        max_rows=1200,
    )


def test_classifies_held_out_hosts_by_lexical_features(spark, model):
    classified_df = classify_urls(
        table(spark, list(map(made_up_url, range(2000, 2600))), LABELS_SCHEMA), model
    )
    assert (
        fmean((row.verdict == "block") == row.label for row in classified_df.collect())
        > 0.98
    )
    plan = classified_df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Exchange hashpartitioning" not in plan


@pytest.mark.parametrize("as_table", [False, True])
def test_longest_matching_rule_takes_precedence(spark, model, as_table):
    rules = [
        *reports.URL_RULES,
        UrlRule("allow", "Tie.test", "/a"),
        UrlRule("block", "tie.test", "/a"),
    ]
    rules = table(spark, list(map(astuple, rules)), RULES_SCHEMA) if as_table else rules
    expected = [
        ("http://a.NET/x", "a.net", "/x", "net/", "block"),
        ("http://net/", "net", "/", "net/", "block"),
        (
            "https://www.example.net/en/1?x=/de/#y",
            "www.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        ("https://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
        ("https://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        (
            "x://example.com/de/\n://b/",
            "example.com",
            "/de/\n://b/",
            "example.com/de/",
            "block",
        ),
        ("://É.org/fr/", "É.org", "/fr/", "org/fr/", "allow"),
        ("http://tie.test/ab", "tie.test", "/ab", "tie.test/a", "block"),
        ("http://a.net?/", "a.net", "", None, None),
        ("http://a.net:80/", "a.net:80", "/", None, None),
        ("http://planet/", "planet", "/", None, None),
        *(
            (url, "", "", None, None)
            for url in (None, None, "", "a.net/x", "x" * 300_000)
        ),
    ]
    pages_df = table(
        spark,
        [(row[0], "old", "old") for row in expected],
        "url string, host string, page string",
    )
    classified_df = classify_urls(
        pages_df.withColumn("url_length", F.lit("clash")), model, rules
    )
    assert_same_rows(
        classified_df.selectExpr(
            "url", "host", "path", "rule", "IF(rule IS NULL, NULL, verdict)"
        ),
        expected,
    )
    for row in classified_df.where("rule IS NULL").collect():
        assert (
            row.verdict == ("block" if row.block_score >= 0.5 else "allow")
            and 0 <= row.block_score <= 1
        )
        assert (row.page, row.url_length) == ("old", "clash")


def test_rule_table_lookup_matches_brute_force(spark):
    rng = Random(0)

    def generate_host_and_path() -> tuple[str, str]:
        host_labels = rng.choices(["a", "b", "ab", ""], k=rng.randint(1, 4))
        path_chars = rng.choices("/x😀", k=3)
        return ".".join(host_labels), "".join(path_chars[: rng.randint(0, 3)])

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path()) for _ in range(150)
    ]
    urls = {generate_host_and_path() for _ in range(500)} | {
        ("a." * 50_000 + "b", "/" * 100_000)
    }
    expected = []
    for host, path in urls:
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[1]}") and path.startswith(rule[2])
        ]
        if matching_rules:
            verdict, host_suffix, path_prefix = max(
                matching_rules,
                key=lambda rule: (len(rule[1] + rule[2]), len(rule[1]), rule[0]),
            )
            expected.append((host, path, host_suffix + path_prefix, verdict))
    pages_df = table(spark, [*urls, *urls], "host string, path string")
    matches_df = match_url_rules(
        pages_df, table(spark, [*rules, *rules, ("block", None, None)], RULES_SCHEMA)
    )
    assert_same_rows(
        matches_df.selectExpr("host", "path", "ruling[0]", "ruling[1]"), expected
    )
    assert match_url_rules(pages_df, table(spark, [], RULES_SCHEMA)).isEmpty()
    with pytest.raises(ValueError, match="2 rules"):
        match_url_rules(
            pages_df, table(spark, [("deny", "a", ""), (None, "a", "")], RULES_SCHEMA)
        )


def test_lexical_features_match_expected_values(spark):
    def entropy(text: str) -> float:
        return -sum(
            count / len(text) * math.log2(count / len(text))
            for count in Counter(text).values()
        )

    url, host, path = (
        "http://a-1.b.test/x_y//z😀?k=1&&flag&v=#f?g=2",
        "a-1.b.test",
        "/x_y//z😀",
    )
    features = lexical_features(*map(F.lit, (url, host, path)))
    expected = [
        len(url),
        10,
        8,
        12,
        3,
        2,
        1,
        1,
        3 / len(url),
        0.1,
        entropy(url),
        entropy(host),
        3,
        1,
    ]
    assert list(spark.range(1).select(*features.values()).first()) == pytest.approx(
        expected
    )
    assert set(
        spark.range(1).select(*lexical_features(*[F.lit("")] * 3).values()).first()
    ) == {0}


def test_boosting_matches_exhaustive_split_search(spark):
    rng = np.random.default_rng(0)
    feature_names = ["a", "b", "c"]
    params = BoostingParams(n_trees=5, depth=2)
    features = rng.integers(30, size=(300, 3)).astype(float)
    labels = (
        (features[:, 0] > 12) ^ (features[:, 1] > 20) | (rng.random(300) < 0.1)
    ).astype(float)
    trained_model = params.fit(feature_names, features, labels)
    margins = np.full(300, trained_model.base)

    def grow_tree(node_mask: np.ndarray, probabilities: np.ndarray, depth: int) -> None:
        def compute_gradient_stats(mask: np.ndarray) -> tuple[float, float]:
            return (labels - probabilities)[mask].sum(), (
                probabilities * (1 - probabilities)
            )[mask].sum() + params.ridge

        def score_leaves(*masks: np.ndarray) -> float:
            return sum(
                neg_gradient**2 / hessian / 2
                for neg_gradient, hessian in map(compute_gradient_stats, masks)
            )

        splits = [
            (node_mask & (column <= threshold), node_mask & (column > threshold))
            for column in features.T
            for threshold in range(30)
        ]
        best_split = max(splits, key=lambda masks: score_leaves(*masks))
        if (
            depth
            and score_leaves(*best_split) - score_leaves(node_mask) > params.min_gain
        ):
            for child_mask in best_split:
                grow_tree(child_mask, probabilities, depth - 1)
        else:
            margins[node_mask] += params.learning_rate * np.divide(
                *compute_gradient_stats(node_mask)
            )

    for _ in range(params.n_trees):
        grow_tree(np.ones(300, bool), 1 / (1 + np.exp(-margins)), params.depth)
    rows = (
        table(spark, features.tolist(), "a double, b double, c double")
        .select(trained_model.probability())
        .collect()
    )
    assert [row[0] for row in rows] == pytest.approx(1 / (1 + np.exp(-margins)))
    assert all(isinstance(tree, Split) for tree in trained_model.trees)


@pytest.mark.parametrize(
    ("labels", "verdict"), [([], "allow"), ([0, 0], "allow"), ([1, 1], "block")]
)
def test_handles_empty_or_single_class_training_data(spark, labels, verdict):
    train_df = table(
        spark,
        [(f"http://{i}.test/", label) for i, label in enumerate(labels)],
        LABELS_SCHEMA,
    )
    trained_model = train_url_model(train_df)
    assert (
        classify_urls(table(spark, [made_up_url(1)], LABELS_SCHEMA), trained_model)
        .first()
        .verdict
        == verdict
    )
    assert classify_urls(train_df.limit(0), trained_model).collect() == []


def test_report_applies_rules_and_otherwise_blocks_only_spam_hosts(spark):
    data_dir = sample_dir("sf0.1")
    rows = reports.url_verdicts(spark, data_dir).collect()
    assert_same_rows(
        [(*row[:4], row.rule and row.verdict) for row in rows],
        query_rows(data_dir, reports_sql.URL_RULINGS),
    )
    spam_host_pattern = re.compile(r"\b(casino|bets|ads|spam|pills|adult)\b")
    assert all(
        (row.verdict == "block") == bool(spam_host_pattern.search(row.host))
        for row in rows
        if not row.rule
    )
