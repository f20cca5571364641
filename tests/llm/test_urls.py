"""Test URL rules and classifier accuracy on held-out URLs. All URLs are synthetic."""

import pytest
from pyspark.sql import functions as F

from gaugehouse.llm.logistic import LogisticModel, fit_logistic
from gaugehouse.llm.queries import URL_RULES
from gaugehouse.llm.url_examples import generate_training_examples
from gaugehouse.llm.urls import fit_url_model, classify_urls, url_features
from gaugehouse.session import literal_frame
from tests.llm.support import assert_native_plan, with_conflicting_columns

LOW_SCORE_MODEL = LogisticModel((0.0,) * 8, intercept=-1.0)


def build_pages(spark, *rows):
    return with_conflicting_columns(
        literal_frame(spark, rows, "page_id long, url string").repartition(1)
    )


def test_parses_urls_and_applies_longest_matching_rule(spark):
    long_path = "/de/" + "é" * 100_000
    cases = {
        "http://A.Example.NET/en/x?q=/de/#y": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "http://net/": ("net", "/", "net/", "block"),
        "http://example.net": ("example.net", "", None, "allow"),
        "http://example.net?x/": ("example.net", "", None, "allow"),
        "http://example.net:80/": ("example.net:80", "/", None, "allow"),
        "x://Éa.org/fr/b://c.net/": ("Éa.org", "/fr/b://c.net/", "org/fr/", "allow"),
        f"https://example.com{long_path}": (
            "example.com",
            long_path,
            "example.com/de/",
            "block",
        ),
        "example.net/de/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [(page_id, url) for url in cases for page_id in (None, 1, 1)]
    classified_df = classify_urls(build_pages(spark, *rows), LOW_SCORE_MODEL, URL_RULES)
    actual = classified_df.select("url", "host", "path", "rule", "verdict").collect()
    assert len(actual) == len(rows)
    assert {row[0]: row[1:] for row in actual} == cases
    assert_native_plan(classified_df)


def test_rule_overrides_model(spark):
    high_score_model = LogisticModel((0.0,) * 8, intercept=1.0)
    classified_df = classify_urls(
        build_pages(spark, (1, "a://b.org/fr/"), (2, "a://b.org/en/")),
        high_score_model,
        URL_RULES,
    )
    assert dict(classified_df.select("page_id", "verdict").collect()) == {
        1: "allow",
        2: "block",
    }


def test_model_is_accurate_on_held_out_urls(spark):
    incomplete_df = literal_frame(
        spark, [(None, True), ("a://b", None)], "url string, blocked boolean"
    )
    model = fit_url_model(generate_training_examples(spark).union(incomplete_df))
    held_out_df = generate_training_examples(spark, seed=1).withColumn(
        "page_id", F.col("blocked").cast("long")
    )
    verdicts = classify_urls(held_out_df, model).select("page_id", "verdict").collect()
    num_correct = sum(
        bool(blocked) == (verdict == "block") for blocked, verdict in verdicts
    )
    assert num_correct > 0.95 * len(verdicts)


def test_page_numbers_do_not_change_features(spark):
    pages_df = build_pages(
        spark, (1, "a://b.org/en/7.html"), (2, "a://b.org/en/20480.html")
    )
    assert pages_df.select(url_features(F.col("url"))).distinct().count() == 1


def test_empty_training_set_yields_zero_weights(spark):
    empty_df = literal_frame(spark, [], "features array<int>, label boolean")
    assert fit_logistic(empty_df, buckets=4, steps=2) == LogisticModel((0.0,) * 4)


@pytest.mark.parametrize(
    "rules", [{"net": "block"}, {"/en/": "block"}, {"net/": "maybe"}]
)
def test_rejects_malformed_rules(spark, rules):
    with pytest.raises(ValueError, match="Not a rule"):
        classify_urls(build_pages(spark), LOW_SCORE_MODEL, rules)
