"""Tests for quality metrics against a Python reference, rule ordering and short-circuiting."""

import re
from collections import Counter
from random import Random

import pyarrow as pa

from gaugehouse.llm import quality
from gaugehouse.llm.quality import (
    RULES,
    Measures,
    QualityRule,
    evaluate_quality,
    order_by_rejections_per_cost,
    plan_cascade,
)
from gaugehouse.llm.queries import read_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    build_corpus,
    enumerate_texts,
    generate_text,
    split_words,
)

BASIC_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def compute_reference_metrics(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    symbols = re.findall("[#*$%&|<>]", text or "")
    return (
        len(words),
        len("".join(words)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_python_reference(spark):
    rng = Random(3)
    fragments = ["a ", "a ", "b ", "\n", "\n", "\r", " ", "é#", "<𝒳>"]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(300)
    ]
    rows = enumerate_texts(
        *EDGE_CASE_TEXTS,
        *random_texts,
        *[generate_text(1, 9)] * 2,
        generate_text(2, 200_000) * 2,
    )
    rows += [(None, "a\na"), rows[20]]
    metrics_df = evaluate_quality(
        build_corpus(spark, rows), report=BASIC_METRICS
    ).select("doc_id", *BASIC_METRICS)
    expected = Counter(
        (doc_id, *compute_reference_metrics(text)) for doc_id, text in rows
    )
    assert Counter(map(tuple, metrics_df.collect())) == expected


def test_each_rule_rejects_its_case_and_filtering_is_order_independent(spark):
    # The low-quality texts and insults are synthetic test data.
    clean = generate_text(0, 40)
    cases = {
        None: f"{generate_text(1, 5)} {clean} {generate_text(1, 5)}",
        "too_short": None,
        "repetitive": f"{generate_text(1, 5)} {generate_text(0, 39)} {generate_text(1, 5)}",
        "symbols": clean.replace(" ", "# "),
        "short_words": " ".join("abcdefghijklm"),
        "long_words": " ".join(word * 3 for word in clean.split()),
        "few_letters": " ".join(map(str, range(1000, 1040))),
        "shouting": clean.upper(),
        "stutter": " ".join(f"{word} {word}" for word in clean.split()),
        "duplicate_lines": f"{clean}\nmenu\nmenu\nmenu",
        "abusive": f"{clean} you Stupid idiot!",
    }
    documents = build_corpus(spark, enumerate_texts(*cases.values()))
    assert collect_by_doc_id(evaluate_quality(documents, RULES), "rejected_by") == list(
        cases
    )
    assert collect_by_doc_id(evaluate_quality(documents, RULES[::-1]), "kept") == [
        name is None for name in cases
    ]


def test_orders_rules_by_marginal_rejections_per_cost():
    outcomes = {
        (True, True, False): 50,
        (False, False, True): 10,
        (False, False, False): 40,
    }
    assert order_by_rejections_per_cost([2.0, 1.0, 1.0], outcomes) == [1, 2, 0]
    assert order_by_rejections_per_cost([2.0, 9.0, 0.1], outcomes) == [2, 0, 1]
    assert order_by_rejections_per_cost([0.0, 0.0], {}) == [0, 1]


def test_cascade_starts_with_rule_that_rejects_sampled_rows(spark):
    documents = build_corpus(
        spark,
        enumerate_texts(*(generate_text(seed, 50).upper() for seed in range(200))),
    )
    cascade = plan_cascade(documents, sample_rows=50)
    assert cascade[0].name == "shouting"
    assert set(cascade) == set(RULES)


def test_later_rules_skip_already_rejected_rows():
    seen_word_counts = []

    def spy_predicate(measures: Measures):
        seen_word_counts.extend(measures.n_words)
        return measures.n_words > 25

    measures = Measures(
        pa.array([generate_text(0, n_words) for n_words in (3, 20, 5, 30)])
    )
    failures = quality._find_first_failed_rules(
        measures, [quality.TOO_SHORT, QualityRule("long", spy_predicate)]
    )
    assert failures.to_pylist() == ["too_short", None, "too_short", "long"]
    assert seen_word_counts == [20, 30]


def test_rejects_low_quality_documents_and_keeps_clean_ones(spark, medium_data):
    documents, labels = (
        read_table(spark, medium_data, name) for name in ("documents", "labels")
    )
    results = evaluate_quality(documents, RULES).join(labels, "doc_id").collect()
    assert not any(row.kept for row in results if row.quality == 0)
    reasons = Counter(
        row.rejected_by for row in results if row.quality == 1 and row.toxic == 0
    )
    assert reasons.keys() <= {None, "too_short", "repetitive"}
    assert reasons[None] > 0.95 * reasons.total()
