"""Tests for decontamination, using synthetic questions and known n-gram overlaps."""

from collections import Counter
from random import Random

import pytest

from gaugehouse.llm import decontamination
from gaugehouse.llm.decontamination import find_leaks, flag_contamination
from gaugehouse.session import literal_frame
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    build_corpus,
    enumerate_texts,
    generate_text,
    with_conflicting_columns,
)

QUESTION_TEMPLATE = (
    "{} walks {} {} to the market and buys {} apples. On the way home {} gives {} apples to {}. "
    "How many apples are left in the basket?"
)
BENCHMARK_QUESTION = QUESTION_TEMPLATE.format(
    "Mira", 3, "miles", 12, "Mira", 3, "Anton"
)
SHORT_QUESTION = "Which planet has the largest rings?"
NUMERIC_QUESTION = "Add 11 12 13 14 15 16 17 18 19 20 21 22 23 24"


def build_benchmark(spark, *items):
    return with_conflicting_columns(
        literal_frame(spark, items, "item_id long, text string")
    )


def test_flags_only_copies_and_consistent_variants(spark):
    copied = (1, 7, False)
    reparameterised = (1, 7, True)
    clean = (0, None, False)
    cases = [
        (
            f"{generate_text(1, 250)} {BENCHMARK_QUESTION} {generate_text(2, 60_000)}",
            copied,
        ),
        (BENCHMARK_QUESTION.upper().replace(" ", " \n ").replace(".", "!!"), copied),
        (BENCHMARK_QUESTION.lower(), copied),
        (
            QUESTION_TEMPLATE.format("Olu", "4.5", "km", "1,200", "Olu", "4.5", "Bea"),
            reparameterised,
        ),
        (
            QUESTION_TEMPLATE.format(
                "Mira", "five", "yards", 12, "Mira", "five", "Anton"
            ),
            reparameterised,
        ),
        (QUESTION_TEMPLATE.format("Olu", 4, "km", 9, "Ida", 4, "Bea"), clean),
        (QUESTION_TEMPLATE.format("Olu", 4, "km", 9, "Olu", 4, "Olu"), clean),
        ("How many apples are left in the basket? None.", clean),
        (f"Quiz. {SHORT_QUESTION} Saturn.", (1, 8, False)),
        (NUMERIC_QUESTION, (1, None, False)),
        ("Add 1 2 3 4 5 6 7 8 9 10 11 12 13 14", clean),
        ("Yes or no", clean),
        *((text, clean) for text in EDGE_CASE_TEXTS),
    ]
    items = [
        (7, BENCHMARK_QUESTION),
        (7, BENCHMARK_QUESTION),
        (8, SHORT_QUESTION),
        (None, NUMERIC_QUESTION),
        (9, None),
        (10, "Yes or no"),
    ]
    documents = build_corpus(spark, enumerate_texts(*(text for text, _ in cases)))
    flagged_df = flag_contamination(documents, build_benchmark(spark, *items))
    actual = collect_by_doc_id(
        flagged_df, "contaminated", "n_items", "item_id", "reparameterised"
    )
    assert actual == [(outcome != clean, *outcome) for _, outcome in cases]


def test_slot_heavy_question_is_matched_on_full_alignment(spark):
    template = (
        "{} drives {} km in {} hours. {} drives {} km in {} hours. Who is faster?"
    )
    rows = enumerate_texts(
        template.format("Olu", 75, 4, "Bea", 120, 5),
        template.format("Olu", 75, 4, "Olu", 120, 5),
        "add 1 2 3 and 4 5 6 to 7 8 9",
        "add 1 2 3 and 4 5 6 to 7 8 9 twice",
    )
    items = (
        template.format("Tom", 60, 2, "Ann", 90, 3),
        "add 11 12 13 and 14 15 16 to 17 18 19 twice",
    )
    leaks = find_leaks(
        build_corpus(spark, rows), build_benchmark(spark, *enumerate_texts(*items))
    )
    assert sorted(map(tuple, leaks.collect())) == [(0, 0, 17, 17, 0), (3, 1, 13, 13, 0)]


@pytest.mark.parametrize("broadcast", [True, False])
def test_partial_copies_match_expected_overlaps(spark, monkeypatch, broadcast):
    monkeypatch.setattr(decontamination, "fits_in_memory", lambda *_, **__: broadcast)
    rng = Random(2)
    items = [generate_text(seed, 40).split() for seed in range(6)]
    rows, expected = [], Counter()
    for i in range(120):
        doc_id = i if broadcast else rng.choice([None, 1, i])
        item_id = rng.randrange(6)
        start = rng.randrange(15)
        length = rng.randrange(5, 25)
        excerpt = " ".join(items[item_id][start : start + length])
        rows.append(
            (doc_id, f"{generate_text(100 + i, rng.randrange(230, 270))} {excerpt} end")
        )
        if length >= 13:
            expected[doc_id, item_id, 40, length, length] += 1
    leaks = find_leaks(
        build_corpus(spark, rows),
        build_benchmark(spark, *enumerate_texts(*map(" ".join, items))),
    )
    assert Counter(map(tuple, leaks.collect())) == expected


def test_empty_benchmark_flags_no_documents(spark):
    flagged_df = flag_contamination(
        build_corpus(spark, enumerate_texts(BENCHMARK_QUESTION, None)),
        build_benchmark(spark),
    )
    assert (
        collect_by_doc_id(flagged_df, "contaminated", "coverage") == [(False, 0.0)] * 2
    )
