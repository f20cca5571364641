"""Tests for PII patterns, CRF belief propagation and held-out accuracy. All PII is synthetic."""

import re
from collections import Counter
from dataclasses import replace
from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from gaugehouse.llm import crf
from gaugehouse.llm.personal import MASK, scan_pii, fit_pii_crf, starter_field
from gaugehouse.llm.personal_examples import generate_training_examples
from gaugehouse.llm.queries import read_table
from gaugehouse.llm.words import Words
from gaugehouse.session import literal_frame
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    build_corpus,
    enumerate_texts,
    generate_text,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid_match(kind: str, matched_text: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", matched_text)]
    if kind == "ip":
        return max(map(int, matched_text.split("."))) <= 255
    if kind == "card":
        luhn = sum(
            (d, 2 * d - 9 * (d > 4))[i % 2] for i, d in enumerate(reversed(digits))
        )
        return 14 <= len(digits) <= 19 and luhn % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def find_reference_spans(text: str | None) -> tuple:
    matches = (
        (k, m)
        for k, pattern in REFERENCE_PATTERNS.items()
        for m in re.finditer(pattern, text or "")
    )
    spans = (
        (kind, *match.span())
        for kind, match in matches
        if is_valid_match(kind, match[0])
    )
    return tuple(sorted(spans, key=lambda span: span[1]))


def test_pattern_spans_match_python_reference(spark):
    rng = Random(8)
    fragments = [
        "4111 1111 1111 1111",
        "+1 (555) 010-",
        "10.0.",
        "255",
        "256.",
        "0007",
        "a@b.c",
        "_d@",
    ]
    fragments += [*" .-+1é𝒳\n", "e.f", "0000000"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(2000)]
    rows = [
        *enumerate_texts(
            *EDGE_CASE_TEXTS, *texts, f"{generate_text(0, 100_000)} a@b.c"
        ),
        (None, "1.2.3.4"),
        (3, "one"),
    ]
    actual = Counter(
        (
            row.doc_id,
            tuple(tuple(span) for span in row.spans if span.kind in REFERENCE_PATTERNS),
        )
        for row in scan_pii(build_corpus(spark, rows)).collect()
    )
    assert actual == Counter(
        (doc_id, find_reference_spans(text)) for doc_id, text in rows
    )
    assert {span[0] for _, spans in actual for span in spans} == set(REFERENCE_PATTERNS)


def test_long_character_runs_avoid_quadratic_time(spark):
    documents = build_corpus(
        spark, enumerate_texts("a" * 500_000 + " @", "7" * 500_000 + ".1.1.1")
    )
    assert collect_by_doc_id(scan_pii(documents), "spans") == [[], []]


def test_skip_edge_propagates_name_label_to_distant_mention(spark):
    uncued_text = f"{generate_text(0, 3000)} and the board thanked Varelo for it."
    documents = build_corpus(
        spark, enumerate_texts(f"We met Dr. Varelo at noon. {uncued_text}", uncued_text)
    )
    masked = collect_by_doc_id(scan_pii(documents), "masked")
    assert masked == [
        f"We met Dr. {MASK} at noon. {uncued_text.replace('Varelo', MASK)}",
        uncued_text,
    ]
    linear_chain_model = replace(
        starter_field(), skip=np.zeros_like(starter_field().skip)
    )
    assert collect_by_doc_id(scan_pii(documents, linear_chain_model), "masked")[
        0
    ].endswith("Varelo for it.")


def test_single_context_cue_masks_all_mentions_in_document(spark):
    cue = "We met Dr. Varelo at noon."
    sentence_start_mention = "It was late. Varelo left the room."
    mentions = [
        f"{generate_text(n, 12)} and the board thanked Varelo for it."
        for n in range(2000)
    ]
    cued_texts = [
        " ".join(sentences)
        for sentences in (
            [cue, *mentions[:50]],
            [*mentions[:50], cue],
            [*mentions[:1000], cue, *mentions[1000:]],
            [cue, *[sentence_start_mention] * 50],
            ["We met Dr. Varelo and Varelo was glad.", *mentions[:50]],
        )
    ]
    uncued_text = " ".join(mentions[:50])
    masked = collect_by_doc_id(
        scan_pii(build_corpus(spark, enumerate_texts(*cued_texts, uncued_text))),
        "masked",
    )
    assert [text.count("Varelo") for text in masked] == [0] * len(cued_texts) + [50]
    assert masked == [
        *(text.replace("Varelo", MASK) for text in cued_texts),
        uncued_text,
    ]


def test_messages_propagate_across_entire_strongly_coupled_chain():
    vocabularies = [pa.array(["cue"]), *[pa.array([], pa.string())] * 2]
    emissions = [np.zeros((5, 2, len(vocab) + 2), np.float32) for vocab in vocabularies]
    emissions[0][2, 1] = 10, 4, 4
    chain = 12 * np.eye(2, dtype=np.float32)
    skip = np.zeros((2, 2), np.float32)
    model = crf.SkipChainCRF(["", "a"], vocabularies, emissions, chain, skip)
    assert model.tag(Words.of(pa.array([f"cue {generate_text(0, 200)}"])), 0.99).all()


@pytest.mark.parametrize(
    ("text", "tolerance"), [("Ana to be Bob is", 1e-4), ("Ana to be ANA's is", 0.02)]
)
def test_marginals_are_exact_on_chain_and_approximate_on_loopy_graph(text, tolerance):
    rng = np.random.default_rng(0)
    vocabularies = starter_field().known
    emissions = [
        rng.normal(0, 0.3, (5, 3, len(vocab) + 2)).astype(np.float32)
        for vocab in vocabularies
    ]
    emissions[0][2, 1:] += 4
    chain, skip = rng.normal(0, 0.7, (2, 3, 3)).astype(np.float32)
    model = crf.SkipChainCRF(["", "a", "b"], vocabularies, emissions, chain, skip)
    graph = crf._FactorGraph(Words.of(pa.array([text, "Ana"])), vocabularies)
    assert len(graph.earlier) == ("ANA" in text)
    evidence = model._evidence(graph)
    exact = np.zeros((3, 6))
    for tags in map(np.array, product(range(3), repeat=6)):
        edge_score = (
            chain[tags[:4], tags[1:5]].sum()
            + skip[tags[graph.earlier], tags[graph.later]].sum()
        )
        exact[tags, range(6)] += evidence[tags, range(6)].prod() * np.exp(edge_score)
    assert (
        np.abs(model.propagate(graph)[0] - exact / exact.sum(axis=0)).max() < tolerance
    )


def test_fitted_crf_has_high_precision_and_recall_on_held_out_texts(spark):
    schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
    model = fit_pii_crf(
        literal_frame(spark, generate_training_examples(seed=1), schema)
    )
    held_out = generate_training_examples(200, seed=2)
    tagged_df = scan_pii(
        build_corpus(spark, enumerate_texts(*(text for text, _ in held_out))), model
    )
    predicted = {
        (doc_id, *span[:2])
        for doc_id, spans in enumerate(collect_by_doc_id(tagged_df, "spans"))
        for span in spans
    }
    expected = {
        (doc_id, *span[:2])
        for doc_id, (_, spans) in enumerate(held_out)
        for span in spans
    }
    assert len(predicted & expected) > 0.9 * len(predicted)
    assert len(predicted & expected) > 0.85 * len(expected)


def test_crf_has_low_false_positive_rate_on_text_without_names(spark, medium_data):
    spans_per_doc = collect_by_doc_id(
        scan_pii(read_table(spark, medium_data, "documents")), "spans"
    )
    assert (
        sum(
            any(span.kind not in REFERENCE_PATTERNS for span in spans)
            for spans in spans_per_doc
        )
        < len(spans_per_doc) / 100
    )
