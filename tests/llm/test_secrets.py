"""Test secret scanning against a Python regex reference. All keys and passwords are synthetic."""

import math
import re
from collections import Counter
from random import Random
from statistics import NormalDist

import pytest
from pyspark.sql import functions as F

from gaugehouse.llm import randomness
from gaugehouse.llm.secrets import MASK, fit_cutoffs, scan_secrets
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_native_plan,
    collect_by_doc_id,
    build_corpus,
    enumerate_texts,
    generate_text,
)

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
NON_SECRET_STRINGS = [
    "internationalization",
    "Donaudampfschifffahrtsgesellschaft",
    "AbstractSingletonProxyFactoryBean",
    "the_quick_brown_fox_jumps_over",
    "/usr/local/share/applications/editor",
    "MAXIMUM_NUMBER_OF_OPEN_CONNECTIONS",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789",
    "x" * 40,
    "-" * 30,
]


def find_reference_spans(text: str | None) -> tuple:
    text = text or ""
    matches = [
        ("assign", m)
        for m in re.finditer(ASSIGNMENT_PATTERN, text, re.I | re.A)
        if len(m[2]) >= 6
    ]
    matches += [
        ("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20
    ]
    matches += [("hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return tuple(
        sorted(((kind, *m.span()) for kind, m in matches), key=lambda span: span[1])
    )


def test_pattern_spans_match_python_reference(spark):
    rng = Random(4)
    fragments = "token= Api_Key': PASSWD: ſecret= toKen= AKIA QRSTUVWX 0a1b2c3d4e5f abc 𝒳 é".split()
    fragments += '"= \n'
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(500)]
    rows = enumerate_texts(
        *EDGE_CASE_TEXTS,
        "token=token:abcdefg",
        *texts,
        f"é{generate_text(0, 30)} secret=123456 " * 3000,
    )
    rows += [(None, "token=abcdef"), rows[30]]
    scanned_df = scan_secrets(build_corpus(spark, rows))
    actual = Counter(
        (row.doc_id, tuple(tuple(span) for span in row.spans if span.kind != "random"))
        for row in scanned_df.collect()
    )
    assert actual == Counter(
        (doc_id, find_reference_spans(text)) for doc_id, text in rows
    )
    assert_native_plan(scanned_df)


def test_masks_random_strings_but_not_ordinary_strings(spark):
    rng = Random(5)
    alphabets = [
        randomness.ENCODINGS[name][0]
        for name in ("base32", "base36", "base62", "base64")
    ]
    keys = [
        "".join(rng.choices(a, k=n))
        for a in alphabets
        for n in (20, 32, 64)
        for _ in range(25)
    ]
    texts = [f"see {token} here" for token in (*NON_SECRET_STRINGS, *keys)]
    masked = collect_by_doc_id(
        scan_secrets(build_corpus(spark, enumerate_texts(*texts))), "masked"
    )
    assert masked[: len(NON_SECRET_STRINGS)] == texts[: len(NON_SECRET_STRINGS)]
    assert masked.count(f"see {MASK} here") >= 0.98 * len(keys)


def test_cutoffs_match_benjamini_hochberg(spark):
    rng = Random(6)
    weights = [[1 + bias * (i < 4) for i in range(16)] for bias in range(12)]
    tokens = [
        "".join(rng.choices("0123456789abcdef", w, k=n))
        for w in weights * 9
        for n in (22, 50)
    ]
    documents_df = build_corpus(spark, enumerate_texts(*tokens))
    surprisals = collect_by_doc_id(
        documents_df.withColumn("x", randomness.surprisal(F.col("text"))), "x"
    )
    expected = {}
    for band in (0, 1):
        scores = sorted(
            (min(math.floor(100 * x), 5000) for x in surprisals[band::2]), reverse=True
        )
        alpha_per_test = 0.1 / 2**band / len(scores)
        expected[band] = min(
            s
            for rank, s in enumerate(scores, 1)
            if math.exp(-s / 100) <= rank * alpha_per_test
        )
    assert fit_cutoffs(documents_df, rate=0.1) == expected


def test_normal_tail_approximation_is_accurate(spark):
    z_scores = [-3.0, 0.0, 0.5, 2.0, 6.0]
    tails_df = spark.range(1).select(
        *(F.exp(randomness._log_normal_tail(F.lit(z))) for z in z_scores)
    )
    assert list(tails_df.first()) == pytest.approx(
        [NormalDist().cdf(-z) for z in z_scores], rel=0.01
    )


def test_masking_merges_overlapping_secrets_and_preserves_other_text(spark):
    digest = "0123456789abcdef" * 2
    texts = [f'𝒳 token = "{digest}" é {digest}', f"{digest} end", None, ""]
    masked = collect_by_doc_id(
        scan_secrets(build_corpus(spark, enumerate_texts(*texts))), "masked"
    )
    assert masked == [f'𝒳 {MASK}" é {MASK}', f"{MASK} end", None, ""]
