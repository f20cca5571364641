"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

from collections import Counter
from fractions import Fraction
from itertools import combinations
from random import Random

import pytest

from gaugehouse.llm import blocks, jaccard, shingles
from gaugehouse.llm.corpus import select_text_columns, with_row_key
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    build_corpus,
    enumerate_texts,
    generate_text,
    get_shingles,
)


def generate_near_duplicates(seed: int) -> list[str]:
    """Generate texts and edited copies, so that many pairs fall near any similarity threshold."""
    rng, texts = Random(seed), []
    for cluster_id in range(8):
        variants = [generate_text(cluster_id, rng.choice([30, 60, 150])).split()]
        for _ in range(rng.choice([2, 8, 45])):
            words = list(rng.choice(variants))
            for _ in range(rng.randrange(3)):
                pos = rng.randrange(len(words))
                words[pos : pos + rng.randrange(2)] = rng.choices(
                    "xyz", k=rng.randrange(2)
                )
            variants.append(words)
        texts += map(" ".join, variants)
    return texts + [
        f"{generate_text(99, 80)} {generate_text(100 + suffix_len, suffix_len)}"
        for suffix_len in range(14)
    ]


def all_links(
    shingle_sets: list[set], threshold: float
) -> dict[tuple[int, int], float]:
    non_empty = [
        (i, shingle_set) for i, shingle_set in enumerate(shingle_sets) if shingle_set
    ]
    similarities = {
        (a, b): Fraction(len(x & y), len(x | y))
        for (a, x), (b, y) in combinations(non_empty, 2)
    }
    return {
        pair: float(s)
        for pair, s in similarities.items()
        if s >= Fraction(str(threshold))
    }


def brute_force_jaccard_dedup(rows: list, width: int, threshold: float) -> Counter:
    shingle_sets = [get_shingles(text, width) for _, text in rows]
    groups = list(range(len(rows)))
    for a, b in all_links(shingle_sets, threshold):
        groups = [groups[a] if group == groups[b] else group for group in groups]
    ids_by_group = {group: [] for group in groups}
    for (doc_id, _), group in zip(rows, groups, strict=True):
        ids_by_group[group] += [] if doc_id is None else [doc_id]
    records = zip(rows, shingle_sets, groups, strict=True)
    return Counter(
        (row[0], len(shingle_set), min(ids_by_group[group], default=None))
        for row, shingle_set, group in records
    )


@pytest.mark.parametrize(
    ("width", "similarity", "fragments"), [(3, 0.9, 8), (5, 0.8, 3)]
)
def test_groups_match_brute_force(spark, monkeypatch, width, similarity, fragments):
    monkeypatch.setattr(jaccard, "SETS_PER_TILE", 7)
    long_text = generate_text(50, 60_000)
    cases = [
        "ONE",
        "Two words",
        "two  WORDS",
        "É",
        "é",
        long_text,
        f"{long_text} and more",
    ]
    rows = enumerate_texts(
        *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *cases, *generate_near_duplicates(width)
    )
    if width == 5:
        monkeypatch.setattr(shingles, "BYTES_PER_SHARD", 50_000)
        monkeypatch.setattr(blocks, "MAX_FAN_OUT", 5)
        monkeypatch.setattr(blocks, "BUCKETS_PER_TASK", 2)
        rows += [
            (None, "one"),
            (None, "nameless"),
            (None, "nameless"),
            (0, "É"),
            rows[-1],
        ]
    actual_df = jaccard.group_near_duplicates(
        build_corpus(spark, rows), width, similarity, fragments
    )
    expected = brute_force_jaccard_dedup(rows, width, similarity)
    assert Counter(map(tuple, actual_df.drop("is_first").collect())) == expected


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    texts = list(
        {
            frozenset(get_shingles(text, 3)): text
            for text in generate_near_duplicates(7)
        }.values()
    )
    pairs = jaccard.similar_pairs(
        build_corpus(spark, enumerate_texts(*texts)), width=3, similarity=0.85
    )
    expected = all_links([get_shingles(text, 3) for text in texts], 0.85)
    assert sorted(map(tuple, pairs.collect())) == sorted(
        (*pair, s) for pair, s in expected.items()
    )


def test_link_counts_and_representatives_match_brute_force(spark):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *generate_near_duplicates(8)]
    shingle_sets = [get_shingles(text, 3) for text in texts]
    link_counts = Counter(
        doc_id for pair in all_links(shingle_sets, 0.85) for doc_id in pair
    )
    expected = [
        (shingle_sets.index(shingle_set) if shingle_set else i, link_counts[i])
        for i, shingle_set in enumerate(shingle_sets)
    ]
    actual_df = jaccard.count_links(
        build_corpus(spark, enumerate_texts(*texts)), width=3, similarity=0.85
    )
    assert collect_by_doc_id(actual_df, "representative_id", "n_links") == expected


def test_similarity_threshold_is_inclusive(spark):
    at_threshold = generate_text(1, 12).split()
    below_threshold = generate_text(2, 11).split()
    texts = map(
        " ".join, (at_threshold, at_threshold[1:], below_threshold, below_threshold[1:])
    )
    actual_df = jaccard.group_near_duplicates(
        build_corpus(spark, enumerate_texts(*texts)), 3, 0.9
    )
    assert collect_by_doc_id(actual_df, "component_id", "is_first") == [
        (0, True),
        (0, False),
        (2, True),
        (3, True),
    ]


def test_large_near_duplicate_cluster_avoids_quadratic_pair_count(spark):
    rows = enumerate_texts(*(f"{generate_text(0, 100)} copy{i}" for i in range(600)))
    join = jaccard._SimilarityJoin(
        with_row_key(select_text_columns(build_corpus(spark, rows))), 5, 0.8, 4
    )
    assert join.pairs_with_centres().select("a", "b").distinct().count() == 599
