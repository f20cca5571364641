"""Test substring deduplication against a brute-force reference that counts every window."""

import re
from collections import Counter
from random import Random

import pytest

from gaugehouse.llm import blocks
from gaugehouse.llm.substrings import remove_repeated_passages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    build_corpus,
    enumerate_texts,
    generate_text,
    split_words,
)


def brute_force_substring_dedup(rows: list, width: int) -> Counter:
    def build_windows(words: list[str]) -> list[tuple]:
        return [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]

    window_counts = Counter(
        window for _, text in rows for window in build_windows(split_words(text))
    )
    result = Counter()
    for doc_id, text in rows:
        words = split_words(text)
        starts = [
            i
            for i, window in enumerate(build_windows(words))
            if window_counts[window] > 1
        ]
        duplicate_positions = {
            start + offset for start in starts for offset in range(width)
        }
        deduplicated_text = " ".join(
            word for i, word in enumerate(words) if i not in duplicate_positions
        )
        result[doc_id, deduplicated_text, len(words), len(duplicate_positions)] += 1
    return result


@pytest.mark.parametrize(
    ("width", "odd_ids", "fan_out"), [(35, False, 512), (9, True, 8)]
)
def test_matches_brute_force(spark, monkeypatch, width, odd_ids, fan_out):
    monkeypatch.setattr(blocks, "MAX_FAN_OUT", fan_out)
    rng, passage = Random(1), generate_text(0, 60)
    rows = enumerate_texts(
        *EDGE_CASE_TEXTS,
        f"{generate_text(1, 20)}\n{passage}\t{generate_text(2, 5)}",
        f"{generate_text(3, 400_000)} {passage.replace(' ', '  ')}",
        passage.upper(),
        *[generate_text(4, 40)] * 50,
        "echo " * 100,
        *(" ".join(rng.choices("abc", k=rng.randrange(90))) for _ in range(60)),
    )
    if odd_ids:
        rows += [
            (None, generate_text(5, 40)),
            (None, passage),
            (7, generate_text(6, 40)),
            *[(-1, generate_text(7, 40))] * 2,
        ]
    cleaned_df = remove_repeated_passages(
        build_corpus(spark, rows), width, bytes_per_bucket=9_000
    )
    assert Counter(
        map(tuple, cleaned_df.drop("removed").collect())
    ) == brute_force_substring_dedup(rows, width)


def test_large_corpus_uses_more_shuffle_partitions_than_session_default(
    spark, monkeypatch
):
    monkeypatch.setattr(blocks, "BUCKETS_PER_TASK", 2)
    rows = enumerate_texts(*(f"{generate_text(seed % 20, 10)}." for seed in range(22)))
    cleaned_df = remove_repeated_passages(
        build_corpus(spark, rows), 3, bytes_per_bucket=len(rows[0][1])
    )
    plan = cleaned_df._jdf.queryExecution().executedPlan().toString()
    assert re.findall(r"hashpartitioning\(row_key#\w+, (\d+)\)", plan) == ["11", "11"]
    assert Counter(
        map(tuple, cleaned_df.drop("removed").collect())
    ) == brute_force_substring_dedup(rows, 3)


def test_merges_overlapping_or_adjacent_windows(spark):
    rows = enumerate_texts("x a b c d e f y a b c", "d e f", "p q r s", "z p q r s")
    removed = collect_by_doc_id(
        remove_repeated_passages(build_corpus(spark, rows), width=3), "removed"
    )
    assert removed == [[(1, 7), (8, 11)], [(0, 3)], [(0, 4)], [(1, 5)]]
