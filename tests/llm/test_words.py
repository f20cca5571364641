"""Test executor-side helpers against pure Python references."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from gaugehouse.llm.blocks import (
    hash_to_bucket,
    pack_blocks,
    build_records,
    unpack_blocks,
)
from gaugehouse.llm.words import Words, iter_chunks
from tests.llm.support import split_words

TEXT_FRAGMENTS = st.sampled_from(
    [*"ab \n\t\x0b\x00\x1cé\N{NO-BREAK SPACE}𝒳", "abcdefg", "x" * 31]
)
TEXTS = st.lists(
    st.none() | st.lists(TEXT_FRAGMENTS, max_size=30).map("".join), max_size=6
)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_words_match_reference_and_hashes_match_iff_windows_are_equal(texts):
    words = Words.of(pa.array(["cut off", *texts], pa.string())[1:])
    expected = [split_words(text) for text in texts]
    flat_words = sum(expected, [])
    assert words.counts.tolist() == list(map(len, expected))
    assert words.spellings().to_pylist() == flat_words
    _, starts, ends = words.windows(2, keep_short=True)
    windows = [
        tuple(flat_words[start:end]) for start, end in zip(starts, ends, strict=True)
    ]
    assert len(windows) == sum(
        max(len(doc_words) - 1, bool(doc_words)) for doc_words in expected
    )
    for lane in (0, 1):
        hashes = words.hashes(starts, ends, lane).tolist()
        assert (
            len(set(zip(windows, hashes, strict=True)))
            == len(set(windows))
            == len(set(hashes))
        )


def test_chunking_preserves_rows_and_limits_chunk_size():
    texts = ["x" * size for size in (3, 0, 50, 4, 4, 4, 4)] + [None]
    chunks = [
        chunk["text"].to_pylist()
        for chunk in iter_chunks([pa.record_batch({"text": texts})], 10)
    ]
    assert sum(chunks, []) == texts
    assert len(chunks) == 3


def test_pack_blocks_groups_records_by_bucket():
    dtype = np.dtype([("key", "<i8"), ("place", "<i4")])
    records = build_records(dtype, key=np.arange(-500, 500), place=np.arange(1000))
    buckets = hash_to_bucket(records["key"], 7)
    blocks = pack_blocks(records, buckets)
    assert blocks["bucket"].to_pylist() == list(range(7))
    for bucket in range(7):
        assert (
            unpack_blocks(blocks.slice(bucket, 1), dtype) == records[buckets == bucket]
        ).all()
    assert len(unpack_blocks(pack_blocks(records[:0], buckets[:0]), dtype)) == 0
