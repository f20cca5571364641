"""Round-trip tests for tokenization and sequence packing."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gaugehouse.llm.packing import TOKENIZER_FILE, assemble_sequences, pack_documents
from gaugehouse.llm.tokens import TOKEN_ID_DTYPE, CachingEncoder
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    build_corpus,
    enumerate_texts,
    generate_text,
)

TEXT_FRAGMENTS = [
    *"aZ9 \n\t\r.,!'é日𝒳\x1c\x7f\x85\xa0\u2028\u3000",
    "'s",
    "'ll",
    " the",
    "<|endoftext|>",
]


def read_tokenizer_definition(name: str = TOKENIZER_FILE) -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def encode_with_eos(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_caching_encoder_matches_tokenizer(name):
    tokenizer = Tokenizer.from_str(read_tokenizer_definition(name))
    encoder = CachingEncoder(read_tokenizer_definition(name))

    @settings(deadline=None, database=None, max_examples=300)
    @given(
        st.lists(
            st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join),
            min_size=1,
        )
    )
    def assert_token_ids_match(texts):
        encoded = encoder.encode(pa.array(texts, pa.string()), end_id=0).to_pylist()
        actual = [np.frombuffer(ids, TOKEN_ID_DTYPE).tolist() for ids in encoded]
        assert actual == [encode_with_eos(tokenizer, text) for text in texts]

    assert_token_ids_match()


def test_chunks_are_contiguous_and_reconstruct_every_document(spark):
    tokenizer = Tokenizer.from_str(read_tokenizer_definition())
    rows = enumerate_texts(
        *EDGE_CASE_TEXTS,
        generate_text(0, 30_000),
        *(generate_text(seed, seed) for seed in range(1, 90)),
    )
    rows += [(None, "no id"), (3, "one"), (3, "one")]
    chunks = pack_documents(build_corpus(spark, rows), sequence_tokens=64)
    token_stream, documents = [], []
    for chunk in chunks.orderBy("sequence_id", "offset").collect():
        ids = np.frombuffer(chunk.ids, TOKEN_ID_DTYPE).tolist()
        assert (chunk.sequence_id, chunk.offset) == divmod(len(token_stream), 64)
        assert 0 < len(ids) == chunk.length <= 64 - chunk.offset
        if chunk.start == 0:
            documents.append((chunk.doc_id, chunk.doc_tokens, []))
        assert chunk.start == len(documents[-1][2])
        documents[-1][2].extend(ids)
        token_stream += ids
    expected = [(doc_id, encode_with_eos(tokenizer, text)) for doc_id, text in rows]
    assert documents == [(doc_id, len(ids), ids) for doc_id, ids in expected]


@pytest.mark.parametrize(
    ("letters", "tail"), [(4, [257, 257, 257, 0]), (3, [257, 257, 0, *[9] * 5])]
)
def test_pads_short_sequence_unless_length_is_power_of_two(spark, letters, tail):
    documents = build_corpus(spark, enumerate_texts(" a" * 6, " a" * letters))
    sequences = assemble_sequences(
        pack_documents(documents, sequence_tokens=8), 8, pad_id=9
    )
    first, last = sequences.orderBy("sequence_id").collect()
    assert first.input_ids == [257] * 6 + [0, 257]
    assert first.boundaries == [(0, 0, 0, 7), (7, 1, 0, 1)]
    assert last.input_ids == tail
