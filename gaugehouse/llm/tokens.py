"""Encode Arrow batches of text as token IDs using a ``tokenizers`` vocabulary file."""

import json
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from gaugehouse.llm.words import (
    as_bytes,
    binary_array,
    get_string_buffers,
    counts_to_offsets,
)

TOKEN_ID_DTYPE = np.dtype("<u4")
MAX_CACHE_BYTES = 64 << 20
FRAGMENTS_PER_CALL = 250


def _byte_mask(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode()))


_BLANK = _byte_mask(" \n")
_ALPHANUMERIC = _byte_mask(string.ascii_letters + string.digits)
_PUNCTUATION = _byte_mask(".,;:!?#$%&*")
# The last two UTF-8 bytes of each non-ASCII whitespace character.
_MULTIBYTE_SPACES = [
    int.from_bytes(chr(code_point).encode()[-2:])
    for code_point in range(0x80, 0x3001)
    if chr(code_point).isspace() or code_point == 0x180E
]


def _splits_at_words(definition: dict) -> bool:
    """Check for a plain byte-level tokenizer, whose tokens never cross a safe boundary."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        definition.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or (_byte_mask(token["content"]) & (_BLANK | _PUNCTUATION)).any()
            for token in definition.get("added_tokens", ())
        )
    )


def _find_safe_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of bytes guaranteed to start a token, with an extra entry for the end offset.

    A safe boundary is a space or newline after non-whitespace, a letter or digit after such a
    newline, or punctuation after a letter or digit.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    previous = data[:-1]
    current = data[1:]
    is_alnum = _ALPHANUMERIC[data]
    is_boundary[1:-1] = (
        _BLANK[current] & (previous > 0x20) | _PUNCTUATION[current] & is_alnum[:-1]
    )
    after_multibyte = np.flatnonzero(is_boundary[1:-1] & (previous > 0x7F)) + 1
    is_boundary[after_multibyte] = ~np.isin(
        data[after_multibyte - 2].astype(int) << 8 | data[after_multibyte - 1],
        _MULTIBYTE_SPACES,
    )
    is_boundary[1:-1] |= is_boundary[:-2] & (previous == ord("\n")) & is_alnum[1:]
    return is_boundary


class CachingEncoder:
    """Tokenizer wrapper that caches token IDs per distinct word without changing the output.

    Falls back to encoding each full text if tokenization may depend on neighbouring words.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_words = _splits_at_words(json.loads(definition))
        self._forget()

    def _forget(self) -> None:
        self._fragments = self._ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array, end_id: int) -> pa.Array:
        """Encode each text as ``TOKEN_ID_DTYPE`` bytes ending in ``end_id``. Null text is empty."""
        texts = texts.fill_null("")
        ids = (
            self._encode_by_words(texts)
            if self._by_words
            else self._encode_whole(texts)
        )
        end_bytes = np.array(end_id, TOKEN_ID_DTYPE).tobytes()
        return pc.binary_join_element_wise(ids.cast(pa.binary()), end_bytes, b"")

    def _encode_whole(self, texts: pa.Array) -> pa.Array:
        decoded = (text.decode(errors="replace") for text in as_bytes(texts))
        id_lists = (
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in decoded
        )
        return pa.array(
            [np.array(ids, TOKEN_ID_DTYPE).tobytes() for ids in id_lists], pa.binary()
        )

    def _encode_by_words(self, texts: pa.Array) -> pa.Array:
        text_offsets, data = get_string_buffers(texts)
        is_boundary = _find_safe_boundaries(data)
        is_boundary[text_offsets] = True
        fragment_offsets = np.flatnonzero(is_boundary)
        fragments = binary_array(fragment_offsets, data).dictionary_encode()
        id_offsets, ids = get_string_buffers(
            self._ids_of(fragments.dictionary).take(fragments.indices)
        )
        return binary_array(
            id_offsets[np.searchsorted(fragment_offsets, text_offsets)], ids
        )

    def _ids_of(self, unique_fragments: pa.Array) -> pa.Array:
        if self._fragments.nbytes + self._ids.nbytes > MAX_CACHE_BYTES:
            self._forget()
        input_indices = (
            pc.index_in(self._fragments, unique_fragments).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(unique_fragments), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        uncached = unique_fragments.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._fragments) + np.arange(
            len(uncached)
        )
        batches = (
            uncached.slice(start, FRAGMENTS_PER_CALL)
            for start in range(0, len(uncached), FRAGMENTS_PER_CALL)
        )
        self._ids = pa.concat_arrays([self._ids, *map(self._ask, batches)])
        self._fragments = pa.concat_arrays([self._fragments, uncached])
        return self._ids.take(cache_indices)

    def _ask(self, fragments: pa.Array) -> pa.Array:
        words = [fragment.decode(errors="replace") for fragment in as_bytes(fragments)]
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        sizes = (
            np.bincount(encoding.word_ids, minlength=len(words))
            * TOKEN_ID_DTYPE.itemsize
        )
        return binary_array(
            counts_to_offsets(sizes), np.array(encoding.ids, TOKEN_ID_DTYPE)
        )
