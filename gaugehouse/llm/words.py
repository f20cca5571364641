"""Vectorised word splitting and rolling hashes for an Arrow batch of texts."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CHUNK_BYTES = 2 << 20
# Odd multipliers of the two independent Rabin-Karp polynomials, evaluated modulo 2**64.
HASH_BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)
_LONG_WORD = 32
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices of whole rows with about ``chunk_bytes`` of ``text`` to bound task memory."""
    for batch in batches:
        end_offsets = np.cumsum(pc.binary_length(batch["text"]).fill_null(0).to_numpy())
        split_indices = np.flatnonzero(np.diff(end_offsets // chunk_bytes)) + 1
        for start, end in pairwise([0, *split_indices, batch.num_rows]):
            if end > start:
                yield batch.slice(start, end - start)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the total length."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, dtype=np.int64, out=offsets[1:])
    return offsets


def list_array(counts: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists with the lengths given by ``counts``."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def find_duplicates(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: all occurrences of duplicate values, and all but one occurrence of each."""
    order = np.argsort(values)
    sorted_values = values[order]
    match_indices = np.flatnonzero(sorted_values[1:] == sorted_values[:-1])
    is_redundant = np.zeros(len(values), bool)
    is_redundant[order[match_indices + 1]] = True
    is_duplicate = is_redundant.copy()
    is_duplicate[order[match_indices]] = True
    return is_duplicate, is_redundant


def get_string_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a string array's zero-based offsets and data bytes, treating nulls as empty."""
    binary_values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = binary_values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binary_values) + 1, 8 * binary_values.offset
    )
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.LargeBinaryArray:
    """Build a zero-copy binary array from byte offsets and a data buffer."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def as_bytes(values: pa.Array) -> list[bytes]:
    """Convert strings to Python bytes, several times faster than ``to_pylist``."""
    return values.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def _mix64(state: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser in place, a bijective mix with full avalanche."""
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        state ^= state >> shift
        state *= np.uint64(multiplier)
    state ^= state >> 31
    return state


@dataclass
class Words:
    """Flattened words from a batch of texts, split on ASCII whitespace.

    ``data`` holds the text bytes plus eight trailing padding bytes, ``spans`` each word's start and
    end byte offsets, and ``counts`` the number of words in each text.
    """

    data: np.ndarray
    spans: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts into words. Null text has no words."""
        offsets, text_bytes = get_string_buffers(texts)
        data = np.insert(text_bytes, np.r_[offsets, [len(text_bytes)] * 7], 0x20)
        is_whitespace = (data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09)
        spans = (np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1).reshape(
            -1, 2
        )
        word_offsets = np.searchsorted(spans[:, 0], offsets + np.arange(len(offsets)))
        return cls(data, spans, np.diff(word_offsets))

    def __len__(self) -> int:
        return len(self.spans)

    @cached_property
    def offsets(self) -> np.ndarray:
        return counts_to_offsets(self.counts)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def spellings(
        self, word_mask: np.ndarray | slice = slice(None)
    ) -> pa.LargeStringArray:
        """Return the words as strings, optionally filtered by ``word_mask``."""
        with_separators = binary_array(
            np.r_[self.spans.ravel(), len(self.data)], self.data
        )
        return with_separators.take(np.arange(0, 2 * len(self), 2)[word_mask]).view(
            pa.large_string()
        )

    @cached_property
    def vocabulary(self) -> tuple[pa.LargeStringArray, np.ndarray]:
        """The dictionary of distinct words and each word's index into it."""
        encoded = self.spellings().dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy().astype(np.intp)

    def only(self, text_mask: np.ndarray) -> "Words":
        """Return the words of the texts selected by ``text_mask``."""
        word_mask = np.repeat(text_mask, self.counts)
        subset = Words(
            self.data, self.spans.compress(word_mask, axis=0), self.counts[text_mask]
        )
        if "vocabulary" in vars(self):
            subset.vocabulary = self.vocabulary[0], self.vocabulary[1][word_mask]
        return subset

    def digests(self, lane: int = 0) -> np.ndarray:
        """Compute a 64-bit hash of each word in vectorised passes of eight bytes."""
        starts = self.spans[:, 0]
        sizes = self.spans[:, 1] - self.spans[:, 0]
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        state = sizes.astype(np.uint64) * np.uint64(HASH_BASES[lane])
        pending = slice(None)
        for offset in range(0, _LONG_WORD, 8):
            mask = _LOW_BYTE_MASKS[np.minimum(sizes[pending] - offset, 8)]
            state[pending] = _mix64(
                state[pending] ^ uint64_view[starts[pending] + offset] & mask
            )
            pending = np.flatnonzero(sizes > offset + 8)
        for word_index in pending:
            state[word_index] = xxhash.xxh3_64_intdigest(
                self.data[slice(*self.spans[word_index])], lane
            )
        return state

    def totals(self, word_values: np.ndarray) -> np.ndarray:
        """Sum per-word values for each text."""
        return np.diff(counts_to_offsets(word_values)[self.offsets])

    def windows(self, width: int, keep_short: bool = False) -> tuple[np.ndarray, ...]:
        """Return the text index, start and end of each ``width``-word sliding window within a text.

        With ``keep_short``, a shorter non-empty text produces one window containing all its words.
        """
        window_counts = np.maximum(
            self.counts - width + 1, keep_short & (self.counts > 0)
        )
        text_indices = np.repeat(np.arange(len(window_counts)), window_counts)
        starts = (
            np.arange(len(text_indices))
            + (self.offsets - counts_to_offsets(window_counts))[text_indices]
        )
        return (
            text_indices,
            starts,
            starts + np.minimum(self.counts, width)[text_indices],
        )

    def hashes(self, starts: np.ndarray, ends: np.ndarray, lane: int = 0) -> np.ndarray:
        """Compute the Rabin-Karp hash of each word range using one of two independent polynomials.

        Each hash comes from the difference of two prefix sums, so it costs O(1) for any length.
        """
        n_words = len(self)
        powers = np.cumprod(np.full(n_words, HASH_BASES[lane], np.uint64))
        inverses = np.cumprod(
            np.full(n_words, pow(HASH_BASES[lane], -1, 1 << 64), np.uint64)
        )
        prefix_sums = np.zeros(n_words + 1, np.uint64)
        np.cumsum(self.digests(lane) * powers, out=prefix_sums[1:])
        return (prefix_sums[ends] - prefix_sums[starts]) * inverses[starts]
