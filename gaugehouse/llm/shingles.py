"""Build each document's word n-gram set, split into fragments and ranked by document frequency.

Each n-gram is represented by its 64-bit hash, and fragments are ranges of the global hash order.
Documents are hash-partitioned into small shards. Each shard sends one partial count per n-gram and
receives the global total, so even very common n-grams do not skew the aggregation tasks.
"""

from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from gaugehouse.llm.blocks import (
    BLOCK_SCHEMA,
    Exchange,
    hash_to_bucket,
    build_records,
    unpack_blocks,
)
from gaugehouse.llm.corpus import bucket_count
from gaugehouse.llm.words import Words, counts_to_offsets

BYTES_PER_SHARD = 4 << 20
PARITY_WORDS = 16

_PARTIAL_COUNT_DTYPE = np.dtype(
    [("counter", "<u8"), ("documents", "<u4"), ("shard", "<u4"), ("to", "<u4")]
)
_TOTAL_COUNT_DTYPE = np.dtype([("counter", "<u8"), ("documents", "<i8"), ("to", "<u4")])
_LONG_LIST_TYPE = pa.list_(pa.int64())
_SIGNATURE_TYPE = pa.struct(
    {
        "fingerprint": pa.binary(),
        "n_unique": pa.int64(),
        "prefix": _LONG_LIST_TYPE,
        "parity": _LONG_LIST_TYPE,
        "segments": pa.list_(_LONG_LIST_TYPE),
    }
)
_PROFILE_SCHEMA = pa.schema(
    {
        "row_key": pa.int64(),
        "doc_id": pa.int64(),
        "n_shingles": pa.int64(),
        "set": _SIGNATURE_TYPE,
    }
)


def _build_shingle_sets(shard: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct n-gram hashes as a flat array with per-text offsets."""
    words = Words.of(pc.ascii_lower(shard["text"].combine_chunks()))
    text_indices, starts, ends = words.windows(width, keep_short=True)
    hashes = words.hashes(starts, ends)
    row_indices = np.arange(shard.num_rows + 1)
    for start, end in pairwise(np.searchsorted(text_indices, row_indices).tolist()):
        hashes[start:end].sort()
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = (hashes[1:] != hashes[:-1]) | (text_indices[1:] != text_indices[:-1])
    return hashes[is_first], np.searchsorted(text_indices[is_first], row_indices)


def _compute_counter_keys(shingles: np.ndarray, buckets: int) -> np.ndarray:
    """Pack the bucket and 32 hash bits into a key. Collisions only overestimate frequencies."""
    return hash_to_bucket(shingles, buckets).astype(np.uint64) << 32 | shingles >> 32


def _tally(shard: pa.Table, width: int, exchange: Exchange) -> pa.Table:
    shingles, _ = _build_shingle_sets(shard, width)
    keys, counts = np.unique(
        _compute_counter_keys(shingles, exchange.buckets), return_counts=True
    )
    shard_id = shard["shard"][0].as_py()
    partial_counts = build_records(
        _PARTIAL_COUNT_DTYPE,
        counter=keys,
        documents=counts,
        shard=shard_id,
        to=keys >> 32,
    )
    return exchange.send(partial_counts, shard_id)


def _aggregate_document_frequencies(blocks: pa.Table, exchange: Exchange) -> pa.Table:
    """Sum partial counts by key and send totals greater than one back to the source shards."""
    partial_counts = unpack_blocks(blocks, _PARTIAL_COUNT_DTYPE)
    _, group_ids = np.unique(partial_counts["counter"], return_inverse=True)
    totals = np.bincount(group_ids, partial_counts["documents"])[group_ids]
    shared = partial_counts[totals > 1]
    totals = totals[totals > 1]
    total_records = build_records(
        _TOTAL_COUNT_DTYPE,
        counter=shared["counter"],
        documents=totals,
        to=shared["shard"],
    )
    return exchange.send(total_records, blocks["bucket"][0].as_py())


def _build_signature(
    shingles: np.ndarray, doc_freq: np.ndarray, min_overlap: int, n_fragments: int
) -> dict:
    """Build the ``set`` signature of a document whose matches share ``min_overlap``+ n-grams."""
    shared = shingles[doc_freq > 1]
    n_unique = len(shingles) - len(shared)
    prefix_indices = np.argsort(doc_freq, kind="stable")[
        n_unique : len(shingles) - min_overlap + 1
    ]
    pivots = np.array(
        [(i << 64) // n_fragments for i in range(1, n_fragments)], np.uint64
    )
    bit_indices = ((shingles >> 32) * np.uint64(64 * PARITY_WORDS) >> 32).astype(
        np.int64
    )
    parity_bits = np.bincount(bit_indices, minlength=64 * PARITY_WORDS) & 1
    return {
        "fingerprint": xxhash.xxh3_128_digest(shingles.tobytes()),
        "n_unique": n_unique,
        "prefix": shingles[prefix_indices].view(np.int64),
        "parity": np.packbits(parity_bits).view(np.int64),
        "segments": np.split(shared.view(np.int64), np.searchsorted(shared, pivots)),
    }


def _profile_shard(
    shard: pa.Table,
    total_blocks: pa.Table,
    width: int,
    buckets: int,
    min_similarity: Fraction,
    n_fragments: int,
) -> pa.Table:
    shingles, offsets = _build_shingle_sets(shard, width)
    totals = unpack_blocks(total_blocks, _TOTAL_COUNT_DTYPE)
    total_indices = pc.index_in(
        pa.array(_compute_counter_keys(shingles, buckets)), pa.array(totals["counter"])
    )
    doc_freq = np.r_[totals["documents"], 1][total_indices.fill_null(-1).to_numpy()]
    sizes = np.diff(offsets)
    min_overlap = np.maximum(
        -(-sizes * min_similarity.numerator // min_similarity.denominator), 1
    )
    signatures = [None] * shard.num_rows
    for row in np.flatnonzero(
        np.diff(counts_to_offsets(doc_freq > 1)[offsets]) >= min_overlap
    ):
        row_slice = slice(offsets[row], offsets[row + 1])
        signatures[row] = _build_signature(
            shingles[row_slice], doc_freq[row_slice], min_overlap[row], n_fragments
        )
    columns = [
        shard["row_key"],
        shard["doc_id"],
        sizes,
        pa.array(signatures, _SIGNATURE_TYPE),
    ]
    return pa.table(columns, schema=_PROFILE_SCHEMA)


def profile_documents(
    keyed_df: DataFrame, width: int, min_similarity: Fraction, n_fragments: int
) -> DataFrame:
    """Return ``row_key``, ``doc_id``, ``n_shingles`` and ``set`` for each keyed document.

    ``set`` is null if too many n-grams are unique to the document for it to reach
    ``min_similarity``. Otherwise it contains:

    - ``fingerprint``: a hash that is identical for equal sets;
    - ``n_unique``: the number of n-grams known to occur in no other document;
    - ``prefix``: the next rarest n-grams, enough that the prefixes of similar sets must overlap;
    - ``parity``: one bit per narrow hash range, set if the range has an odd number of n-grams;
    - ``segments``: for each fragment of the hash order, the n-grams other documents may share.
    """
    n_shards = bucket_count(keyed_df, BYTES_PER_SHARD)
    shard = F.pmod(F.xxhash64("row_key"), F.lit(n_shards))
    exchange = Exchange.of(n_shards)

    def group_by_shard() -> GroupedData:
        """Group by shard. Spark needs fresh aliases to cogroup a DataFrame with its own result."""
        columns = (F.col(name).alias(name) for name in ("row_key", "doc_id", "text"))
        sharded_df = keyed_df.select(shard.alias("shard"), *columns)
        return exchange.spread(sharded_df, "shard").groupBy("shard")

    partial_counts_df = group_by_shard().applyInArrow(
        lambda texts: _tally(texts, width, exchange), BLOCK_SCHEMA
    )
    grouped_counts = exchange.deliver(partial_counts_df, _PARTIAL_COUNT_DTYPE)
    totals_df = grouped_counts.applyInArrow(
        lambda blocks: _aggregate_document_frequencies(blocks, exchange), BLOCK_SCHEMA
    )
    return (
        group_by_shard()
        .cogroup(exchange.deliver(totals_df, _TOTAL_COUNT_DTYPE))
        .applyInArrow(
            lambda texts, totals: _profile_shard(
                texts, totals, width, n_shards, min_similarity, n_fragments
            ),
            from_arrow_schema(_PROFILE_SCHEMA),
        )
    )
