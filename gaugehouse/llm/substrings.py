"""Remove passages that occur more than once anywhere in a corpus.

Each fixed-width word window gets two Rabin-Karp hashes: one assigns it to a bucket, and the other
identifies it within that bucket. Bucket size stays constant as the corpus grows, so a window's
collision probability stays near 1e-13 at any scale. Duplicate windows are then shuffled by document
and merged into maximal intervals.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from gaugehouse.llm.blocks import (
    BLOCK_SCHEMA,
    Exchange,
    hash_to_bucket,
    build_records,
    unpack_blocks,
)
from gaugehouse.llm.corpus import (
    bucket_count,
    select_text_columns,
    with_row_key,
    workspace,
)
from gaugehouse.llm.words import Words, iter_chunks, find_duplicates, list_array

WINDOW_WORDS = 35
BYTES_PER_BUCKET = 6 << 20

_POSITION_DTYPE = np.dtype([("row_key", "<i8"), ("start", "<i4"), ("to", "<u4")])
_WINDOW_DTYPE = np.dtype([*_POSITION_DTYPE.descr, ("hash", "<u8"), ("repeated", "?")])
_INTERVALS_TYPE = "array<struct<start: long, end: long>>"


def _hash_windows(chunk: pa.RecordBatch, width: int, exchange: Exchange) -> pa.Table:
    """Hash a chunk's windows and pack them into blocks by destination bucket.

    When a window repeats within the chunk, only one copy needs to reach its hash bucket. The rest
    are known duplicates and are partitioned by document, so frequent passages cannot cause skew.
    """
    words = Words.of(chunk["text"])
    text_indices, starts, ends = words.windows(width)
    row_keys = chunk["row_key"].to_numpy()[text_indices]
    hashes = words.hashes(starts, ends)
    partition_keys = words.hashes(starts, ends, lane=1)
    is_duplicate, is_redundant = find_duplicates(hashes)
    hashes[is_redundant], partition_keys[is_redundant] = 0, row_keys[is_redundant]
    windows = build_records(
        _WINDOW_DTYPE,
        row_key=row_keys,
        start=starts - words.offsets[text_indices],
        to=hash_to_bucket(partition_keys, exchange.buckets),
        hash=hashes,
        repeated=is_duplicate,
    )
    return exchange.send(
        windows, sender=int(hashes.sum()) + chunk["row_key"][0].as_py()
    )


def _find_duplicate_positions(blocks: pa.Table, exchange: Exchange) -> pa.Table:
    """Return the positions of one bucket's duplicate windows as blocks partitioned by document."""
    windows = unpack_blocks(blocks, _WINDOW_DTYPE)
    duplicates = windows[
        windows["repeated"] | find_duplicates(windows["hash"].copy())[0]
    ]
    duplicates = duplicates[np.argsort(duplicates["row_key"], kind="stable")]
    buckets = hash_to_bucket(duplicates["row_key"], exchange.buckets)
    positions = build_records(
        _POSITION_DTYPE,
        row_key=duplicates["row_key"],
        start=duplicates["start"],
        to=buckets,
    )
    return exchange.send(positions, sender=blocks["bucket"][0].as_py())


def _merge_window_intervals(blocks: pa.Table, width: int) -> pa.Table:
    """Merge overlapping or adjacent windows into maximal intervals for each document."""
    positions = unpack_blocks(blocks, _POSITION_DTYPE)
    order = np.lexsort((positions["start"], positions["row_key"]))
    row_keys = positions["row_key"][order]
    starts = positions["start"][order].astype(np.int64)
    is_boundary = (row_keys[1:] != row_keys[:-1]) | (np.diff(starts) > width)
    is_first = np.r_[True, is_boundary]
    is_last = np.r_[is_boundary, True]
    spans = pa.StructArray.from_arrays(
        [starts[is_first], starts[is_last] + width], ["start", "end"]
    )
    unique_keys, counts = np.unique(row_keys[is_first], return_counts=True)
    return pa.table({"row_key": unique_keys, "removed": list_array(counts, spans)})


def _find_removal_intervals(df: DataFrame, width: int, exchange: Exchange) -> DataFrame:
    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            yield from _hash_windows(chunk, width, exchange).to_batches()

    # Sort so that a retried task produces the same chunks, which determine each window's bucket.
    sorted_df = df.select("row_key", "text").sortWithinPartitions("row_key")
    windows = exchange.deliver(
        sorted_df.mapInArrow(hash_windows, BLOCK_SCHEMA), _WINDOW_DTYPE
    )
    positions = windows.applyInArrow(
        lambda blocks: _find_duplicate_positions(blocks, exchange), BLOCK_SCHEMA
    )
    return exchange.deliver(positions, _POSITION_DTYPE).applyInArrow(
        lambda blocks: _merge_window_intervals(blocks, width),
        f"row_key long, removed {_INTERVALS_TYPE}",
    )


def _remove_intervals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        words = Words.of(chunk["text"])
        spans = chunk["removed"].flatten()
        span_counts = pc.list_value_length(chunk["removed"]).fill_null(0).to_numpy()
        text_offsets = np.repeat(words.offsets[:-1], span_counts)
        coverage_deltas = np.zeros(len(words) + 1, np.int8)
        coverage_deltas[text_offsets + spans.field("start").to_numpy()] += 1
        coverage_deltas[text_offsets + spans.field("end").to_numpy()] -= 1
        keep_mask = np.cumsum(coverage_deltas[:-1]) == 0
        n_kept = words.totals(keep_mask)
        kept_words = list_array(n_kept, words.spellings(keep_mask).cast(pa.string()))
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "text": pc.binary_join(kept_words, " "),
                "n_words": words.counts,
                "n_removed": words.counts - n_kept,
                "removed": list_array(span_counts, spans),
            }
        )


def remove_repeated_passages(
    documents: DataFrame,
    width: int = WINDOW_WORDS,
    bytes_per_bucket: int = BYTES_PER_BUCKET,
) -> DataFrame:
    """Remove every word covered by a window of ``width`` words that occurs more than once.

    All occurrences are removed, including repeats within one document. Duplicates are detected on
    the original input. Returns one row per input row: ``doc_id``, ``text`` (the remaining words,
    joined by single spaces), ``n_words``, ``n_removed`` and ``removed`` (the maximal intervals of
    removed word positions, end exclusive).

    Null or blank text returns an empty string, text shorter than a window keeps all its words, and
    long text is not truncated. Each row is a separate document, even if its ``doc_id`` is null or
    duplicated, so identical rows count as repeats of each other. Other columns are ignored, and
    empty input returns no rows. ``bytes_per_bucket`` sets task size and does not affect the result.
    """
    if width < 1:
        raise ValueError("A window needs at least one word")
    keyed_df = with_row_key(select_text_columns(documents))
    exchange = Exchange.of(bucket_count(keyed_df, bytes_per_bucket))
    with workspace(keyed_df.sparkSession, "intervals") as materialize:
        intervals = materialize(_find_removal_intervals(keyed_df, width, exchange))
    schema = f"doc_id long, text string, n_words long, n_removed long, removed {_INTERVALS_TYPE}"
    # The intervals grow with the corpus, so they are never broadcast, however well they compress.
    texts, removals = (exchange.spread(df, "row_key") for df in (keyed_df, intervals))
    return texts.join(removals.hint("shuffle_hash"), "row_key", "left").mapInArrow(
        _remove_intervals, schema
    )
