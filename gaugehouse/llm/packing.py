"""Pack documents into fixed-length training sequences by concatenating and splitting their tokens.

The first pass tokenizes each partition and writes every document with its partition-local offset.
Prefix sums of the partition token counts convert these to global offsets, and the second pass
splits documents at sequence boundaries. Computing the offsets does not shuffle any token data.
"""

import os
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugehouse.llm.corpus import select_text_columns, workspace
from gaugehouse.llm.expressions import bind_once
from gaugehouse.llm.tokens import TOKEN_ID_DTYPE, CachingEncoder
from gaugehouse.llm.words import iter_chunks, list_array, counts_to_offsets
from gaugehouse.session import literal_frame
from gaugehouse.sources.files import Location

SEQUENCE_TOKENS = 1024
TOKENIZER_FILE = "byte_bpe_50k.json"
_CHUNK_BYTES = 4 << 20


def _tokenize(documents: DataFrame, tokenizer_path: str, eos_id: int) -> DataFrame:
    spark = documents.sparkSession
    # Each worker deserializes a broadcast once, so an encoder cached in it is reused across tasks.
    tokenizer_broadcast = spark.sparkContext.broadcast(
        {"definition": Location(spark, tokenizer_path).read_text()}
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_offset = 0
        for chunk in iter_chunks(batches, _CHUNK_BYTES):
            if "encoder" not in tokenizer_broadcast.value:
                tokenizer_broadcast.value["encoder"] = CachingEncoder(
                    tokenizer_broadcast.value["definition"]
                )
            ids = tokenizer_broadcast.value["encoder"].encode(chunk["text"], eos_id)
            token_counts = (
                pc.binary_length(ids).to_numpy().astype(np.int64)
                // TOKEN_ID_DTYPE.itemsize
            )
            offsets = chunk_offset + counts_to_offsets(token_counts)
            chunk_offset = offsets[-1]
            partition_ids = np.full(len(ids), TaskContext.get().partitionId())
            columns = [chunk["doc_id"], partition_ids, offsets[:-1], token_counts, ids]
            yield pa.record_batch(
                columns, ["doc_id", "part", "in_part", "doc_tokens", "ids"]
            )

    schema = "doc_id long, part long, in_part long, doc_tokens long, ids binary"
    with workspace(spark, "tokens") as save_result:
        return save_result(select_text_columns(documents).mapInArrow(tokenize, schema))


def _with_positions(tokenized: DataFrame) -> DataFrame:
    """Add each document's global token ``position``, collecting only one count per partition."""
    partition_totals = dict(
        sorted(tokenized.groupBy("part").agg(F.sum("doc_tokens")).collect())
    )
    partition_offsets = zip(
        partition_totals, accumulate(partition_totals.values(), initial=0), strict=False
    )
    offsets_df = literal_frame(
        tokenized.sparkSession, partition_offsets, "part long, origin long"
    )
    with_offsets = tokenized.join(F.broadcast(offsets_df), "part")
    return with_offsets.withColumn("position", F.col("origin") + F.col("in_part"))


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    sequence_tokens: int = SEQUENCE_TOKENS,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize documents and split them into segments that fill sequences of ``sequence_tokens``.

    Each document's token ids are followed by ``eos_id``, and documents are concatenated in input
    order. Each output row describes one segment: ``doc_id``, ``start`` in the document, ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence, and ``ids`` as little-endian 32-bit
    integers. Only the last sequence can be short. The tokenizer defaults to ``TOKENIZER_FILE`` in
    the directory set by the ``TOKENIZER_DIR`` environment variable.

    Null or empty text yields only ``eos_id``, and long text spans as many sequences as needed.
    Rows with a null or duplicate ``doc_id`` are packed as separate documents. Other columns are
    ignored, and empty input yields empty output.
    """
    if sequence_tokens < 1:
        raise ValueError("A sequence needs at least one token")
    if tokenizer_path is None:
        tokenizer_path = (
            f"file:{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{TOKENIZER_FILE}"
        )
    tokenized = _with_positions(_tokenize(documents, tokenizer_path, eos_id))
    position = F.col("position")
    doc_tokens = F.col("doc_tokens")
    bytes_per_token = TOKEN_ID_DTYPE.itemsize

    def build_segment(ids: Column, sequence_id: Column) -> Column:
        sequence_start = sequence_id * sequence_tokens
        start = F.greatest(sequence_start - position, F.lit(0))
        length = (
            F.least(sequence_start + sequence_tokens - position, doc_tokens) - start
        )
        return F.struct(
            start.alias("start"),
            length.alias("length"),
            doc_tokens,
            sequence_id.alias("sequence_id"),
            (position + start - sequence_start).alias("offset"),
            F.substring(
                ids, start * bytes_per_token + 1, length * bytes_per_token
            ).alias("ids"),
        )

    doc_bounds = (position, position + doc_tokens - 1)
    sequence_ids = F.sequence(
        *(F.call_function("div", bound, F.lit(sequence_tokens)) for bound in doc_bounds)
    )
    segments = bind_once(
        F.col("ids"),
        lambda ids: F.transform(
            sequence_ids, lambda sequence_id: build_segment(ids, sequence_id)
        ),
    )
    return tokenized.select("doc_id", F.inline(segments))


def assemble_sequences(
    segments: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Build one training row per sequence: ``sequence_id``, ``boundaries`` and ``input_ids``.

    A short sequence is padded with ``pad_id`` unless its length is a power of two.
    """

    def decode_and_pad(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            token_counts = (
                pc.binary_length(batch["ids"]).to_numpy() // TOKEN_ID_DTYPE.itemsize
            )
            padded_lengths = np.where(
                token_counts & (token_counts - 1), sequence_tokens, token_counts
            )
            ids = np.frombuffer(b"".join(batch["ids"].to_pylist()), "<i4")
            padded_ids = np.insert(
                ids,
                np.repeat(np.cumsum(token_counts), padded_lengths - token_counts),
                pad_id,
            )
            yield batch.drop_columns("ids").append_column(
                "input_ids", list_array(padded_lengths, padded_ids)
            )

    segment = F.struct("offset", "doc_id", "start", "length", "ids")
    grouped = segments.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(segment)).alias("all")
    )
    concatenated = grouped.select(
        "sequence_id",
        F.transform("all", lambda x: x.dropFields("ids")).alias("boundaries"),
        F.aggregate("all.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
    )
    boundary_type = "struct<offset: long, doc_id: long, start: long, length: long>"
    schema = (
        f"sequence_id long, boundaries array<{boundary_type}>, input_ids array<int>"
    )
    return concatenated.mapInArrow(decode_and_pad, schema)
