"""Shuffle fixed-width records in compressed blocks, with one row per task and bucket.

There is one record per word in the corpus, so a row per record would cost several times the size of
the data. Blocks are byte-transposed (the first byte of every record, then the second and so on),
which makes ids, counters and positions highly compressible.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from gaugehouse.llm.words import as_bytes

BLOCK_SCHEMA = "bucket long, n_records long, payload binary"
MAX_FAN_OUT = 512
BUCKETS_PER_TASK = 32


def hash_to_bucket(values: np.ndarray, buckets: int) -> np.ndarray:
    """Distribute 64-bit values evenly across buckets using multiplicative hashing."""
    hashes = values.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return ((hashes >> 32) * np.uint64(buckets) >> 32).astype(
        np.min_scalar_type(buckets)
    )


def build_records(dtype: np.dtype, **fields: np.ndarray | int) -> np.ndarray:
    """Build a structured array from field values. The first field in ``dtype`` must be an array."""
    records = np.empty(len(fields[dtype.names[0]]), dtype)
    for name, values in fields.items():
        records[name] = values
    return records


def pack_blocks(records: np.ndarray, bucket_ids: np.ndarray) -> pa.Table:
    """Compress records into one ``BLOCK_SCHEMA`` row per non-empty bucket."""
    order = np.argsort(bucket_ids, kind="stable")
    sorted_ids = bucket_ids[order]
    offsets = np.flatnonzero(
        np.r_[True, sorted_ids[1:] != sorted_ids[:-1]][: len(sorted_ids)]
    )
    sizes = np.diff(np.r_[offsets, len(sorted_ids)])
    record_bytes = (
        records.view(np.uint8).reshape(-1, records.itemsize).take(order, axis=0)
    )
    codec = pa.Codec("zstd", 1)
    payloads = [
        codec.compress(record_bytes[offset : offset + size].T.copy(), asbytes=True)
        for offset, size in zip(offsets, sizes, strict=True)
    ]
    columns = [
        sorted_ids[offsets].astype(np.int64),
        sizes,
        pa.array(payloads, pa.binary()),
    ]
    return pa.table(columns, ["bucket", "n_records", "payload"])


def unpack_blocks(blocks: pa.Table, dtype: np.dtype) -> np.ndarray:
    """Decompress blocks into a single structured array of records."""
    sizes = blocks["n_records"].to_numpy().tolist()
    record_bytes = np.empty((sum(sizes), dtype.itemsize), np.uint8)
    codec, offset = pa.Codec("zstd"), 0
    for size, payload in zip(sizes, as_bytes(blocks["payload"]), strict=True):
        byte_planes = np.frombuffer(
            codec.decompress(payload, size * dtype.itemsize), np.uint8
        )
        record_bytes[offset : offset + size] = byte_planes.reshape(-1, size).T
        offset += size
    return record_bytes.reshape(-1).view(dtype)


@dataclass(frozen=True)
class Exchange:
    """A shuffle that routes each record to the bucket in its ``to`` field.

    If every sender wrote to every bucket, blocks would shrink to single records as both counts grow
    with the corpus. Each sender therefore writes at most ``MAX_FAN_OUT`` blocks. With more buckets,
    records take multiple hops, each resolving one digit of the bucket id as in a radix sort.
    """

    buckets: int
    strides: tuple[int, ...]

    @classmethod
    def of(cls, buckets: int) -> "Exchange":
        hops = max(1, math.ceil(math.log(buckets, MAX_FAN_OUT)))
        radix = math.ceil(buckets ** (1 / hops))
        return cls(
            buckets, tuple(radix**exponent for exponent in reversed(range(hops)))
        )

    def send(self, records: np.ndarray, sender: int, hop: int = 0) -> pa.Table:
        """Pack records into blocks for the next hop.

        ``sender`` can be any uniformly distributed id; it balances the intermediate buckets.
        """
        stride = self.strides[hop]
        next_buckets = records["to"] // stride * stride + sender % stride
        return pack_blocks(
            records, next_buckets.astype(np.min_scalar_type(self.buckets + stride))
        )

    def spread(self, df: DataFrame, key: str) -> DataFrame:
        """Repartition by ``key``, with one partition per ``BUCKETS_PER_TASK`` buckets.

        This keeps task size constant as the corpus grows. If the session already has at least that
        many shuffle partitions, return ``df`` unchanged and let Spark plan the shuffle.
        """
        num_partitions = -(-self.buckets // BUCKETS_PER_TASK)
        shuffle_partitions = int(
            df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        return (
            df.repartition(num_partitions, key)
            if num_partitions > shuffle_partitions
            else df
        )

    def deliver(self, blocks: DataFrame, dtype: np.dtype) -> GroupedData:
        """Route blocks from ``send`` through any remaining hops and group by destination bucket."""

        def make_relay(hop: int) -> Callable[[pa.Table], pa.Table]:
            return lambda group: self.send(
                unpack_blocks(group, dtype), group["bucket"][0].as_py(), hop
            )

        for hop in range(1, len(self.strides)):
            grouped = self.spread(blocks, "bucket").groupBy("bucket")
            blocks = grouped.applyInArrow(make_relay(hop), BLOCK_SCHEMA)
        return self.spread(blocks, "bucket").groupBy("bucket")
