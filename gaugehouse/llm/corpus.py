"""Shared Spark helpers for corpus operators: input columns, row keys and scratch space."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugehouse.sources.scratch import materialize, scratch_folder, short_lived

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def select_text_columns(documents: DataFrame, *extra_cols: str) -> DataFrame:
    """Select only ``doc_id``, ``text`` and ``extra_cols`` to avoid column name collisions."""
    return documents.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string"), *extra_cols
    )


def with_row_key(documents: DataFrame) -> DataFrame:
    """Add a unique ``row_key`` that is stable across task retries.

    Use ``doc_id`` if it is unique and non-null; otherwise generate surrogate keys and materialize
    the result.
    """
    row_count, distinct_id_count = documents.agg(
        F.count("*"), F.count_distinct("doc_id")
    ).first()
    if row_count == distinct_id_count:
        return documents.withColumn("row_key", F.col("doc_id"))
    return materialize(
        documents.withColumn("row_key", F.monotonically_increasing_id()), "keyed"
    )


def bucket_count(documents: DataFrame, bytes_per_bucket: int) -> int:
    """Return how many buckets of ``bytes_per_bucket`` the texts need, at least one per core."""
    total_bytes = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(
        -(-total_bytes // bytes_per_bucket),
        documents.sparkSession.sparkContext.defaultParallelism,
    )


@contextmanager
def workspace(
    spark: SparkSession, purpose: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Provide a context that cleans up intermediate data, leaving only the result on disk.

    Shuffle files are removed after each step, and intermediate tables on exit. Call the yielded
    function once to write the result to a shared folder that outlives the context.
    """
    path = f"{scratch_folder(spark, purpose)}/rows"

    def persist_result(result: DataFrame) -> DataFrame:
        result.write.parquet(path, compression="zstd")
        return spark.read.schema(result.schema).parquet(path)

    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with short_lived():
            yield persist_result
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
