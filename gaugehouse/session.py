"""SparkSession configuration, DataFrame helpers and concurrent execution of Spark actions."""

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# These options are only available per session, so jobs set them on the caller's session.
REQUIRED_SETTINGS = {
    # Keep the last value for duplicate JSON keys; by default the whole document is rejected.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # The default encoding has no statistics, which prevents data skipping on timestamp filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # The JVM does not JIT-compile larger methods, so generating several small ones is faster.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

PREFERRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split join partitions skewed by a high-volume station, even at the cost of an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession with the project defaults, overridden by ``settings``."""
    config = PREFERRED_SETTINGS | REQUIRED_SETTINGS | (settings or {})
    return SparkSession.builder.appName("gaugehouse").config(map=config).getOrCreate()


def apply_required_settings(spark: SparkSession) -> None:
    """Apply ``REQUIRED_SETTINGS`` to a session that may have been created elsewhere."""
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)


def literal_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame as a local relation, with a known size and no Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def spread(df: DataFrame, like: DataFrame | None = None) -> DataFrame:
    """Repartition to the default parallelism if the input would leave most cores idle.

    Feed text compresses more than tenfold, so a file too small to split can still be slow to parse.
    Larger inputs already have enough partitions and are not shuffled. For a stream, pass a batch
    read of the same files as ``like`` to provide the partition count.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = (df if like is None else like).rdd.getNumPartitions()
    return df.repartition(parallelism) if 2 * num_partitions < parallelism else df


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently in the caller's job group; return the results."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
