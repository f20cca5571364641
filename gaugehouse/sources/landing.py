"""The landing zone, which stores raw responses exactly as received from the source.

Two layouts can be read. Parquet bundles hold many responses per file and scale to any volume.
Unbundled JSON files hold one response each, as written by a simple fetch script::

    <root>/feed=rainfall/part-....parquet
    <root>/batch_id=7/requested=rainfall/<response_id>.json
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugehouse.catalog import FEED_NAME_PATTERN
from gaugehouse.session import apply_required_settings, literal_frame
from gaugehouse.sources.files import Location
from gaugehouse.tables import FEED_RESPONSES

_MAX_FOLDER_NAME_LENGTH = 200
_RESPONSE_FILE_PATTERN = r"/batch_id=([^/]*)/requested=([^/]*)/([^/]*)\.json\z"


def land_responses(responses: DataFrame, root: str) -> None:
    """Append responses to a landing zone as Parquet bundles partitioned by feed."""
    apply_required_settings(responses.sparkSession)
    requested = F.col("requested")
    is_valid_name = requested.rlike(rf"\A{FEED_NAME_PATTERN}\z") & (
        F.length(requested) <= _MAX_FOLDER_NAME_LENGTH
    )
    output_df = responses.select(
        *FEED_RESPONSES.columns, F.when(is_valid_name, requested).alias("feed")
    )
    output_df.write.mode("append").partitionBy("feed").parquet(root)


def read_responses(
    spark: SparkSession,
    root: str,
    feeds: Sequence[str] | None,
    processed_batches: DataFrame | None = None,
) -> DataFrame:
    """Read landed responses for the given feeds (or all feeds), pruning other feeds' partitions.

    Batch folders whose ``batch_id`` is in ``processed_batches`` are also skipped, but bundles may
    still contain those batches. A landing zone that does not exist yet is treated as empty.
    """
    names = Location(spark, root).names()
    batch_folders = [name for name in names if name.startswith("batch_id=")]
    if names and not batch_folders:
        bundles = spark.read.schema(f"{FEED_RESPONSES.schema}, feed string").parquet(
            root
        )
        return (bundles.filter(F.col("feed").isin(*feeds)) if feeds else bundles).drop(
            "feed"
        )
    if processed_batches is not None:
        folders_df = literal_frame(spark, zip(batch_folders), "name string")
        batch_id = F.substring_index("name", "=", -1).try_cast("bigint")
        batch_folders = [
            row.name
            for row in folders_df.join(
                processed_batches, batch_id == processed_batches.batch_id, "anti"
            ).collect()
        ]
    if not batch_folders:
        return literal_frame(spark, [], FEED_RESPONSES.schema)
    responses = _read_unbundled_files(spark, root, batch_folders)
    return responses.filter(F.col("requested").isin(*feeds)) if feeds else responses


def _read_unbundled_files(
    spark: SparkSession, root: str, batch_folders: list[str]
) -> DataFrame:
    files = spark.read.load(
        [f"{root}/{name}" for name in batch_folders],
        basePath=root,
        format="binaryFile",
        schema="path string, modificationTime timestamp, length bigint, content binary, "
        "batch_id bigint, requested string",
        pathGlobFilter="*.json",
    )

    def extract_from_path(group: int) -> Column:
        return F.regexp_extract("path", _RESPONSE_FILE_PATTERN, group)

    non_empty_files = files.select(
        extract_from_path(3).cast("bigint").alias("response_id"),
        "batch_id",
        "requested",
        F.col("modificationTime").alias("fetched_at"),
        F.col("content").alias("body"),
    )
    # Spark lists empty files but returns no rows for them; they still count as fetch attempts.
    all_files = literal_frame(spark, zip(files.inputFiles()), "path string").select(
        extract_from_path(3).cast("bigint").alias("response_id"),
        extract_from_path(1).cast("bigint").alias("batch_id"),
        extract_from_path(2).alias("requested"),
    )
    empty_files = all_files.join(non_empty_files, "response_id", "left_anti")
    return non_empty_files.unionByName(empty_files, allowMissingColumns=True)
