"""Streaming jobs over queued readings, which arrive in order as complete polls."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from gaugehouse.functions.measures import arrived_within, to_stored_decimal
from gaugehouse.functions.times import HOUR
from gaugehouse.operators.constraints import filter_storable, with_reject_reasons
from gaugehouse.operators.joins import join_lookup
from gaugehouse.plans.replay import catch_up, loaded_polls
from gaugehouse.plans.upkeep import RETAINED_VERSIONS, extend_log, open_warehouse, purge
from gaugehouse.policy import DEFAULT_POLICY, Policy
from gaugehouse.sources.scratch import short_lived
from gaugehouse.sources.store import Store
from gaugehouse.streaming.job import (
    READABLE_VERSIONS,
    StreamJob,
    to_event_time,
    format_interval,
    from_event_time,
)
from gaugehouse.tables import DIM_PARAMETER, QUARANTINE, READING_KEY, VALUE_TYPE, Table

_DEDUPED_READINGS = Table(
    "first_offers",
    "site_id bigint, observed_at timestamp, parameter string, batch_id bigint, "
    f"value {VALUE_TYPE}, unit string, ingested_at timestamp",
)
_BOOKMARK = Table("bookmark", "written_micros bigint")
# The journal files containing each poll's rows, recorded just before the poll is loaded.
_PROCESSED_FILES = Table(
    "taken_files",
    "ingested_at timestamp, file string",
    time_column="ingested_at",
    period="month",
)
LATE_POLL_REASON = "ingested_at:poll_already_loaded"
_SHARDS_PER_TASK = 8
_ROWS_PER_SHARD = 200_000


def _deduplicate(offers: pa.Table) -> pa.Table:
    """Keep the last arrival from the earliest batch for each reading key."""
    ranked = offers.sort_by([("batch_id", "ascending"), ("arrival_id", "descending")])
    numbered = ranked.select(READING_KEY).append_column(
        "row", pa.arange(0, len(ranked))
    )
    return ranked.take(
        numbered.group_by(READING_KEY).aggregate([("row", "min")])["row_min"]
    )


def _deduplicate_chunks(chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in chunks:
        yield from _deduplicate(pa.table(chunk)).to_batches()


class ReadingDeduplicator(StreamJob):
    """Deduplicates storable readings, keeping each key in state for the raw retention period.

    ``dropDuplicates`` keeps an arbitrary row within a micro-batch, and a stream cannot be sorted or
    aggregated before it. Each micro-batch is therefore deduplicated in Arrow first: within each
    task, to limit skew from hot keys, and then within hash shards of the keys.
    ``largest_trigger``, the maximum expected rows per micro-batch, is used to keep shards small.
    """

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        catalog_df: DataFrame,
        policy: Policy = DEFAULT_POLICY,
        largest_trigger: int = 50_000_000,
    ):
        super().__init__(spark, job_dir, policy)
        self.catalog = catalog_df
        num_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.shards = max(
            _SHARDS_PER_TASK * num_tasks, largest_trigger // _ROWS_PER_SHARD
        )

    def writer(self, source_df: DataFrame) -> DataStreamWriter:
        retention = self.policy.raw_retention
        valid_df = filter_storable(source_df, self.catalog).filter(
            arrived_within(retention)
        )
        # Arrow would tag timestamps with the session time zone and they would fail to convert back.
        timestamp_cols = ("observed_at", "ingested_at")
        readings_df = valid_df.select(
            *_DEDUPED_READINGS.columns, "arrival_id"
        ).withColumns({name: F.unix_micros(name) for name in timestamp_cols})
        deduped_df = (
            readings_df.mapInArrow(_deduplicate_chunks, readings_df.schema)
            .groupBy(F.pmod(F.xxhash64(*READING_KEY), self.shards))
            .applyInArrow(_deduplicate, readings_df.schema)
            .withColumns({name: F.timestamp_micros(name) for name in timestamp_cols})
            .withColumn("observed_at", to_event_time("observed_at"))
            # Rows exactly on the watermark count as late, so keep it behind the oldest valid row.
            .withWatermark("observed_at", format_interval(retention + HOUR))
            .dropDuplicates(READING_KEY)
            .withColumn("observed_at", from_event_time("observed_at"))
            .withColumn("value", to_stored_decimal(F.col("value")))
        )
        return self._append(deduped_df.select(_DEDUPED_READINGS.columns))

    def read(self) -> DataFrame:
        """Return the deduplicated readings written so far."""
        return self._appended(_DEDUPED_READINGS.schema)


class WarehouseLoader(StreamJob):
    """Loads a warehouse incrementally, with the same result as one batch load per poll.

    The stream validates readings and writes them to a journal, with invalid rows in a separate
    partition. After each trigger, polls not yet in the audit log are applied. Rows that arrive
    after their poll was loaded are quarantined with ``LATE_POLL_REASON``.
    """

    folders_by = ("storable",)

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        warehouse: str,
        policy: Policy = DEFAULT_POLICY,
    ):
        super().__init__(spark, job_dir, policy)
        self._root = warehouse

    def warehouse(self) -> Store:
        """Return the current warehouse snapshot, initializing the warehouse if needed."""
        return open_warehouse(self.spark, self._root)

    def writer(self, source_df: DataFrame) -> DataStreamWriter:
        validated_df = with_reject_reasons(
            source_df, self.warehouse().read(DIM_PARAMETER)
        )
        return self._append(validated_df.withColumn("storable", F.isnull("reasons")))

    def publish(self) -> None:
        # The bookmark only skips old journal files; the audit log determines which polls to load.
        warehouse = self.warehouse()
        metadata_draft = self._published().draft()
        recent_df = self._journal().filter("storable")
        if bookmark := metadata_draft.read(_BOOKMARK).first():
            recent_df = recent_df.filter(
                F.col("written") >= F.timestamp_micros(F.lit(bookmark[0]))
            )
        poll_files_df = recent_df.select(_PROCESSED_FILES.columns).distinct()
        extend_log(
            metadata_draft,
            _PROCESSED_FILES,
            poll_files_df.join(loaded_polls(warehouse), "ingested_at", "left_anti"),
        )
        metadata_store = metadata_draft.commit()
        with short_lived():
            _, applied = catch_up(
                warehouse, recent_df.drop("file", "written"), self.policy
            )
        if applied:
            bookmark_df = recent_df.agg(
                F.unix_micros(F.max("written")).alias("written_micros")
            )
            metadata_store.replace({_BOOKMARK: bookmark_df})
        purge(self.spark, warehouse.root, RETAINED_VERSIONS)
        purge(self.spark, metadata_store.root, READABLE_VERSIONS)

    def quarantined(self) -> DataFrame:
        """Return invalid and late readings that will never be loaded, with their ``reasons``."""
        journal_df = self._journal()
        poll_files_df = (
            journal_df.filter("storable").select(_PROCESSED_FILES.columns).distinct()
        )
        late_files_df = poll_files_df.join(
            loaded_polls(self.warehouse()), "ingested_at", "left_semi"
        ).join(
            self._published().read(_PROCESSED_FILES),
            _PROCESSED_FILES.columns,
            "left_anti",
        )
        late_df = join_lookup(
            journal_df.filter("storable"), late_files_df, _PROCESSED_FILES.columns
        )
        quarantined_df = journal_df.filter("NOT storable").unionByName(
            late_df.withColumn("reasons", F.lit(LATE_POLL_REASON))
        )
        return quarantined_df.select(QUARANTINE.columns)

    def _journal(self) -> DataFrame:
        return self._appended(f"{QUARANTINE.schema}, storable boolean").selectExpr(
            "*",
            "_metadata.file_name AS file",
            "_metadata.file_modification_time AS written",
        )
