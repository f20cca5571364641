"""Shared streaming support: file source, checkpointing, and one-off or recurring triggers."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import timedelta
from threading import Event

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from gaugehouse.functions.times import DAY, to_micros, add_duration
from gaugehouse.plans.upkeep import purge, replace_rows
from gaugehouse.policy import DEFAULT_POLICY, Policy
from gaugehouse.session import apply_required_settings, literal_frame
from gaugehouse.sources.files import Location
from gaugehouse.sources.scratch import is_local, materialize, short_lived
from gaugehouse.sources.store import Store
from gaugehouse.tables import Table

POLL_INTERVAL = timedelta(minutes=15)
_PROGRESS_CHECK_SECONDS = 1
# Number of table versions a job retains so that in-flight queries can still read them.
READABLE_VERSIONS = 4
_PUBLISHED_BATCH = Table("published_batch", "batch_id bigint")
# Watermarks start at the Unix epoch and drop earlier rows, so event times are offset by this much.
_ERA = 3_000_000 * DAY
# By default the file source ignores files that were last modified a week before the newest.
_UNLIMITED_AGE = "3000000d"

# Applied unless set on the session. State grows with the station network, so it is kept on disk
# rather than on the heap. Session windows are merged before the shuffle to limit station skew.
_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}
# A task sorts its rows by output partition unless this limit exceeds the number of partitions.
MAX_OPEN_FILES = 8
# The sink reads this from the job's session on every trigger, not from the query's cloned session.
_FOLDER_DEFAULTS = {"spark.sql.maxConcurrentOutputFileWriters": str(MAX_OPEN_FILES)}


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for triggers, windows and watermarks."""
    return f"{to_micros(duration)} microseconds"


def to_event_time(timestamp: Column | str) -> Column:
    """Shift a timestamp past the epoch for watermarking, preserving hour and day boundaries."""
    return add_duration(timestamp, _ERA)


def from_event_time(timestamp: Column | str) -> Column:
    """Reverse the shift applied by ``to_event_time``."""
    return add_duration(timestamp, -_ERA)


def read_parquet_stream(
    spark: SparkSession, path: str, table: Table, **options: str
) -> DataFrame:
    """Read existing and new Parquet files under ``path`` as a stream.

    ``options`` are passed to the file source; use ``maxBytesPerTrigger`` to limit micro-batch size
    when processing a backlog.
    """
    location = Location(spark, path)
    if location.is_file():
        # The file source only accepts directories and globs, so match a single file with a glob.
        parent_dir, name = str(location).rsplit("/", 1)
        path = f"{parent_dir}/{{{name}}}"
    reader_options = {
        "recursiveFileLookup": True,
        "maxFileAge": _UNLIMITED_AGE,
    } | options
    return spark.readStream.schema(table.schema).options(**reader_options).parquet(path)


def _stream_defaults(spark: SparkSession) -> dict[str, str]:
    """Return the defaults needed at query start, when the query copies the session config."""
    defaults = dict(_DEFAULTS)
    if is_local(spark):
        # Streaming shuffle partitions are not coalesced, and each has its own state store.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return defaults


@contextmanager
def _temporary_defaults(
    spark: SparkSession, defaults: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for config keys that are not set on the session."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


class StreamJob(ABC):
    """A streaming job that resumes from its checkpoint without data loss or duplicates.

    Finalized rows go to Spark's exactly-once file sink. Rows that may still be updated are
    published from the committed state after each trigger. Publishing is idempotent.

    Attributes:
        folders_by: Low-cardinality columns by which the sink is partitioned.
    """

    folders_by: tuple[str, ...] = ()

    def __init__(
        self, spark: SparkSession, job_dir: str, policy: Policy = DEFAULT_POLICY
    ):
        apply_required_settings(spark)
        self.spark = spark
        self.folder = job_dir
        self.policy = policy
        self.checkpoint = f"{job_dir}/checkpoint"
        self.output = f"{job_dir}/output"

    @abstractmethod
    def writer(self, source_df: DataFrame) -> DataStreamWriter:
        """Build the job's streaming query without starting it."""

    def publish(self) -> None:
        """Update the tables derived from the stream. No-op by default."""

    def run_once(self, source_df: DataFrame) -> None:
        """Process all available data, then stop."""
        with self._running(source_df, availableNow=True) as query:
            query.awaitTermination()
        self.publish()

    def follow(
        self, source_df: DataFrame, stop: Event, interval: timedelta = POLL_INTERVAL
    ) -> None:
        """Run with a processing-time trigger until ``stop`` is set or the query fails."""
        published_batch_id = None
        with self._running(
            source_df, processingTime=format_interval(interval)
        ) as query:
            while not stop.is_set() and not query.awaitTermination(
                _PROGRESS_CHECK_SECONDS
            ):
                batch_ids = [
                    p.batchId
                    for p in query.recentProgress
                    if "addBatch" in p.durationMs
                ]
                if batch_ids and batch_ids[-1] != published_batch_id:
                    published_batch_id = batch_ids[-1]
                    self.publish()

    @contextmanager
    def _running(
        self, source_df: DataFrame, **trigger: bool | str
    ) -> Iterator[StreamingQuery]:
        writer = self.writer(source_df).option("checkpointLocation", self.checkpoint)
        with _temporary_defaults(
            self.spark, _FOLDER_DEFAULTS if self.folders_by else {}
        ):
            with _temporary_defaults(self.spark, _stream_defaults(self.spark)):
                query = writer.trigger(**trigger).start()
            try:
                yield query
            finally:
                query.stop()

    def _append(self, df: DataFrame) -> DataStreamWriter:
        sink = df.writeStream.format("parquet").option("path", self.output)
        return sink.partitionBy(*self.folders_by)

    def _appended(self, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.output)

    def _committed_batches(self) -> list[int]:
        names = Location(self.spark, f"{self.checkpoint}/commits").names()
        return sorted(int(name) for name in names if name.isdigit())

    def _state(self, **options: int | bool) -> DataFrame:
        return (
            self.spark.read.format("statestore")
            .options(**options)
            .load(self.checkpoint)
        )

    def _logs_changes(self, batches: list[int]) -> bool:
        """Return whether the checkpoint still has a state changelog for every given batch."""
        names = set(Location(self.spark, f"{self.checkpoint}/state/0/0").names())
        return all(
            {f"{batch + 1}.changelog", f"{batch + 1}.delta"} & names
            for batch in batches
        )

    def _publish_state(
        self, table: Table, to_rows: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Sync a partitioned table with the state store.

        ``to_rows`` maps the state's ``key`` and ``value`` to table rows. Only keys changed since
        the last publish are read, and only their partitions are rewritten. A full refresh is done
        on the first publish, or if the changelog has a gap.
        """
        store = self._published()
        batches = self._committed_batches()
        bookmark = (
            store.read(_PUBLISHED_BATCH).first()
            if store.has(_PUBLISHED_BATCH)
            else None
        )
        if not batches or (bookmark and bookmark.batch_id == batches[-1]):
            return
        draft = store.draft()
        new_batches = (
            list(range(bookmark.batch_id + 1, batches[-1] + 1)) if bookmark else []
        )
        with short_lived():
            if new_batches and self._logs_changes(new_batches):
                changelog_df = self._state(
                    readChangeFeed=True,
                    changeStartBatchId=new_batches[0],
                    changeEndBatchId=new_batches[-1],
                )
                is_delete = F.col("change_type") == "delete"
                latest_value = F.max_by(
                    F.when(~is_delete, F.col("value")), F.struct("batch_id", is_delete)
                )
                changes_df = materialize(
                    changelog_df.groupBy("key").agg(latest_value.alias("value")),
                    "changes",
                )
                keys_df = to_rows(changes_df).select(*table.key)
                replace_rows(
                    draft,
                    table,
                    keys_df,
                    to_rows(changes_df.filter(F.isnotnull("value"))),
                )
            else:
                draft.write(table, to_rows(self._state(batchId=batches[-1])))
        bookmark_df = literal_frame(self.spark, [batches[-1:]], _PUBLISHED_BATCH.schema)
        draft.write(_PUBLISHED_BATCH, bookmark_df)
        purge(self.spark, draft.commit().root, READABLE_VERSIONS)

    def _published(self) -> Store:
        return Store(self.spark, f"{self.folder}/tables")
