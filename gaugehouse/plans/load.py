"""Atomic load covering stations, readings, the snapshot, summaries, retention and the audit log."""

import logging
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from datetime import date, datetime
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugehouse.functions.times import to_utc, to_timestamp_column
from gaugehouse.operators import merges, rollups
from gaugehouse.operators.constraints import with_reject_reasons
from gaugehouse.operators.dedupe import (
    get_latest_stations,
    get_snapshot_candidates,
    dedupe_across_batches,
)
from gaugehouse.operators.retention import is_expired
from gaugehouse.plans.reach import Reach
from gaugehouse.plans.upkeep import (
    expire,
    expired_rows,
    extend_log,
    first_recomputed_day,
    rewrite_partitions,
)
from gaugehouse.policy import DEFAULT_POLICY, Policy
from gaugehouse.session import run_concurrently
from gaugehouse.sources.scratch import materialize
from gaugehouse.sources.store import Draft, Store
from gaugehouse.tables import (
    AGG_DAILY,
    AGG_HOURLY,
    DIM_PARAMETER,
    DIM_STATION,
    ETL_RUN,
    FACT_LATEST,
    FACT_TELEMETRY,
    FAILED,
    QUARANTINE,
    SUCCESS,
    Table,
)

log = logging.getLogger(__name__)

COUNTERS = ["rows_extracted", "rows_inserted", "stations_upserted"]
# Name of the audit log's deletion counter for each table subject to retention.
DELETION_COUNTERS = {
    FACT_TELEMETRY: "deleted_raw",
    AGG_HOURLY: "deleted_hourly",
    AGG_DAILY: "deleted_daily",
}
SUMMARY_MERGES = {AGG_HOURLY: merges.merge_hourly, AGG_DAILY: merges.merge_daily}


class UnstorableReadings(ValueError):
    """Raised in strict mode when a reading violates a warehouse constraint."""


class LoadFailed(RuntimeError):
    """Raised when a load aborts, leaving the tables unchanged. See ``__cause__`` for the error."""


def write_stations(draft: Draft, seen: DataFrame) -> None:
    """Upsert the stations in ``seen``, which must have one row per station with ``updated_at``."""
    draft.write(DIM_STATION, merges.upsert_stations(draft.read(DIM_STATION), seen))


def write_readings(
    draft: Draft, inserted: DataFrame, as_of: datetime, policy: Policy
) -> None:
    """Insert new readings and expire old ones without rewriting unaffected day partitions."""
    new_readings = inserted.select(FACT_TELEMETRY.columns)
    expire(draft, FACT_TELEMETRY, as_of, policy, after=new_readings.unionByName)


def write_summaries(
    draft: Draft,
    table: Table,
    recomputed: DataFrame,
    run_times: list[datetime],
    policy: Policy,
    days: Collection[date] | None = None,
) -> None:
    """Merge the summaries recomputed by the runs at ``run_times`` and expire old ones.

    If ``days`` lists the dates they cover, only partitions that change are rewritten.
    """
    merge = partial(
        SUMMARY_MERGES[table], recomputed=recomputed, as_of=run_times[0], policy=policy
    )
    if days is None:
        since = first_recomputed_day(table, run_times[0], policy)
        expire(draft, table, run_times[-1], policy, after=merge, since=since)
    elif expired_rows(draft.base, table, run_times[-1], policy).isEmpty():
        rewrite_partitions(draft, table, merge, days=days)
    else:
        expire(draft, table, run_times[-1], policy, after=merge, days=days)


def build_log_writes(
    draft: Draft, appended: dict[Table, DataFrame], as_of: datetime, policy: Policy
) -> list[Callable[[], None]]:
    """Return callables that append to the log tables and apply retention to non-permanent ones."""
    cutoff_date = (to_utc(as_of) - policy.report_retention).date()
    return [
        partial(
            extend_log,
            draft,
            table,
            df,
            date.min if table.is_permanent else cutoff_date,
        )
        for table, df in appended.items()
    ]


def write_audit(
    draft: Draft, runs: DataFrame, status: str = SUCCESS, notes: Column | None = None
) -> None:
    """Append ``runs`` to the audit log.

    Each row needs a 1-based ``run`` number, ``as_of``, the counters and, unless ``notes`` is given,
    the deletion counts.
    """
    existing_runs = draft.read(ETL_RUN)
    counter_names = DELETION_COUNTERS.values()
    deletion_notes = F.format_string(
        " ".join(f"{name}=%d" for name in counter_names), *counter_names
    )
    new_runs = runs.select(
        (
            F.zeroifnull(existing_runs.agg(F.max("run_id")).scalar()) + F.col("run")
        ).alias("run_id"),
        F.col("as_of").alias("started_at"),
        F.col("as_of").alias("finished_at"),
        F.lit(status).alias("status"),
        *COUNTERS,
        (deletion_notes if notes is None else notes).alias("notes"),
    )
    draft.write(ETL_RUN, existing_runs.unionByName(new_runs).hint("rebalance"))


def write_failure(draft: Draft, as_of: datetime, reason: str) -> None:
    """Record a failed run in the audit log with null counters."""
    null_counters = {name: F.lit(None) for name in COUNTERS}
    run = (
        draft.spark.range(1, 2)
        .toDF("run")
        .withColumns({"as_of": to_timestamp_column(as_of), **null_counters})
    )
    write_audit(draft, run, FAILED, F.lit(reason))


@contextmanager
def logging_failure(store: Store, as_of: datetime) -> Iterator[None]:
    """Record any exception in the audit log, then re-raise it as ``LoadFailed``."""
    try:
        yield
    except Exception as error:
        try:
            draft = Store(store.spark, store.root).draft()
            write_failure(draft, as_of, f"load stopped: {type(error).__name__}")
            draft.commit()
        except Exception:
            log.exception("The failed run at %s could not be logged", as_of)
        raise LoadFailed(f"The load at {as_of} changed nothing") from error


def last_run(store: Store) -> DataFrame:
    """Return the latest row of the audit log."""
    return store.read(ETL_RUN).orderBy(F.desc("run_id")).limit(1)


class Load:
    """An atomic load in three steps: ``write_facts``, ``write_derived`` and ``commit``.

    Writes are not visible to readers until the commit, so a run that fails at any step can be
    safely retried.

    Args:
        queue: Valid readings with their ``batch_id`` and ``arrival_id``. May contain duplicates.
        appended: Rows to append to other tables, such as the quarantine, in the same commit.
    """

    def __init__(
        self,
        store: Store,
        queue: DataFrame,
        as_of: datetime,
        policy: Policy = DEFAULT_POLICY,
        appended: dict[Table, DataFrame] | None = None,
    ):
        self.store = store
        self.as_of = as_of
        self.policy = policy
        self.draft = store.draft()
        self._queue = queue
        self._appended = appended or {}

    @classmethod
    def screened(
        cls,
        store: Store,
        queue: DataFrame,
        as_of: datetime,
        policy: Policy = DEFAULT_POLICY,
        strict: bool = False,
    ) -> "Load":
        """Validate ``queue`` and create a load. Quarantine invalid rows, or raise if ``strict``."""
        validated = with_reject_reasons(queue, store.read(DIM_PARAMETER))
        rejected = validated.filter(F.isnotnull("reasons"))
        if strict and (example := rejected.first()):
            raise UnstorableReadings(
                f"Arrival {example.arrival_id} breaks {example.reasons}"
            )
        accepted = validated.filter(F.isnull("reasons"))
        return cls(store, accepted, as_of, policy, {QUARANTINE: rejected})

    def run(self) -> Store:
        """Run all writes concurrently and commit. Failures are recorded in the audit log."""
        try:
            with logging_failure(self.store, self.as_of):
                run_concurrently(
                    self.store.spark, *self._fact_writes(), *self._derived_writes()
                )
                return self.commit()
        finally:
            if "_reach" in vars(self):
                self._reach.release()

    def write_facts(self) -> None:
        """Write the stations, the readings and the ``appended`` rows."""
        run_concurrently(self.store.spark, *self._fact_writes())

    def write_derived(self) -> None:
        """Write the snapshot, both summaries and the audit row."""
        run_concurrently(self.store.spark, *self._derived_writes())

    def commit(self) -> Store:
        """Commit all writes atomically."""
        max_id = self._checked_offers.agg(F.max("reading_id")).first()[0]
        unused_ids = (
            self._free_ids if max_id is None else range(max_id + 1, self._free_ids.stop)
        )
        self._reach.record(self.draft, unused_ids)
        self._reach.release()
        return self.draft.commit()

    @cached_property
    def _reach(self) -> Reach:
        return Reach(self.store, self._queue, self.as_of, self.policy)

    @cached_property
    def _free_ids(self) -> range:
        return self._reach.free_ids()

    @cached_property
    def _checked_offers(self) -> DataFrame:
        """Incoming readings with an ``already_stored`` flag, materialized for reuse across tables."""
        conflict_candidates = merges.get_conflict_candidates(
            self._reach.readings, self._queue
        )
        flagged = merges.flag_stored(
            dedupe_across_batches(self._queue), conflict_candidates
        )
        with_ids = merges.assign_ids_from_range(flagged, self._free_ids)
        return materialize(
            with_ids.select(*FACT_TELEMETRY.columns, "already_stored"), "offers"
        )

    @property
    def _inserted(self) -> DataFrame:
        return self._checked_offers.filter("NOT already_stored").drop("already_stored")

    def _fact_writes(self) -> list[Callable[[], None]]:
        stations = get_latest_stations(self._queue).withColumn(
            "updated_at", to_timestamp_column(self.as_of)
        )
        to_write = (
            self._reach.readings.filter("refiled")
            .drop("refiled")
            .unionByName(self._inserted)
        )
        unexpired = to_write.filter(
            ~is_expired(FACT_TELEMETRY, self.as_of, self.policy)
        )
        return [
            partial(
                self.draft.write,
                FACT_TELEMETRY,
                unexpired,
                keep=self._reach.later_parts,
            ),
            partial(write_stations, self.draft, stations),
            *build_log_writes(self.draft, self._appended, self.as_of, self.policy),
        ]

    def _derived_writes(self) -> list[Callable[[], None]]:
        """Build the derived writes. Retention applies last, so they use readings this run expires."""
        as_of = self.as_of
        policy = self.policy
        inserted = self._inserted

        def refresh_summary(table: Table, aggregate: Callable[..., DataFrame]) -> None:
            readings, days = self._reach.to_recompute(table, inserted)
            recomputed = aggregate(readings, as_of, policy)
            write_summaries(self.draft, table, recomputed, [as_of], policy, days)

        combined = self._reach.readings.drop("refiled").unionByName(inserted)
        candidates = get_snapshot_candidates(combined, as_of, policy)
        snapshot = merges.merge_latest(self.store.read(FACT_LATEST), candidates, policy)
        return [
            partial(refresh_summary, AGG_HOURLY, rollups.recent_hourly),
            partial(refresh_summary, AGG_DAILY, rollups.recent_daily),
            partial(self.draft.write, FACT_LATEST, snapshot),
            lambda: write_audit(self.draft, self._tally()),
        ]

    def _tally(self) -> DataFrame:
        """Compute the audit counters from files, because task metrics double-count on retry."""
        store = self.store
        as_of = self.as_of
        policy = self.policy
        is_new = ~F.col("already_stored")
        past_retention = is_expired(FACT_TELEMETRY, as_of, policy)
        expired = {
            table: expired_rows(store, table, as_of, policy) for table in SUMMARY_MERGES
        }
        expired[FACT_TELEMETRY] = self._reach.readings.filter(past_retention)
        deleted_counts = {
            name: expired[t].agg(F.count("*")).scalar()
            for t, name in DELETION_COUNTERS.items()
        }
        deleted_counts["deleted_raw"] += F.col("expired_on_arrival")
        counts = self._checked_offers.agg(
            F.count("*").alias("rows_extracted"),
            F.count_if(is_new).alias("rows_inserted"),
            F.count_distinct("site_id").alias("stations_upserted"),
            F.count_if(is_new & past_retention).alias("expired_on_arrival"),
        )
        return counts.withColumns(
            {
                "run": F.lit(1),
                "as_of": to_timestamp_column(self.as_of),
                **deleted_counts,
            }
        )
