"""Replay queued polls in batches, with the same result as one load per poll at a lower cost."""

from datetime import datetime
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugehouse.functions.times import (
    DAY,
    HOUR,
    MICROSECOND,
    floor_to,
    from_micros,
    local_date,
    add_duration,
    utc_midnight,
)
from gaugehouse.operators import timeline
from gaugehouse.operators.accounting import add_up
from gaugehouse.operators.dedupe import keep_last, get_latest_stations
from gaugehouse.plans import load
from gaugehouse.plans.upkeep import expired_rows, first_recomputed_day
from gaugehouse.policy import DEFAULT_POLICY, Policy
from gaugehouse.session import literal_frame, run_concurrently, union_all
from gaugehouse.sources.scratch import materialize
from gaugehouse.sources.store import Store
from gaugehouse.tables import (
    AGG_DAILY,
    AGG_HOURLY,
    ETL_RUN,
    FACT_LATEST,
    FACT_TELEMETRY,
    SERIES_KEY,
    SUCCESS,
    Table,
)

MAX_POLLS_PER_COMMIT = 96

_SAMPLE_COUNT_COLUMNS = {AGG_HOURLY: "hourly_samples", AGG_DAILY: "daily_samples"}
RUN_LOG = Table(
    "run_log",
    "as_of timestamp, rows_extracted bigint, rows_inserted bigint, stations_upserted bigint, "
    "deleted_raw bigint, raw_rows bigint, latest_rows bigint, hourly_samples bigint, "
    "daily_samples bigint",
)


class RunGroup:
    """Consecutive runs, one per run timestamp, that ``apply`` writes in a single commit."""

    def __init__(
        self, store: Store, queue: DataFrame, run_times: list[datetime], policy: Policy
    ):
        self.store = store
        self.clocks = run_times
        self.policy = policy
        self._queue = queue.filter(F.col("ingested_at").isin(run_times))

    def apply(self) -> Store:
        """Write the table state as of the last run, with an audit row for every run."""
        if len(self.clocks) == 1:
            return load.Load(self.store, self._queue, self.clocks[0], self.policy).run()
        with load.logging_failure(self.store, self.clocks[0]):
            return self._apply_together()

    def _apply_together(self) -> Store:
        store = self.store
        run_times = self.clocks
        policy = self.policy
        draft = store.draft()
        stations_per_run = get_latest_stations(self._queue, within=("ingested_at",))
        stations_per_run = stations_per_run.withColumnRenamed(
            "ingested_at", "updated_at"
        )
        latest_stations = keep_last(stations_per_run, ["site_id"], "updated_at")
        inserted = self._lives.filter("taken AND run > 0")
        snapshot = timeline.final_snapshot(self._lives, store.read(FACT_LATEST))

        def write_summaries(table: Table) -> None:
            recomputed = timeline.last_recomputed(self._stretches(table), table)
            load.write_summaries(draft, table, recomputed, run_times, policy)

        run_concurrently(
            store.spark,
            partial(draft.write, FACT_LATEST, snapshot),
            partial(write_summaries, AGG_HOURLY),
            partial(write_summaries, AGG_DAILY),
            partial(load.write_readings, draft, inserted, run_times[-1], policy),
            partial(load.write_stations, draft, latest_stations),
            lambda: load.write_audit(draft, self._tally),
        )
        return draft.commit()

    def log(self) -> DataFrame:
        """Return each run's counters and the table sizes after that run."""
        later_runs = F.explode(F.sequence("run", F.lit(len(self.clocks))))
        deltas = add_up(["run"], *self._size_changes()).filter(
            F.col("run") <= len(self.clocks)
        )
        sizes = add_up(["run"], deltas.withColumn("run", later_runs))
        return self._tally.join(sizes, "run").select(RUN_LOG.columns)

    @cached_property
    def _lives(self) -> DataFrame:
        stored = self.store.read(FACT_TELEMETRY)
        lifetimes = timeline.compute_reading_lifetimes(
            stored, self._queue, self.clocks, self.policy
        )
        return materialize(lifetimes, "lives")

    def _stretches(self, table: Table) -> DataFrame:
        bucket, until_col = {
            AGG_HOURLY: (floor_to("observed_at", HOUR), "hourly_until"),
            AGG_DAILY: (local_date("observed_at", self.policy.zone), "daily_until"),
        }[table]
        return timeline.aggregate_bucket_intervals(
            self._lives, bucket.alias(table.time_column), until_col
        )

    def _expiring(self, table: Table, metric: Column) -> DataFrame:
        """Return ``metric`` for each expiring stored aggregate and the ``run`` that deletes it."""
        policy = self.policy
        day_end = add_duration(utc_midnight("day_local"), DAY - MICROSECOND)
        retained_until = {
            AGG_HOURLY: add_duration("hour_start", policy.hourly_retention),
            AGG_DAILY: add_duration(day_end, policy.daily_retention),
        }[table]
        expired = expired_rows(self.store, table, self.clocks[-1], policy)
        with_run_counts = timeline.count_runs(
            expired, self.clocks, survived=retained_until
        )
        return with_run_counts.select((F.col("survived") + 1).alias("run"), metric)

    @cached_property
    def _tally(self) -> DataFrame:
        incoming = self._lives.filter("run > 0")
        load_counts = incoming.groupBy("run").agg(
            F.count("*").alias("rows_extracted"),
            F.count_if("taken").alias("rows_inserted"),
            F.count_distinct("site_id").alias("stations_upserted"),
        )
        deleted = self._lives.filter("taken").selectExpr(
            "deleted_by AS run", "1 AS deleted_raw"
        )
        expired = (
            self._expiring(t, F.lit(1).alias(load.DELETION_COUNTERS[t]))
            for t in _SAMPLE_COUNT_COLUMNS
        )
        counters = add_up(["run"], load_counts, deleted, *expired).filter(
            F.col("run") <= len(self.clocks)
        )
        run_time = F.element_at(F.lit(self.clocks), F.col("run"))
        return materialize(counters.withColumn("as_of", run_time), "tally")

    def _size_changes(self) -> list[DataFrame]:
        """Return DataFrames of table size deltas by ``run``."""
        store = self.store
        accepted = self._lives.filter("taken")
        baseline_run = F.lit(0).alias("run")
        existing = store.read(FACT_LATEST).select(*SERIES_KEY, baseline_run)
        series = existing.union(accepted.select(existing.columns)).groupBy(SERIES_KEY)
        deltas = [
            accepted.selectExpr("run", "1 AS raw_rows"),
            accepted.selectExpr("deleted_by AS run", "-1 AS raw_rows"),
            series.agg(F.min("run").alias("run")).selectExpr("run", "1 AS latest_rows"),
        ]
        for table, size_col in _SAMPLE_COUNT_COLUMNS.items():
            first_day = first_recomputed_day(table, self.clocks[0], self.policy)
            recent = store.read_days(table, first_day)
            deltas += [
                store.read(table).select(
                    baseline_run, F.col("sample_count").alias(size_col)
                ),
                timeline.sample_count_deltas(
                    self._stretches(table), recent, table
                ).toDF("run", size_col),
                self._expiring(table, (-F.col("sample_count")).alias(size_col)),
            ]
        return deltas


def loaded_polls(store: Store) -> DataFrame:
    """Return the ``ingested_at`` of each poll with a successful run in the audit log."""
    successful_runs = store.read(ETL_RUN).filter(F.col("status") == SUCCESS)
    return successful_runs.select(F.col("started_at").alias("ingested_at"))


def _next_poll_times(
    store: Store, queue: DataFrame, policy: Policy, limit: int
) -> list[datetime]:
    """Return the timestamps of the earliest unloaded polls that can be committed together.

    The time span is capped so that no aggregate is both recomputed and expired within the group.
    ``seal_summaries`` and ``monotonic_snapshot`` depend on each run's result, so either setting
    limits the group to a single poll.
    """
    if policy.seal_summaries or policy.monotonic_snapshot:
        limit = 1
    polls = queue.select("ingested_at").distinct()
    pending = polls.join(loaded_polls(store), "ingested_at", "left_anti")
    earliest = (
        pending.orderBy("ingested_at").select(F.unix_micros("ingested_at")).take(limit)
    )
    poll_times = [from_micros(row[0]) for row in earliest]
    max_span = min(
        policy.hourly_retention - policy.raw_retention - HOUR,
        policy.daily_retention - policy.daily_lookback - 2 * DAY,
    )
    return [
        poll_time for poll_time in poll_times if poll_time - poll_times[0] <= max_span
    ]


def catch_up(
    store: Store,
    queue: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    polls_per_commit: int = MAX_POLLS_PER_COMMIT,
) -> tuple[Store, list[RunGroup]]:
    """Load each pending poll of validated readings as its own run, as of its ``ingested_at``.

    This is idempotent: the audit log tracks loaded polls and is updated in the same commit as the
    tables.
    """
    run_groups = []
    while run_times := _next_poll_times(store, queue, policy, polls_per_commit):
        run_groups.append(RunGroup(store, queue, run_times, policy))
        store = run_groups[-1].apply()
    return store, run_groups


def build_run_log(store: Store, run_groups: list[RunGroup]) -> DataFrame:
    """Build the ``RUN_LOG`` for the runs that ``catch_up`` applied."""
    empty_df = literal_frame(store.spark, [], RUN_LOG.schema)
    return union_all([empty_df, *(group.log() for group in run_groups)])
