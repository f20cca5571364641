"""End-to-end jobs that load responses or staged readings into the warehouse."""

import logging
import time
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugehouse.functions.measures import ACTIVE
from gaugehouse.functions.times import to_timestamp_column, local_midnight
from gaugehouse.operators.accounting import control_totals, per_table
from gaugehouse.operators.constraints import with_reject_reasons
from gaugehouse.plans.health import changes_between, series_holdings
from gaugehouse.plans.load import Load, last_run
from gaugehouse.plans.replay import catch_up, build_run_log
from gaugehouse.plans.scheduled import ScheduledRunResult, run_scheduled_load
from gaugehouse.plans.serving import define_views, latest_view
from gaugehouse.policy import DEFAULT_POLICY
from gaugehouse.queries.context import (
    RESPONSES_CLOCK,
    WAREHOUSE_CLOCK,
    create_landing_zone,
    read,
    create_working_copy,
)
from gaugehouse.session import union_all
from gaugehouse.sources.landing import land_responses
from gaugehouse.sources.scratch import materialize, scratch_folder
from gaugehouse.sources.store import Store
from gaugehouse.streaming.job import POLL_INTERVAL
from gaugehouse.tables import (
    AGG_HOURLY,
    DIM_PARAMETER,
    FEED_RESPONSES,
    QUARANTINE,
    SERIES_KEY,
    STAGED_READINGS,
    STATION_CHILDREN,
    STATION_DETAILS,
    STATION_TABLES,
    Table,
)

log = logging.getLogger(__name__)

# Run times for the captured responses: after a backlog, with no new data, mid-poll and at the end.
SCHEDULE = (
    datetime(2025, 7, 18, 6, 25, tzinfo=UTC),
    datetime(2025, 7, 18, 6, 30, tzinfo=UTC),
    datetime(2025, 7, 18, 9, 5, 20, tzinfo=UTC),
    RESPONSES_CLOCK,
)


def scheduled_load(
    spark: SparkSession,
    data_dir: str,
    *,
    feed_list: str = "",
    as_of: datetime = RESPONSES_CLOCK,
    output: str | None = None,
) -> DataFrame:
    """Run the scheduled job on the responses and summarize the warehouse contents per series."""
    warehouse_dir = create_working_copy(spark, data_dir, output).root
    landing_dir = create_landing_zone(spark, data_dir, feed_list)
    outcome = run_scheduled_load(
        spark, landing_dir, warehouse_dir, feed_list, as_of, even_if_idle=True
    )
    return series_holdings(outcome.warehouse)


def _run_report(
    spark: SparkSession, outcome: ScheduledRunResult, as_of: datetime
) -> DataFrame:
    """Build a one-row report for a scheduled run, with post-run metrics from the session views."""

    def total_samples(view: str) -> Column:
        return spark.table(view).agg(F.zeroifnull(F.sum("sample_count"))).scalar()

    def count_where(df: DataFrame, condition: Column) -> Column:
        return df.agg(F.count_if(condition)).scalar()

    rows_inserted = (
        last_run(outcome.warehouse).select(F.zeroifnull("rows_inserted")).scalar()
    )
    return spark.table("vw_health").select(
        to_timestamp_column(as_of).alias("as_of"),
        F.lit(outcome.exit_code).alias("exit_code"),
        count_where(outcome.verdicts, F.col("exit_code") == 0).alias("loaded_batches"),
        count_where(outcome.verdicts, F.col("exit_code") != 0).alias("failed_batches"),
        rows_inserted.alias("rows_inserted"),
        "station_count",
        "telemetry_rows",
        "last_success_at",
        count_where(spark.table("vw_latest"), F.col("station_status") == ACTIVE).alias(
            "active_series"
        ),
        total_samples("vw_hourly").alias("hourly_samples"),
        total_samples("vw_daily").alias("daily_samples"),
    )


def load_new_batches(
    spark: SparkSession,
    data_dir: str,
    *,
    schedule: Sequence[datetime] = SCHEDULE,
    output: str | None = None,
) -> DataFrame:
    """Incrementally land and load responses at each scheduled time, returning one row per run."""
    warehouse = create_working_copy(spark, data_dir, output)
    landing_dir = scratch_folder(spark, "landing")
    pending = read(spark, data_dir, FEED_RESPONSES)
    reports = []
    as_of = schedule[0]
    define_views(warehouse, clock=lambda: to_timestamp_column(as_of))
    for as_of in schedule:
        has_arrived = F.col("fetched_at") <= to_timestamp_column(as_of)
        land_responses(pending.filter(has_arrived), landing_dir)
        pending = pending.filter(~has_arrived)
        outcome = run_scheduled_load(spark, landing_dir, warehouse.root, as_of=as_of)
        reports.append(materialize(_run_report(spark, outcome, as_of), "report"))
    return union_all(reports)


def first_load_to_latest_view(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = RESPONSES_CLOCK,
    output: str | None = None,
) -> DataFrame:
    """Load responses into an empty warehouse and return each series' latest reading and status."""
    warehouse_dir = create_working_copy(spark, data_dir, output, DIM_PARAMETER).root
    outcome = run_scheduled_load(
        spark, create_landing_zone(spark, data_dir), warehouse_dir, as_of=as_of
    )
    return latest_view(outcome.warehouse, as_of).select(
        *SERIES_KEY,
        *STATION_DETAILS,
        "region",
        "observed_at",
        "value",
        "unit",
        "station_status",
    )


def load_staged_readings(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = WAREHOUSE_CLOCK,
    output: str | None = None,
) -> DataFrame:
    """Load the staged readings in one atomic run and return its audit row."""
    store = create_working_copy(spark, data_dir, output)
    return last_run(
        Load.screened(store, read(spark, data_dir, STAGED_READINGS), as_of).run()
    )


def load_next_poll(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = WAREHOUSE_CLOCK,
    output: str | None = None,
) -> DataFrame:
    """Load the queue up to the previous poll, then load the next poll and return its changes."""
    queue = read(spark, data_dir, STAGED_READINGS)
    previous_poll_time = as_of - POLL_INTERVAL
    is_backlog = F.col("ingested_at") <= to_timestamp_column(previous_poll_time)
    versions = [create_working_copy(spark, data_dir, output)]
    for run_time, readings in (
        (previous_poll_time, queue.filter(is_backlog)),
        (as_of, queue.filter(~is_backlog)),
    ):
        start_time = time.monotonic()
        versions.append(
            Load.screened(Store(spark, versions[0].root), readings, run_time).run()
        )
        log.info("The load at %s took %.1f s", run_time, time.monotonic() - start_time)

    def get_changes(table: Table) -> DataFrame:
        time_col = F.col(table.time_column)
        row_time = (
            local_midnight(time_col, DEFAULT_POLICY.zone)
            if table.is_dated
            else time_col
        )
        return changes_between(*versions[1:], table).select(
            *SERIES_KEY,
            row_time.alias("row_time"),
            "change",
            F.col(table.value_column).alias("value"),
            *(
                (F.col(name) if name in table.columns else F.lit(None))
                .cast(data_type)
                .alias(name)
                for name, data_type in AGG_HOURLY.types.items()
                if name in ("min_value", "max_value", "sample_count")
            ),
        )

    return per_table(STATION_CHILDREN, get_changes)


def restart_interrupted_load(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = WAREHOUSE_CLOCK,
    output: str | None = None,
) -> DataFrame:
    """Simulate an interrupted load, rerun it, and return control totals for the final tables.

    The first run writes stations and readings but does not commit. The second reopens the
    warehouse, as a new process would, with no cleanup in between.
    """
    store = create_working_copy(spark, data_dir, output)
    queue = read(spark, data_dir, STAGED_READINGS)
    Load.screened(store, queue, as_of).write_facts()
    loaded = Load.screened(Store(spark, store.root), queue, as_of).run()
    totals = ("row_count", "station_count", "value_sum", "sample_sum")
    return per_table(
        STATION_TABLES, lambda t: loaded.read(t).agg(*control_totals(t, *totals))
    )


def replay_polls(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Rebuild a warehouse by replaying each queued poll at its own time; return the run log."""
    store = create_working_copy(spark, data_dir, output, DIM_PARAMETER)
    validated = with_reject_reasons(
        read(spark, data_dir, STAGED_READINGS), store.read(DIM_PARAMETER)
    )
    store = store.replace({QUARANTINE: validated.filter(F.isnotnull("reasons"))})
    return build_run_log(*catch_up(store, validated.filter(F.isnull("reasons"))))
