"""Data quality checks on staged and warehouse data, and health reports for stations and loads."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gaugehouse.operators import accounting, availability, constraints, integrity, views
from gaugehouse.plans import health, upkeep
from gaugehouse.queries.context import (
    WAREHOUSE_CLOCK,
    read,
    read_each,
    read_storable_queue,
    read_conflict_candidates,
    create_working_copy,
)
from gaugehouse.sources.scratch import materialize
from gaugehouse.sources.store import Folder
from gaugehouse.tables import (
    AGG_DAILY,
    AGG_HOURLY,
    DIM_PARAMETER,
    DIM_STATION,
    ETL_RUN,
    FACT_LATEST,
    FACT_TELEMETRY,
    STAGED_READINGS,
    STATION_CHILDREN,
)


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all not-null, range, length and catalog constraint violations in staged readings."""
    return constraints.find_violations(
        *read_each(spark, data_dir, STAGED_READINGS, DIM_PARAMETER)
    )


def find_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys that would conflict if staged readings were inserted without deduplication."""
    existing = read_conflict_candidates(spark, data_dir)
    return integrity.duplicate_keys(read(spark, data_dir, STAGED_READINGS), existing)


def find_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fact, aggregate and staged rows that reference a missing station or parameter."""
    child_dfs = {
        t.name: read(spark, data_dir, t) for t in (*STATION_CHILDREN, STAGED_READINGS)
    }
    return integrity.count_orphans(
        child_dfs, *read_each(spark, data_dir, DIM_STATION, DIM_PARAMETER)
    )


def ignored_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """List corrected values that a load discards because readings are first-write-wins."""
    existing = read_conflict_candidates(spark, data_dir)
    return integrity.find_ignored_corrections(
        read_storable_queue(spark, data_dir), existing
    )


def station_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the station name and location history that the upsert overwrites."""
    return integrity.build_station_history(read_storable_queue(spark, data_dir))


def reconcile_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hourly aggregates that are missing or inconsistent with the retained readings."""
    return integrity.find_hourly_mismatches(
        *read_each(spark, data_dir, AGG_HOURLY, FACT_TELEMETRY)
    )


def reconcile_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find snapshot rows that are missing, outdated or inconsistent with the stored readings."""
    inputs = read_each(spark, data_dir, FACT_LATEST, FACT_TELEMETRY)
    return integrity.find_snapshot_mismatches(*inputs)


def rebuild_eroded_days(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Rebuild undercounted daily aggregates from the hourly table, then write and return them."""
    store = create_working_copy(spark, data_dir, output, AGG_DAILY, AGG_HOURLY)
    rebuilt = integrity.rebuild_undercounted_days(
        store.read(AGG_DAILY), store.read(AGG_HOURLY)
    )
    rebuilt = materialize(rebuilt, "days")
    upkeep.restore_days(store, rebuilt)
    return rebuilt


def health_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row health report: counts, latest observation, last successful load and size."""
    return health.health(Folder(spark, data_dir))


def capacity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row counts and storage per table, and warn when the total exceeds the budget."""
    return health.capacity(Folder(spark, data_dir))


def run_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the audit log by day, including the longest gap between successful loads."""
    return accounting.run_reliability(read(spark, data_dir, ETL_RUN))


def coverage_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report coverage for every station and parameter combination to identify missing sensors."""
    return views.coverage(
        *read_each(spark, data_dir, DIM_STATION, DIM_PARAMETER, FACT_TELEMETRY)
    )


def status_history(
    spark: SparkSession, data_dir: str, *, as_of: datetime = WAREHOUSE_CLOCK
) -> DataFrame:
    """Count active, stale and offline stations per parameter and hour over two days."""
    inputs = read_each(spark, data_dir, FACT_TELEMETRY, DIM_STATION, DIM_PARAMETER)
    return availability.compute_status_history(*inputs, as_of)


def reporting_gaps(
    spark: SparkSession, data_dir: str, *, as_of: datetime = WAREHOUSE_CLOCK
) -> DataFrame:
    """Find reporting gaps during which a series became stale, including ongoing gaps."""
    return availability.reporting_gaps(read(spark, data_dir, FACT_TELEMETRY), as_of)


def fault_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each sensor's consecutive faulty readings into episodes with their recovery times."""
    return availability.fault_episodes(read(spark, data_dir, FACT_TELEMETRY))


def series_uptime(
    spark: SparkSession, data_dir: str, *, as_of: datetime = WAREHOUSE_CLOCK
) -> DataFrame:
    """Compute the share of the last 48 hours in which each series had a fresh, valid reading."""
    return availability.compute_uptime(read(spark, data_dir, FACT_TELEMETRY), as_of)


def ingest_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ingestion latency and stale or incorrectly timestamped readings per station."""
    return availability.compute_ingest_latency(read(spark, data_dir, FACT_TELEMETRY))
