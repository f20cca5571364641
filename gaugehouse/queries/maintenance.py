"""Individual load steps and warehouse maintenance tasks, each runnable as a standalone job."""

import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugehouse.functions.times import to_timestamp_column
from gaugehouse.operators import dedupe, merges, rollups
from gaugehouse.operators.accounting import add_up, per_table
from gaugehouse.plans import health, upkeep
from gaugehouse.plans.load import SUMMARY_MERGES
from gaugehouse.plans.serving import define_views
from gaugehouse.policy import DEFAULT_POLICY, Policy
from gaugehouse.queries.context import (
    WAREHOUSE_CLOCK,
    resolve_output_folder,
    read,
    read_storable_queue,
    create_working_copy,
)
from gaugehouse.session import literal_frame
from gaugehouse.sources.scratch import materialize
from gaugehouse.sources.store import Store
from gaugehouse.tables import (
    AGG_DAILY,
    AGG_HOURLY,
    DIM_PARAMETER,
    DIM_STATION,
    EXPIRING_TABLES,
    FACT_LATEST,
    FACT_TELEMETRY,
    STAR_SCHEMA,
    STATION_REMOVALS,
    STATION_TABLES,
    Table,
)

log = logging.getLogger(__name__)

_SEALED_POLICY = Policy(seal_summaries=True)


def init_warehouse(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Create missing tables, define the views and return the reseeded parameter catalog."""
    store = upkeep.initialize(create_working_copy(spark, data_dir, output))
    define_views(store)
    return store.read(DIM_PARAMETER)


def dedupe_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate readings per batch, keeping the last arrival, rounded to storage precision."""
    return dedupe.dedupe_with_arrival_counts(read_storable_queue(spark, data_dir))


def latest_per_series(
    spark: SparkSession, data_dir: str, *, as_of: datetime = WAREHOUSE_CLOCK
) -> DataFrame:
    """Return the latest reading per series among recently loaded readings."""
    return dedupe.get_snapshot_candidates(read(spark, data_dir, FACT_TELEMETRY), as_of)


def rollup_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all stored readings by station, parameter and UTC hour."""
    return rollups.aggregate_hourly(read(spark, data_dir, FACT_TELEMETRY))


def rollup_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all stored readings by station, parameter and local day."""
    return rollups.aggregate_daily(read(spark, data_dir, FACT_TELEMETRY))


def _replace_with_merged(store: Store, table: Table, merged: DataFrame) -> DataFrame:
    materialized = materialize(merged, "merged")
    store.replace({table: materialized})
    return materialized


def upsert_stations(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = WAREHOUSE_CLOCK,
    output: str | None = None,
) -> DataFrame:
    """Upsert staged stations into the dimension, updating name and coordinates but not region."""
    store = create_working_copy(spark, data_dir, output, DIM_STATION)
    latest_stations = dedupe.get_latest_stations(read_storable_queue(spark, data_dir))
    updates = latest_stations.withColumn("updated_at", to_timestamp_column(as_of))
    merged = merges.upsert_stations(store.read(DIM_STATION), updates)
    return _replace_with_merged(store, DIM_STATION, merged)


def append_new_readings(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Append new staged readings to a copy of the fact table and return the inserted rows."""
    store = Store(spark, resolve_output_folder(spark, output))
    draft = store.draft()
    table = FACT_TELEMETRY.unfiled
    if not store.has(table):
        draft.write(table, read(spark, data_dir, table))
    new_readings = merges.get_new_readings(
        read_storable_queue(spark, data_dir), draft.read(table)
    )
    new_parts = draft.append(table, new_readings)
    inserted = draft.commit().read_parts(table, new_parts)
    log.info("Inserted %d readings", inserted.count())
    return inserted.drop("reading_id")


def merge_latest(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = WAREHOUSE_CLOCK,
    output: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Refresh the snapshot from the recently loaded readings."""
    store = create_working_copy(spark, data_dir, output, FACT_LATEST)
    candidates = dedupe.get_snapshot_candidates(
        read(spark, data_dir, FACT_TELEMETRY), as_of, policy
    )
    merged = merges.merge_latest(store.read(FACT_LATEST), candidates, policy)
    return _replace_with_merged(store, FACT_LATEST, merged)


def merge_latest_monotonic(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = WAREHOUSE_CLOCK,
    output: str | None = None,
) -> DataFrame:
    """Refresh the snapshot without letting an out-of-order reading replace a newer one."""
    policy = Policy(monotonic_snapshot=True)
    return merge_latest(spark, data_dir, as_of=as_of, output=output, policy=policy)


def _merge_summaries(
    spark: SparkSession,
    data_dir: str,
    table: Table,
    as_of: datetime,
    output: str | None,
    policy: Policy,
) -> DataFrame:
    """Refresh and return an aggregate table, rewriting only partitions the refresh can affect."""
    recompute = {AGG_HOURLY: rollups.recent_hourly, AGG_DAILY: rollups.recent_daily}[
        table
    ]
    recomputed = recompute(read(spark, data_dir, FACT_TELEMETRY), as_of, policy)
    draft = create_working_copy(spark, data_dir, output, table).draft()
    first_day = upkeep.first_recomputed_day(table, as_of, policy)
    older_parts = [part for part in draft.parts(table) if part.last_day < first_day]
    existing = draft.read_parts(
        table, [p for p in draft.parts(table) if p.last_day >= first_day]
    )
    merged = materialize(
        SUMMARY_MERGES[table](existing, recomputed, as_of, policy), "merged"
    )
    draft.write(table, merged, keep=older_parts)
    return merged.union(
        draft.commit()
        .read_parts(table, older_parts)
        .withColumn("change", F.lit("kept"))
    )


def merge_hourly(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = WAREHOUSE_CLOCK,
    output: str | None = None,
) -> DataFrame:
    """Recompute and merge the last 48 hours, and return the full hourly table."""
    return _merge_summaries(spark, data_dir, AGG_HOURLY, as_of, output, DEFAULT_POLICY)


def merge_hourly_sealed(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = WAREHOUSE_CLOCK,
    output: str | None = None,
) -> DataFrame:
    """Merge and return recomputed hours without overwriting an aggregate from partial data."""
    merged = _merge_summaries(
        spark, data_dir, AGG_HOURLY, as_of, output, _SEALED_POLICY
    )
    return merged.filter(F.col("change") != "kept")


def merge_daily(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = WAREHOUSE_CLOCK,
    output: str | None = None,
) -> DataFrame:
    """Recompute and merge the last 40 days, and return the full daily table."""
    return _merge_summaries(spark, data_dir, AGG_DAILY, as_of, output, DEFAULT_POLICY)


def merge_daily_sealed(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = WAREHOUSE_CLOCK,
    output: str | None = None,
) -> DataFrame:
    """Merge and return recomputed days without letting late readings overwrite a finalized day."""
    merged = _merge_summaries(spark, data_dir, AGG_DAILY, as_of, output, _SEALED_POLICY)
    return merged.filter(F.col("change") != "kept")


def _count_deleted_and_kept(
    tables: Sequence[Table], count_deleted: Callable[[Table], DataFrame], after: Store
) -> DataFrame:
    """Count deleted and remaining rows per table and station.

    ``count_deleted`` must return the number of deleted rows per station in a ``count`` column.
    """
    deleted_counts = per_table(tables, count_deleted).withColumnRenamed(
        "count", "deleted_rows"
    )
    kept_rows = per_table(
        tables, lambda t: after.read(t).selectExpr("site_id", "1 AS kept_rows")
    )
    return add_up(["table_name", "site_id"], deleted_counts, kept_rows)


def apply_retention(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = WAREHOUSE_CLOCK,
    output: str | None = None,
) -> DataFrame:
    """Expire old readings and aggregates, and count deleted and remaining rows per station."""
    before = create_working_copy(spark, data_dir, output, *EXPIRING_TABLES)
    after = upkeep.apply_retention(before, as_of)

    def count_expired_rows(table: Table) -> DataFrame:
        return upkeep.expired_rows(before, table, as_of).groupBy("site_id").count()

    return _count_deleted_and_kept(EXPIRING_TABLES, count_expired_rows, after)


def cascade_station_delete(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Cascade-delete the requested stations, and report deleted and remaining counts per table."""
    before = create_working_copy(spark, data_dir, output, *STATION_TABLES)
    removals = upkeep.stations_to_remove(
        before, read(spark, data_dir, STATION_REMOVALS)
    )
    after = upkeep.remove_stations(before, removals)

    def count_deleted_rows(table: Table) -> DataFrame:
        return before.read(table).groupBy("site_id").count().join(removals, "site_id")

    row_counts = _count_deleted_and_kept(STATION_TABLES, count_deleted_rows, after)
    station_flags = {
        f"{status}_stations": (F.col(f"{status}_rows") > 0).cast("int")
        for status in ("deleted", "kept")
    }
    table_names = literal_frame(
        spark, [[t.name] for t in STATION_TABLES], "table_name string"
    )
    return add_up(
        ["table_name"],
        row_counts.drop("site_id").withColumns(station_flags),
        table_names,
    )


def purge_storage(
    spark: SparkSession, data_dir: str, *, as_of: datetime = WAREHOUSE_CLOCK
) -> DataFrame:
    """Delete stations and apply retention in a copy of the warehouse, then reclaim the storage."""

    def count_rows(store: Store, alias: str) -> DataFrame:
        return per_table(
            STAR_SCHEMA, lambda table: store.read(table).agg(F.count("*").alias(alias))
        )

    table_dfs = {table.unfiled: read(spark, data_dir, table) for table in STAR_SCHEMA}
    working_copy = Store(spark, resolve_output_folder(spark, None)).replace(table_dfs)
    removals = upkeep.stations_to_remove(
        working_copy, read(spark, data_dir, STATION_REMOVALS)
    )
    after_removal = upkeep.remove_stations(working_copy, removals)
    after_retention = upkeep.apply_retention(after_removal, as_of)
    sizes = health.disk_usage(after_retention).selectExpr(
        "table_name", "bytes AS bytes_before"
    )
    stats = add_up(
        ["table_name"],
        count_rows(working_copy, "rows_before"),
        count_rows(after_removal, "reduced"),
        sizes,
    )
    stats_before = materialize(stats, "figures")
    upkeep.purge(spark, working_copy.root)
    stats_after = health.disk_usage(after_retention, DEFAULT_POLICY)
    return add_up(
        ["table_name"],
        stats_before,
        count_rows(after_retention, "kept_rows"),
        stats_after,
    ).selectExpr(
        "table_name",
        "rows_before",
        "rows_before - reduced AS removed_rows",
        "reduced - kept_rows AS expired_rows",
        "kept_rows",
        "rows_on_disk",
        "bytes_before",
        "bytes AS bytes_after",
    )
