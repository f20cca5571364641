"""Warehouse initialization and table maintenance that rewrites as few partitions as possible."""

from collections import Counter
from collections.abc import Callable, Collection, Iterable
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gaugehouse.functions.times import DAY, to_utc
from gaugehouse.operators.joins import join_lookup
from gaugehouse.operators.merges import reseed_catalog
from gaugehouse.operators.retention import cutoff_day, is_expired
from gaugehouse.policy import DEFAULT_POLICY, Policy
from gaugehouse.session import run_concurrently
from gaugehouse.sources.activity import get_session_state
from gaugehouse.sources.files import Location
from gaugehouse.sources.periods import day_of, partition_day
from gaugehouse.sources.scratch import materialize
from gaugehouse.sources.store import Draft, Folder, Part, Store
from gaugehouse.tables import (
    AGG_DAILY,
    AGG_HOURLY,
    DIM_PARAMETER,
    DIM_STATION,
    EXPIRING_TABLES,
    STAR_SCHEMA,
    STATION_TABLES,
    Table,
)

Transform = Callable[[DataFrame], DataFrame]

MAX_PARTS_PER_PERIOD = 16
# One day of loads: enough for long-running queries to finish and a downstream database to sync.
RETAINED_VERSIONS = 96


def adopt(store: Store, source: Folder, tables: Iterable[Table] = STAR_SCHEMA) -> Store:
    """Register source tables that are missing from the store in place, without copying data.

    Tables are copied into the store on first write; the source folder is never modified.
    """
    new_tables = [
        table for table in tables if source.has(table) and not store.has(table)
    ]
    if not new_tables:
        return store
    draft = store.draft()
    for table in new_tables:
        draft.set_parts(table, source.parts(table))
    return draft.commit()


def initialize(store: Store) -> Store:
    """Create any missing star schema tables and reseed the catalog. Idempotent."""
    empty_tables = {
        table: store.read(table) for table in STAR_SCHEMA if not store.has(table)
    }
    return store.replace(
        empty_tables | {DIM_PARAMETER: reseed_catalog(store.read(DIM_PARAMETER))}
    )


def open_warehouse(spark: SparkSession, root: str) -> Store:
    """Open the warehouse at ``root``, initializing it if it has no parameter catalog yet."""
    store = Store(spark, root)
    return store if store.has(DIM_PARAMETER) else initialize(store)


def first_recomputed_day(
    table: Table, as_of: datetime, policy: Policy = DEFAULT_POLICY
) -> date:
    """Return the earliest day whose aggregates a load at ``as_of`` can change, in any time zone."""
    lookback = {
        AGG_HOURLY: policy.raw_retention,
        AGG_DAILY: policy.daily_lookback + DAY,
    }
    return (to_utc(as_of) - lookback[table]).date()


def rewrite_partitions(
    draft: Draft,
    table: Table,
    transform: Transform,
    since: date | None = None,
    days: Collection[date] = (),
) -> list[Part]:
    """Apply ``transform`` to partitions that end on or after ``since`` or cover any of ``days``.

    Other partitions are neither read nor written. Returns the parts that were written.
    """
    affected, unchanged = [], []
    for part in draft.parts(table):
        is_affected = part.holds_any(days) or (since and part.last_day >= since)
        (affected if is_affected else unchanged).append(part)
    return draft.write(
        table, transform(draft.read_parts(table, affected)), keep=unchanged
    )


def expire(
    draft: Draft,
    table: Table,
    as_of: datetime,
    policy: Policy = DEFAULT_POLICY,
    after: Transform = lambda rows: rows,
    since: date | None = None,
    days: Collection[date] = (),
) -> None:
    """Apply the ``after`` transform, then delete expired rows, in one ``rewrite_partitions`` call.

    Partitions before the cutoff are dropped without being read. Only the cutoff partition and
    those selected by ``since`` or ``days`` are rewritten.
    """
    cutoff = cutoff_day(table, as_of, policy)
    draft.set_parts(
        table, [part for part in draft.parts(table) if part.last_day >= cutoff]
    )
    is_retained = ~is_expired(table, as_of, policy)
    rewrite_partitions(
        draft,
        table,
        lambda rows: after(rows).filter(is_retained),
        since,
        {cutoff, *days},
    )


def replace_rows(draft: Draft, table: Table, keys: DataFrame, rows: DataFrame) -> None:
    """Delete rows matching ``keys`` and insert ``rows``, rewriting only the affected partitions."""
    key_cols = list(table.key)
    to_delete = (
        keys
        if table.time_column in key_cols
        else draft.read(table).join(keys, key_cols, "left_semi")
    )
    day = partition_day(day_of(table))
    days = {
        row[0]
        for row in to_delete.select(day).union(rows.select(day)).distinct().collect()
    }
    rewrite_partitions(
        draft,
        table,
        lambda df: df.join(keys, key_cols, "left_anti").unionByName(rows),
        days=days,
    )


def extend_log(
    draft: Draft, table: Table, rows: DataFrame, keep_since: date = date.min
) -> None:
    """Append rows to a log table without accumulating small files.

    Partitions that end before ``keep_since`` are dropped, and those with too many parts are
    compacted.
    """
    parts = [part for part in draft.parts(table) if part.last_day >= keep_since]
    draft.set_parts(table, parts)
    part_counts = Counter(part.first_day for part in parts)
    days_to_compact = [
        day for day, count in part_counts.items() if count >= MAX_PARTS_PER_PERIOD
    ]
    rewrite_partitions(
        draft, table, rows.select(table.columns).unionByName, days=days_to_compact
    )


def expired_rows(
    store: Store, table: Table, as_of: datetime, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the rows that ``expire`` would delete."""
    candidates = store.read_days(table, last=cutoff_day(table, as_of, policy))
    return candidates.filter(is_expired(table, as_of, policy))


def _with_current_partitioning(store: Store, tables: Iterable[Table]) -> list[Table]:
    """Leave adopted tables unpartitioned so that filter-only rewrites avoid a shuffle."""
    return [
        t if all(part.is_filed for part in store.parts(t)) else t.unfiled
        for t in tables
    ]


def apply_retention(
    store: Store, as_of: datetime, policy: Policy = DEFAULT_POLICY
) -> Store:
    """Delete expired readings and aggregates in one commit. The snapshot never expires."""
    draft = store.draft()
    tables = _with_current_partitioning(store, EXPIRING_TABLES)
    run_concurrently(
        store.spark, *(partial(expire, draft, table, as_of, policy) for table in tables)
    )
    return draft.commit()


def stations_to_remove(store: Store, requests: DataFrame) -> DataFrame:
    """Return the IDs of existing stations that have a removal request."""
    existing = store.read(DIM_STATION).select("site_id")
    return materialize(
        existing.join(requests.select("site_id").distinct(), "site_id"), "removals"
    )


def remove_stations(store: Store, site_ids: DataFrame) -> Store:
    """Delete the stations and their readings, snapshot rows and aggregates in one commit."""
    return store.replace(
        {
            table: join_lookup(store.read(table), site_ids, ["site_id"], "left_anti")
            for table in _with_current_partitioning(store, STATION_TABLES)
        }
    )


def restore_days(store: Store, rebuilt: DataFrame) -> Store:
    """Upsert rebuilt daily aggregates in one commit."""
    draft = store.draft()
    daily_rows = rebuilt.select(AGG_DAILY.columns)
    replace_rows(draft, AGG_DAILY, daily_rows.select(*AGG_DAILY.key), daily_rows)
    return draft.commit()


def purge(spark: SparkSession, root: str, keep_versions: int = 1) -> None:
    """Delete folders written in this session that the last ``keep_versions`` do not reference.

    Readers of those versions are unaffected, even if the purge is interrupted. Adopted files and
    files from earlier sessions are never deleted; ``Store.unused_folders`` lists the latter.
    """
    if keep_versions < 1:
        raise ValueError("At least the current version must be kept")
    latest = Store(spark, root)
    retained = (
        Store(spark, root, version)
        for version in range(1, latest.version + 1)[-keep_versions:]
    )
    referenced_paths = {
        part.path
        for store in retained
        for parts in store.listed.values()
        for part in parts
    }
    written = get_session_state(spark).written[latest.root]
    for folder, version in list(written.items()):
        if folder not in referenced_paths and version <= latest.version:
            Location(spark, folder).remove()
            del written[folder]
