"""Merges that compute each warehouse table's next state, with the action taken in ``change``.

All joins use the table's primary key, which is unique on both sides, so none can be skewed.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugehouse.catalog import MEASURES, DEFAULT_FEEDS, FaultSentinel
from gaugehouse.functions.times import (
    HOUR,
    floor_to,
    to_timestamp_column,
    local_date,
    local_midnight,
)
from gaugehouse.operators.dedupe import dedupe_across_batches
from gaugehouse.operators.joins import narrowed_to
from gaugehouse.policy import DEFAULT_POLICY, Policy
from gaugehouse.session import literal_frame
from gaugehouse.tables import (
    AGG_DAILY,
    AGG_HOURLY,
    DEFAULT_REGION,
    DIM_PARAMETER,
    DIM_STATION,
    FACT_LATEST,
    READING_KEY,
    Table,
)

_WRITE_ACTIONS = ("inserted", "updated", "replaced")
_ROW_BITS, _TASK_BITS, _ID_BLOCK_BITS = 33, 20, 48
# Number of ids that one load may consume, allowing about a quarter of a billion rows per task.
IDS_PER_LOAD = 2**_ID_BLOCK_BITS


def _merge(
    table: Table, stored: DataFrame, incoming: DataFrame, on_conflict: Column
) -> DataFrame:
    """Upsert by key. ``on_conflict`` derives a matched row's action from ``old.*`` and ``new.*``.

    For actions in ``_WRITE_ACTIONS``, every column present in ``incoming`` takes the new value.
    """
    old = stored.withColumn("present", F.lit(True)).alias("old")
    new = incoming.withColumn("present", F.lit(True)).alias("new")
    change = (
        F.when(F.isnull("old.present"), "inserted")
        .when(F.isnull("new.present"), "kept")
        .otherwise(on_conflict)
    )

    def resolve_column(name: str) -> Column:
        if name in table.key or name not in incoming.columns:
            return F.col(name)
        new_value = F.when(change.isin(*_WRITE_ACTIONS), F.col(f"new.{name}"))
        return new_value.otherwise(F.col(f"old.{name}")).alias(name)

    joined = old.join(new, list(table.key), "full")
    return joined.select(*map(resolve_column, table.columns), change.alias("change"))


def upsert_stations(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert station name, position and ``updated_at``, preserving the manually set region."""
    return _merge(DIM_STATION, stored, incoming, F.lit("updated")).fillna(
        {"region": DEFAULT_REGION}
    )


def flag_stored(df: DataFrame, stored: DataFrame) -> DataFrame:
    """Add ``already_stored``: whether the row's reading key exists in the fact table."""
    stored_keys = stored.select(*READING_KEY, F.lit(True).alias("already_stored"))
    return df.join(stored_keys, READING_KEY, "left").fillna({"already_stored": False})


def get_conflict_candidates(stored: DataFrame, staged: DataFrame) -> DataFrame:
    """Return a superset of the stored readings that share a key with a staged row.

    Filters by key, falling back to filtering by hour when ``staged`` is large.
    """
    by_key = narrowed_to(stored, staged, READING_KEY)
    if by_key is not stored:
        return by_key
    hour = floor_to("observed_at", HOUR).alias("hour")
    return narrowed_to(
        stored.select("*", hour), staged.select(hour).distinct(), ["hour"]
    ).drop("hour")


def get_new_readings(staged: DataFrame, stored: DataFrame) -> DataFrame:
    """Return deduplicated staged readings that are not yet stored, with a new ``reading_id``."""
    candidates = get_conflict_candidates(stored, staged)
    return with_reading_ids(
        dedupe_across_batches(staged).join(candidates, READING_KEY, "left_anti"), stored
    )


def find_free_id_range(stored: DataFrame) -> range:
    """Return the unused id range above all stored ids, or the widest gap if that is too small."""
    blocks = stored.groupBy(F.shiftright("reading_id", _ID_BLOCK_BITS))
    used = sorted(
        row[1:]
        for row in blocks.agg(F.min("reading_id"), F.max("reading_id")).collect()
    )
    starts = [-(2**63), *(high + 1 for _, high in used)] if used else [1]
    gaps = list(map(range, starts, [*(low for low, _ in used), 2**63 - 1]))
    if gaps[-1].stop - gaps[-1].start >= IDS_PER_LOAD:
        return gaps[-1]
    return max(gaps, key=lambda gap: gap.stop - gap.start)


def assign_ids_from_range(readings: DataFrame, id_range: range) -> DataFrame:
    """Add a unique ``reading_id`` from ``id_range``.

    The ids are nondeterministic, so write the result before reusing it.

    The partition id goes in the low bits. Interleaving ids this way needs no coordination between
    tasks and consumes the range far more slowly than giving each task a block of 2**33.
    """
    monotonic_id = F.col("reading_id")
    partition_id = F.shiftright(monotonic_id, _ROW_BITS)
    row_index = monotonic_id % 2**_ROW_BITS
    new_id = (
        F.lit(id_range.start).cast("bigint")
        + F.shiftleft(row_index, _TASK_BITS)
        + partition_id
    )
    checked_id = F.when(new_id < id_range.stop, new_id).otherwise(
        F.raise_error("No reading id is left")
    )
    numbered = readings.withColumn("reading_id", F.monotonically_increasing_id())
    return numbered.withColumn("reading_id", checked_id)


def with_reading_ids(readings: DataFrame, stored: DataFrame) -> DataFrame:
    """Add a unique ``reading_id`` that does not collide with any stored id."""
    return assign_ids_from_range(readings, find_free_id_range(stored))


def merge_latest(
    stored: DataFrame, candidates: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Upsert a series' snapshot row when the candidate has a different timestamp or value."""
    old_time = F.col("old.observed_at")
    new_time = F.col("new.observed_at")
    unchanged = (new_time == old_time) & F.col("new.value").eqNullSafe(
        F.col("old.value")
    )
    on_conflict = F.when(unchanged, "kept")
    if policy.monotonic_snapshot:
        on_conflict = on_conflict.when(new_time < old_time, "refused")
    return _merge(FACT_LATEST, stored, candidates, on_conflict.otherwise("updated"))


def _merge_summaries(
    table: Table,
    stored: DataFrame,
    recomputed: DataFrame,
    in_window: Column,
    is_sealed: Column,
) -> DataFrame:
    """Merge recomputed summaries. Stored rows not ``in_window`` bypass the join and its shuffle."""
    on_conflict = F.when(is_sealed, "sealed").otherwise("replaced")
    history = stored.filter(~in_window).withColumn("change", F.lit("kept"))
    return _merge(table, stored.filter(in_window), recomputed, on_conflict).unionByName(
        history
    )


def _is_sealed(start: Column, as_of: datetime, policy: Policy) -> Column:
    return F.lit(policy.seal_summaries) & (
        start < to_timestamp_column(as_of, -policy.raw_retention)
    )


def merge_hourly(
    stored: DataFrame,
    recomputed: DataFrame,
    as_of: datetime,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Upsert hours recomputed at or after ``as_of``. Values are overwritten, never accumulated."""
    start = F.col("hour_start")
    in_window = start >= floor_to(
        to_timestamp_column(as_of, -policy.raw_retention), HOUR
    )
    is_sealed = _is_sealed(start, as_of, policy)
    return _merge_summaries(AGG_HOURLY, stored, recomputed, in_window, is_sealed)


def merge_daily(
    stored: DataFrame,
    recomputed: DataFrame,
    as_of: datetime,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Upsert days recomputed at or after ``as_of``. Values are overwritten, never accumulated."""
    day = F.col("day_local")
    in_window = day >= local_date(
        to_timestamp_column(as_of, -policy.daily_lookback), policy.zone
    )
    is_sealed = _is_sealed(local_midnight(day, policy.zone), as_of, policy)
    return _merge_summaries(AGG_DAILY, stored, recomputed, in_window, is_sealed)


def reseed_catalog(stored: DataFrame) -> DataFrame:
    """Restore the standard measures in the catalog, leaving all other codes unchanged."""
    standard = [
        (m.code, m.display_name, m.unit, m.fault is not FaultSentinel.NEVER)
        for m in MEASURES
    ]
    seed = literal_frame(stored.sparkSession, standard, DIM_PARAMETER.schema)
    return stored.filter(~F.col("parameter_code").isin(*DEFAULT_FEEDS)).unionByName(
        seed
    )
