"""Deduplicate rows by key.

These functions use aggregates rather than windows, so partial aggregation runs before the shuffle
and even a heavily skewed key sends only one row per task to its reducer.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugehouse.functions.measures import to_stored_decimal
from gaugehouse.functions.times import to_timestamp_column
from gaugehouse.policy import DEFAULT_POLICY, Policy
from gaugehouse.tables import FACT_LATEST, READING_KEY, SERIES_KEY, STATION_DETAILS

_CANDIDATE_COLUMNS = [
    "batch_id",
    *READING_KEY,
    "arrival_id",
    "value",
    "unit",
    "ingested_at",
]


def keep_last(df: DataFrame, keys: list[str], *order_by: Column | str) -> DataFrame:
    """Return the last full row per key by ``order_by``, preserving nulls in its other columns."""
    value_cols = [name for name in df.columns if name not in keys]
    sort_key = order_by[0] if len(order_by) == 1 else F.struct(*order_by)
    # Lead with a hash: Spark's sort aggregate is only fast if the first column distinguishes groups.
    grouped = df.groupBy(F.xxhash64(*keys), *keys)
    deduped = grouped.agg(F.max_by(F.struct(*value_cols), sort_key).alias("last"))
    return deduped.select(
        *(name if name in keys else f"last.{name}" for name in df.columns)
    )


def dedupe_within_batches(queue: DataFrame) -> DataFrame:
    """Keep the last arrival per batch and reading key, rounded to storage precision."""
    deduped = keep_last(
        queue.select(_CANDIDATE_COLUMNS), ["batch_id", *READING_KEY], "arrival_id"
    )
    return deduped.withColumn("value", to_stored_decimal(F.col("value")))


def dedupe_with_arrival_counts(queue: DataFrame) -> DataFrame:
    """Deduplicate like ``dedupe_within_batches`` and add ``arrivals``, counting redelivered rows once."""
    last_arrival = F.max_by(
        F.struct("arrival_id", "value", "unit", "ingested_at"), "arrival_id"
    )
    return (
        queue.select(_CANDIDATE_COLUMNS)
        .distinct()
        .groupBy(*READING_KEY, "batch_id")
        .agg(last_arrival.alias("last"), F.count("*").alias("arrivals"))
        .select("batch_id", *READING_KEY, "last.*", "arrivals")
        .withColumn("value", to_stored_decimal(F.col("value")))
    )


def dedupe_across_batches(queue: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """Keep the earliest batch's last arrival per reading key, rounded to storage precision.

    This matches loading the batches sequentially, since stored readings are immutable.
    ``within`` lists additional deduplication key columns.
    """
    batch_priority = F.bitwise_not("batch_id")
    deduped = keep_last(
        queue.select(_CANDIDATE_COLUMNS),
        [*READING_KEY, *within],
        batch_priority,
        "arrival_id",
    )
    return deduped.withColumn("value", to_stored_decimal(F.col("value")))


def get_latest_stations(queue: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """Return each station's name and coordinates from the last arrival in its latest batch."""
    stations = queue.select(
        "site_id", *STATION_DETAILS, "batch_id", "arrival_id", "ingested_at"
    )
    return keep_last(stations, ["site_id", *within], "batch_id", "arrival_id")


def get_latest_readings(readings: DataFrame) -> DataFrame:
    """Return each series' latest reading by ``observed_at``, even if its value is null."""
    # Fixed-width types use hash aggregation. Grouping by unit first leaves only about one row per
    # series for the sort aggregate that selecting a string column requires.
    latest_per_unit = readings.groupBy(*SERIES_KEY, "unit").agg(
        F.max("observed_at").alias("observed_at"),
        F.max_by("value", "observed_at").alias("value"),
        F.max_by("ingested_at", "observed_at").alias("ingested_at"),
    )
    return keep_last(
        latest_per_unit.select(FACT_LATEST.columns), SERIES_KEY, "observed_at"
    )


def get_snapshot_candidates(
    readings: DataFrame, as_of: datetime, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return each series' latest reading among those ingested within the snapshot lookback."""
    return get_latest_readings(
        readings.filter(
            F.col("ingested_at")
            >= to_timestamp_column(as_of, -policy.snapshot_lookback)
        )
    )
