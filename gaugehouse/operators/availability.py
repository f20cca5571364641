"""Sensor availability metrics: reporting gaps, faults, ingest latency and uptime."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugehouse.functions.measures import ACTIVE, STALE, reading_status
from gaugehouse.functions.times import (
    HOUR,
    MINUTE,
    SECOND,
    ceil_to,
    floor_to,
    to_timestamp_column,
    to_micros,
    micros_between,
    add_duration,
    timestamp_sequence,
    floor_div_duration,
)
from gaugehouse.operators.joins import HOT_KEY_THRESHOLD
from gaugehouse.operators.quantiles import histogram, levels_at_ranks
from gaugehouse.operators.sequences import (
    find_consecutive_runs,
    slice_hot_keys,
    with_lag_and_lead,
)
from gaugehouse.policy import DEFAULT_POLICY, Policy
from gaugehouse.tables import SERIES_KEY


def _slice_hot_series(readings: DataFrame, busy_rows: int) -> DataFrame:
    """Slice hot series by minute. A series has one reading per timestamp, so slice size is bounded."""
    projected = readings.select(*SERIES_KEY, "observed_at", "value")
    return slice_hot_keys(
        projected, SERIES_KEY, floor_to("observed_at", MINUTE), busy_rows
    )


def reporting_gaps(
    readings: DataFrame, as_of: datetime, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return each series' gaps longer than ``policy.stale_after``; ``gap_end`` is null if ongoing.

    Such a gap cannot fit inside a time bucket of width ``stale_after``, so only each bucket's first
    and last timestamps are shuffled and sorted.
    """
    next_observed_at = F.lead("first").over(
        Window.partitionBy(SERIES_KEY).orderBy("first")
    )
    gap_micros = micros_between(
        "gap_start", F.coalesce("gap_end", to_timestamp_column(as_of))
    )
    return (
        readings.filter(F.col("observed_at") <= to_timestamp_column(as_of))
        .groupBy(*SERIES_KEY, floor_to("observed_at", policy.stale_after))
        .agg(
            F.min("observed_at").alias("first"), F.max("observed_at").alias("gap_start")
        )
        .select(*SERIES_KEY, "gap_start", next_observed_at.alias("gap_end"))
        .filter(gap_micros > to_micros(policy.stale_after))
        .withColumn("gap_seconds", floor_div_duration(gap_micros, SECOND))
    )


def fault_episodes(
    readings: DataFrame, busy_rows: int = HOT_KEY_THRESHOLD
) -> DataFrame:
    """Return each run of consecutive faulty readings with its last good value and recovery time."""
    runs = find_consecutive_runs(
        _slice_hot_series(readings, busy_rows),
        SERIES_KEY,
        "observed_at",
        F.isnull("value"),
    )
    return runs.filter(F.col("first.state")).select(
        *SERIES_KEY,
        F.col("first.observed_at").alias("started_at"),
        F.col("last.observed_at").alias("ended_at"),
        F.col("length").alias("readings"),
        F.col("after.observed_at").alias("recovered_at"),
        F.col("before.value").alias("last_good_value"),
    )


def compute_uptime(
    readings: DataFrame,
    as_of: datetime,
    policy: Policy = DEFAULT_POLICY,
    busy_rows: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Compute how much of the retention period each series' latest reading was fresh and valid."""
    period = policy.raw_retention
    sliced = _slice_hot_series(readings, busy_rows)
    with_neighbors = with_lag_and_lead(sliced, SERIES_KEY, "observed_at", "observed_at")
    start = F.greatest("observed_at", to_timestamp_column(as_of, -period))
    end = F.least(
        "next",
        add_duration("observed_at", policy.stale_after),
        to_timestamp_column(as_of),
    )
    up_micros = F.when(
        F.isnotnull("value") & (start < end), micros_between(start, end)
    ).otherwise(0)
    totals = with_neighbors.groupBy(SERIES_KEY).agg(
        (F.sum(up_micros) / to_micros(SECOND)).alias("up_seconds")
    )
    return totals.withColumn("uptime", F.col("up_seconds") / period.total_seconds())


def compute_status_history(
    readings: DataFrame,
    stations: DataFrame,
    catalog: DataFrame,
    as_of: datetime,
    num_hours: int = 48,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Count active, stale and offline stations per parameter at the last ``num_hours`` hour boundaries.

    Counts are point-in-time, using only readings ingested by then. Readings are first reduced to the
    latest per series and ingestion hour, so each window partition has at most ``num_hours`` rows.
    """
    last_hour = floor_to(to_timestamp_column(as_of), HOUR)
    first_hour = add_duration(last_hour, (1 - num_hours) * HOUR)
    known_from = F.greatest(ceil_to("ingested_at", HOUR), first_hour).alias(
        "known_from"
    )
    series_window = Window.partitionBy(SERIES_KEY).orderBy("known_from")
    known_until = F.coalesce(
        add_duration(F.lead("known_from").over(series_window), -HOUR), last_hour
    )
    status = reading_status(
        F.col("value"), F.col("newest"), F.col("as_of"), policy.stale_after
    )
    status_counts = (
        readings.filter(F.col("ingested_at") <= last_hour)
        .groupBy(*SERIES_KEY, known_from)
        .agg(
            F.max("observed_at").alias("newest"),
            F.max_by("value", "observed_at").alias("value"),
        )
        .join(stations, "site_id", "left_semi")
        .select(
            "parameter",
            "known_from",
            known_until.alias("known_until"),
            F.max("newest").over(series_window).alias("newest"),
            F.max_by("value", "newest").over(series_window).alias("value"),
        )
        .withColumn(
            "as_of", F.explode(timestamp_sequence("known_from", "known_until", HOUR))
        )
        .groupBy("as_of", "parameter")
        .agg(
            F.count_if(status == ACTIVE).alias("active_stations"),
            F.count_if(status == STALE).alias("stale_stations"),
        )
    )
    hour_spine = catalog.select(
        F.explode(timestamp_sequence(first_hour, last_hour, HOUR)).alias("as_of"),
        F.col("parameter_code").alias("parameter"),
    )
    online_count = F.col("active_stations") + F.col("stale_stations")
    return (
        hour_spine.join(status_counts, ["as_of", "parameter"], "left")
        .fillna(0)
        .withColumn(
            "offline_stations", stations.agg(F.count("*")).scalar() - online_count
        )
    )


def compute_ingest_latency(
    readings: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute the exact median, 95th percentile and maximum ingest latency per station.

    Readings timestamped after their ingestion are counted separately and excluded from the latencies.
    """
    latency, count = F.col("level"), F.col("count")
    latency_histogram = histogram(
        readings,
        ["site_id"],
        F.greatest(micros_between("observed_at", "ingested_at"), F.lit(-1)),
    )
    is_stale = latency > to_micros(policy.stale_after)
    future_count = F.col("future_readings")
    valid_count = F.col("readings") - future_count

    def rank_at(percentile: int) -> Column:
        nearest_rank = F.call_function("div", valid_count * percentile + 99, F.lit(100))
        return F.when(valid_count > 0, future_count + nearest_rank)

    ranks = {
        "median_seconds": rank_at(50),
        "p95_seconds": rank_at(95),
        "max_seconds": rank_at(100),
    }
    totals = latency_histogram.groupBy("site_id").agg(
        F.sum(count).alias("readings"),
        F.sum(F.when(latency < 0, count).otherwise(0)).alias("future_readings"),
        F.sum(F.when(is_stale, count).otherwise(0)).alias("stale_on_arrival"),
    )
    percentiles = levels_at_ranks(
        latency_histogram, ["site_id"], totals.withColumns(ranks), list(ranks)
    )
    return percentiles.withColumns(
        {name: F.col(name) / to_micros(SECOND) for name in ranks}
    )
