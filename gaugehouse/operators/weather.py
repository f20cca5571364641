"""Derived weather metrics beyond the standard hourly and daily summaries."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugehouse.catalog import DEFAULT_FEEDS
from gaugehouse.functions.times import (
    DAY,
    HOUR,
    ceil_to,
    local_date,
    to_micros,
    micros_between,
    add_duration,
    timestamp_sequence,
)
from gaugehouse.policy import DEFAULT_POLICY, Policy
from gaugehouse.tables import SERIES_KEY

QUANTILES = {"p01": 0.01, "p50": 0.5, "p95": 0.95, "p99": 0.99}
_QUANTILE_ACCURACY = 4_000
_SKETCH_BITS = 15


def pivot_readings(readings: DataFrame) -> DataFrame:
    """Pivot to one row per station and timestamp, with a column for each default parameter."""
    parameter = F.col("parameter")
    pivot_cols = (
        F.max(F.when(parameter == code, F.col("value"))).alias(code.replace("-", "_"))
        for code in DEFAULT_FEEDS
    )
    return (
        readings.filter(parameter.isin(*DEFAULT_FEEDS))
        .groupBy("site_id", "observed_at")
        .agg(*pivot_cols, F.count("*").cast("int").alias("readings"))
    )


def resample(
    readings: DataFrame,
    step: timedelta = timedelta(minutes=15),
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Resample each series to a regular time grid, forward-filling readings until they are stale.

    Only the last reading at or before each grid point can appear in the output, so the rest are
    dropped before the shuffle. A series' window size is therefore bounded by its time span, not by
    its reporting frequency.
    """
    next_due = F.lead("due").over(Window.partitionBy(SERIES_KEY).orderBy("due"))
    fill_until = F.least(
        add_duration("observed_at", policy.stale_after), add_duration(next_due, -step)
    )
    return (
        readings.groupBy(*SERIES_KEY, ceil_to("observed_at", step).alias("due"))
        .agg(
            F.max("observed_at").alias("observed_at"),
            F.max_by("value", "observed_at").alias("value"),
        )
        .withColumn("until", fill_until)
        .filter(F.col("due") <= F.col("until"))
        .withColumn("grid_time", F.explode(timestamp_sequence("due", "until", step)))
        .select(*SERIES_KEY, "grid_time", "observed_at", "value")
    )


def rolling_rainfall(hourly: DataFrame) -> DataFrame:
    """Compute the trailing 24-hour rainfall total for each station and hour."""
    trailing_24h = (
        Window.partitionBy("site_id")
        .orderBy(F.unix_micros("hour_start"))
        .rangeBetween(1 - to_micros(DAY), 0)
    )
    return hourly.filter(F.col("parameter") == "rainfall").select(
        "site_id",
        "hour_start",
        F.col("avg_value").alias("rain_1h"),
        F.sum("avg_value").over(trailing_24h).alias("rain_24h"),
        F.count("avg_value").over(trailing_24h).cast("int").alias("hours_with_data"),
    )


def rain_events(hourly: DataFrame, min_dry_gap: timedelta = 6 * HOUR) -> DataFrame:
    """Sessionize each station's wet hours into rain events separated by at least ``min_dry_gap``.

    A station has one row per hour regardless of reporting frequency, so its window fits in a task.
    """
    station_window = Window.partitionBy("site_id").orderBy("hour_start")
    gap_micros = micros_between(F.lag("hour_start").over(station_window), "hour_start")
    wet_hours = hourly.filter(
        (F.col("parameter") == "rainfall") & (F.col("avg_value") > 0)
    )
    return (
        wet_hours.withColumn(
            "event",
            F.count_if(gap_micros >= to_micros(min_dry_gap + HOUR)).over(
                station_window
            ),
        )
        .groupBy("site_id", "event")
        .agg(
            F.min("hour_start").alias("started_at"),
            add_duration(F.max("hour_start"), HOUR).alias("ended_at"),
            F.count("*").cast("int").alias("wet_hours"),
            F.sum("avg_value").alias("total_rain"),
            F.max("avg_value").alias("peak_rain"),
            F.min(F.struct(-F.col("avg_value"), "hour_start"))["hour_start"].alias(
                "peak_hour"
            ),
        )
        .drop("event")
    )


def prevailing_wind(readings: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Compute the circular mean wind direction per station and local day; null if it cancels out."""
    bearing = F.radians("value")
    east = F.col("east")
    north = F.col("north")
    steadiness = F.round(F.hypot(east, north), 9)
    direction = F.round((F.degrees(F.atan2(east, north)) + 360) % 360, 9) % 360
    return (
        readings.filter(
            (F.col("parameter") == "wind-direction") & F.col("value").between(0, 360)
        )
        .groupBy("site_id", local_date("observed_at", policy.zone).alias("day_local"))
        .agg(
            F.avg(F.sin(bearing)).alias("east"),
            F.avg(F.cos(bearing)).alias("north"),
            F.count("*").cast("int").alias("sample_count"),
        )
        .select(
            "site_id",
            "day_local",
            F.when(steadiness >= 0.001, direction).alias("direction"),
            steadiness.alias("steadiness"),
            "sample_count",
        )
    )


def rank_hottest_stations(
    daily: DataFrame, stations: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` hottest stations per region and day.

    Spark pushes the rank limit below the shuffle, so only the top candidates are shuffled.
    """
    rank_window = Window.partitionBy("day_local", "region").orderBy(
        F.desc("max_value"), "sort_name", "site_id"
    )
    return (
        daily.filter((F.col("parameter") == "temperature") & F.isnotnull("max_value"))
        .join(stations.withColumn("sort_name", F.lower("site_name")), "site_id")
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select("region", "day_local", "place", "site_id", "site_name", "max_value")
    )


def estimate_value_quantiles(
    readings: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Estimate daily ``QUANTILES`` per parameter across all stations using mergeable sketches."""
    estimates = F.percentile_approx(
        "value", list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        readings.filter(F.isnotnull("value"))
        .groupBy("parameter", local_date("observed_at", policy.zone).alias("day_local"))
        .agg(F.count("*").alias("sample_count"), estimates.alias("estimates"))
        .withColumns(
            {name: F.col("estimates")[index] for index, name in enumerate(QUANTILES)}
        )
        .drop("estimates")
    )


def estimate_reporting_stations(
    hourly: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Estimate daily and trailing 7-day distinct station counts for each parameter.

    The history is scanned once to build a HyperLogLog sketch per day. Each weekly count comes from
    the union of seven daily sketches.
    """
    is_same_day = F.col("days_later") == 0
    return (
        hourly.filter(F.col("sample_count") > 0)
        .groupBy("parameter", local_date("hour_start", policy.zone).alias("day"))
        .agg(
            F.sum("sample_count").alias("samples"),
            F.hll_sketch_agg("site_id", _SKETCH_BITS).alias("sketch"),
        )
        .withColumn("days_later", F.explode(F.lit(list(range(7)))))
        .groupBy("parameter", F.date_add("day", "days_later").alias("day_local"))
        .agg(
            F.max(F.when(is_same_day, F.col("samples"))).alias("sample_count"),
            F.max(F.when(is_same_day, F.hll_sketch_estimate("sketch"))).alias(
                "stations_day"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("stations_week"),
        )
        .filter(F.isnotnull("sample_count"))
    )
