"""Hourly and daily summaries of readings, and higher-level rollups built from them.

Every measure uses an arithmetic mean: rainfall is averaged, not summed, and bearings of 350 and
10 degrees average to 180. See ``weather.py`` for rainfall totals and circular means.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugehouse.functions.measures import rounded_mean, weighted_mean
from gaugehouse.functions.times import HOUR, floor_to, to_timestamp_column, local_date
from gaugehouse.policy import DEFAULT_POLICY, Policy
from gaugehouse.tables import SERIES_KEY


def _summarise(readings: DataFrame, bucket: Column) -> DataFrame:
    return readings.groupBy(*SERIES_KEY, bucket).agg(
        rounded_mean(F.sum("value"), F.count("value")).alias("avg_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.count("value").cast("int").alias("sample_count"),
    )


def aggregate_hourly(readings: DataFrame) -> DataFrame:
    """Aggregate per series and UTC hour. Hours with only faults get null statistics and count 0."""
    return _summarise(readings, floor_to("observed_at", HOUR).alias("hour_start"))


def aggregate_daily(readings: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Aggregate per series and local day, using raw readings rather than hourly means."""
    return _summarise(
        readings, local_date("observed_at", policy.zone).alias("day_local")
    )


def recent_hourly(
    readings: DataFrame, as_of: datetime, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Recompute the hours in the retention window; the oldest omits readings before the cutoff."""
    return aggregate_hourly(
        readings.filter(
            F.col("observed_at") >= to_timestamp_column(as_of, -policy.raw_retention)
        )
    )


def recent_daily(
    readings: DataFrame, as_of: datetime, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Recompute the days in the lookback window from the readings that are still stored."""
    recent = readings.filter(
        F.col("observed_at") >= to_timestamp_column(as_of, -policy.daily_lookback)
    )
    return aggregate_daily(recent, policy)


def _drop_empty_summaries(summaries: DataFrame) -> DataFrame:
    return summaries.filter(F.isnotnull("avg_value") & (F.col("sample_count") > 0))


def _weighted_aggregates(weight: Column) -> list[Column]:
    """Return the weighted mean, min and max expressions for combining summaries."""
    return [
        weighted_mean(F.sum(F.col("avg_value") * weight), F.sum(weight)).alias(
            "avg_value"
        ),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
    ]


def regional_trend(hourly: DataFrame, stations: DataFrame) -> DataFrame:
    """Return an hourly time series per region and measure, weighting all stations equally."""
    return (
        _drop_empty_summaries(hourly)
        .join(stations.select("site_id", "region"), "site_id")
        .groupBy("region", "parameter", "hour_start")
        .agg(
            F.count("*").alias("stations"),
            *_weighted_aggregates(F.lit(1)),
            F.sum("sample_count").alias("sample_count"),
        )
    )


def daily_from_hourly(hourly: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Roll up hourly summaries per series and local day, for days whose readings have expired."""
    sample_count = F.col("sample_count")
    return (
        _drop_empty_summaries(hourly)
        .groupBy(*SERIES_KEY, local_date("hour_start", policy.zone).alias("day_local"))
        .agg(
            *_weighted_aggregates(sample_count),
            F.sum(sample_count).alias("sample_count"),
        )
    )


def aggregate_monthly(daily: DataFrame) -> DataFrame:
    """Aggregate per series and month, weighted by sample count, with the first day of the maximum."""
    # Scale the value so that the day of the month only breaks ties, in favour of the earliest day.
    max_day_sort_key = F.col("max_value") * 100_000 - F.dayofmonth("day_local")
    return (
        _drop_empty_summaries(daily)
        .groupBy(*SERIES_KEY, F.trunc("day_local", "month").alias("month_start"))
        .agg(
            F.count("*").cast("int").alias("days"),
            *_weighted_aggregates(F.col("sample_count")),
            F.max_by("day_local", max_day_sort_key).alias("max_day"),
            F.sum("sample_count").alias("sample_count"),
        )
    )
