"""Weather and geospatial queries over the warehouse."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gaugehouse.operators import rollups, spatial, weather
from gaugehouse.plans import serving
from gaugehouse.queries.context import WAREHOUSE_CLOCK, read, read_each
from gaugehouse.sources.store import Folder
from gaugehouse.tables import (
    AGG_DAILY,
    AGG_HOURLY,
    DIM_STATION,
    FACT_LATEST,
    FACT_TELEMETRY,
)


def regional_hourly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up hourly station aggregates into one time series per region and parameter."""
    return rollups.regional_trend(*read_each(spark, data_dir, AGG_HOURLY, DIM_STATION))


def monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up daily aggregates by month, including the date of each monthly maximum."""
    return rollups.aggregate_monthly(read(spark, data_dir, AGG_DAILY))


def hottest_stations_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the three hottest stations per region and day."""
    return weather.rank_hottest_stations(
        *read_each(spark, data_dir, AGG_DAILY, DIM_STATION)
    )


def wide_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot readings to one row per station and timestamp, with one column per parameter."""
    return weather.pivot_readings(read(spark, data_dir, FACT_TELEMETRY))


def resample_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each series to 15-minute intervals, forward-filling a reading until it is stale."""
    return weather.resample(read(spark, data_dir, FACT_TELEMETRY))


def rolling_24h_rainfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 24-hour rainfall per station from the hourly aggregates."""
    return weather.rolling_rainfall(read(spark, data_dir, AGG_HOURLY))


def daily_wind_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the prevailing wind direction per station and local day as a circular mean."""
    return weather.prevailing_wind(read(spark, data_dir, FACT_TELEMETRY))


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily quantiles per parameter, for colour scales and plausibility limits."""
    return weather.estimate_value_quantiles(read(spark, data_dir, FACT_TELEMETRY))


def approx_reporting_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct reporting stations per parameter for each day and its trailing week."""
    return weather.estimate_reporting_stations(read(spark, data_dir, AGG_HOURLY))


def nearest_active_station(
    spark: SparkSession, data_dir: str, *, as_of: datetime = WAREHOUSE_CLOCK
) -> DataFrame:
    """Find the nearest active station within 25 km for each station with no current temperature."""
    return spatial.find_nearest_active(
        *read_each(spark, data_dir, DIM_STATION, FACT_LATEST), as_of
    )


def colocated_station_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stations transitively by distances of up to 500 m to find duplicate registrations."""
    return spatial.cluster_colocated_stations(read(spark, data_dir, DIM_STATION))


def suggest_station_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a region for each station whose region is Unknown from a neighbour within 50 km."""
    return spatial.infer_regions(read(spark, data_dir, DIM_STATION))


def rain_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each station's hourly rainfall into events with their duration, total and peak hour."""
    return weather.rain_events(read(spark, data_dir, AGG_HOURLY))


def weather_map(
    spark: SparkSession, data_dir: str, *, as_of: datetime = WAREHOUSE_CLOCK
) -> DataFrame:
    """Interpolate the latest station readings of each parameter onto a 0.1-degree grid."""
    return spatial.interpolate_to_grid(
        serving.latest_view(Folder(spark, data_dir), as_of)
    )
