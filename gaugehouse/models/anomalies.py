"""Detect stuck values and spikes in sensor readings that otherwise look valid.

A sensor's expected value is its baseline plus the median deviation of nearby stations from their
baselines in the same hour, which accounts for time of day and passing weather. All statistics use
one aggregate per series and hour, so stations are weighted equally regardless of reporting rate.

Rain and wind are intermittent, so their dispersion is estimated from non-zero hours only, and runs
of zeros are never flagged as stuck. Bearings have no baseline: they use a circular mean and only
count as spikes when out of range.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugehouse.functions.text import map_lookup
from gaugehouse.functions.times import HOUR, floor_to, to_micros, micros_between
from gaugehouse.operators.joins import join_lookup
from gaugehouse.operators.quantiles import exact_medians
from gaugehouse.sources.scratch import materialize
from gaugehouse.tables import SERIES_KEY

SPIKE_SCORE_THRESHOLD = 8.0
MIN_STUCK_READINGS = 6
MIN_STUCK_DURATION = timedelta(hours=2)

# Lower bound on dispersion, in each measure's unit, so that a rain shower is not flagged as a spike.
_MIN_DISPERSION = {
    "rainfall": 20.0,
    "temperature": 0.75,
    "heat-index": 1.0,
    "humidity": 3.5,
    "pressure": 0.6,
    "wind-speed": 4.0,
    "wind-direction": 45.0,
}
_DEFAULT_MIN_DISPERSION = 1.0
# Physically plausible upper bounds for measures whose lower bound is zero.
_MAX_VALID_VALUE = {"rainfall": 500, "wind-speed": 150, "wind-direction": 360}
# Values that a healthy sensor can report for days in dry, calm or saturated conditions.
_IDLE_VALUE = {"rainfall": 0, "humidity": 100, "wind-speed": 0, "wind-direction": 0}
_BEARING = "wind-direction"
_GRID_CELL_DEGREES = 1.0
_MIN_STATIONS_PER_CELL = 5
_DRIFT_HALF_WINDOW = timedelta(hours=3)
# Converts a median absolute deviation to the standard deviation of a normal distribution.
_MAD_TO_SIGMA = 1.4826

_SERIES_HOUR_KEY = [*SERIES_KEY, "hour_start"]


def _is_bearing() -> Column:
    return F.col("parameter") == _BEARING


def _normalized_value() -> Column:
    """Return the reading's value, normalising a bearing of 360 degrees to 0."""
    return F.when(_is_bearing() & (F.col("value") == 360), 0).otherwise(F.col("value"))


def _is_out_of_range(value: Column) -> Column:
    max_value = map_lookup(F.col("parameter"), _MAX_VALID_VALUE)
    return max_value.isNotNull() & ~value.between(0, max_value)


def _is_idle_value(value: Column) -> Column:
    return value.eqNullSafe(map_lookup(F.col("parameter"), _IDLE_VALUE))


def _aggregate_hourly(readings: DataFrame) -> DataFrame:
    """Aggregate readings by series and hour.

    ``typical`` is the mean, excluding the minimum and maximum when there are more than two
    readings. Bearings use the circular mean instead.
    """
    count = F.count("*")
    low = F.min(_normalized_value())
    high = F.max(_normalized_value())
    trimmed_mean = F.when(
        count > 2, (F.sum(_normalized_value()) - low - high) / (count - 2)
    )
    angle = F.when(
        _is_bearing() & ~_is_out_of_range(_normalized_value()), F.radians("value")
    )
    circular_mean = F.pmod(
        F.degrees(F.atan2(F.sum(F.sin(angle)), F.sum(F.cos(angle)))), 360
    )
    mean = trimmed_mean.otherwise((low + high) / 2).cast("double")
    return readings.groupBy(_SERIES_HOUR_KEY).agg(
        F.when(_is_bearing(), F.round(circular_mean, 3) % 360)
        .otherwise(mean)
        .alias("typical"),
        low.cast("double").alias("low"),
        high.cast("double").alias("high"),
        count.alias("readings"),
        F.unix_micros("hour_start").alias("clock"),
        F.min("observed_at").alias("first"),
        F.max("observed_at").alias("last"),
    )


def _compute_baselines(hourly_df: DataFrame, history: DataFrame) -> DataFrame:
    historical_df = history.select(
        *SERIES_KEY, F.col("avg_value").cast("double").alias("typical")
    )
    combined_df = (
        hourly_df.select(historical_df.columns)
        .union(historical_df)
        .filter(~_is_bearing())
    )
    return combined_df.groupBy(SERIES_KEY).agg(F.median("typical").alias("normal"))


def _with_expected_values(
    hourly_df: DataFrame, history: DataFrame, stations: DataFrame
) -> DataFrame:
    """Add ``expected``, using the network-wide deviation if a grid cell has too few stations."""
    grid_cell = F.xxhash64(
        *(
            F.rint(F.col(axis) / _GRID_CELL_DEGREES)
            for axis in ("latitude", "longitude")
        )
    )
    deviations = (
        hourly_df.join(_compute_baselines(hourly_df, history), SERIES_KEY, "left")
        .join(stations.select("site_id", grid_cell.alias("area")), "site_id", "left")
        .withColumn("departure", F.col("typical") - F.col("normal"))
    )
    deviations = materialize(deviations, "departures")

    def compute_median_deviation(
        name: str, keys: list[str], min_stations: int
    ) -> DataFrame:
        non_null_df = deviations.filter(F.isnotnull("departure"))
        medians = exact_medians(
            non_null_df, keys, F.rint(F.col("departure") * 1000).cast("bigint")
        )
        return medians.filter(F.col("count") >= min_stations).selectExpr(
            *keys, f"median / 1000 AS {name}"
        )

    adjusted_baseline = F.col("normal") + F.coalesce("nearby", "everywhere", F.lit(0.0))
    network_keys = ["parameter", "hour_start"]
    cell_keys = ["area", "parameter", "hour_start"]
    return (
        deviations.join(
            compute_median_deviation("nearby", cell_keys, _MIN_STATIONS_PER_CELL),
            cell_keys,
            "left",
        )
        .join(
            compute_median_deviation("everywhere", network_keys, 3),
            network_keys,
            "left",
        )
        .withColumn(
            "expected",
            F.when(_is_bearing(), F.col("typical")).otherwise(adjusted_baseline),
        )
    )


def _with_drift(hourly_df: DataFrame) -> DataFrame:
    """Add ``drift``: the sensor's rolling median residual, or null with fewer than three samples.

    A residual that persists for hours indicates local weather or calibration error, not a spike.
    """
    half_width = to_micros(_DRIFT_HALF_WINDOW)
    window = (
        Window.partitionBy(SERIES_KEY)
        .orderBy("clock")
        .rangeBetween(-half_width, half_width)
    )
    residuals = F.sort_array(
        F.collect_list(F.col("typical") - F.col("expected")).over(window)
    )
    median = F.get("misses", F.shiftright(F.size("misses"), 1))
    drift = F.when(F.size("misses") >= 3, median)
    return (
        hourly_df.withColumn("misses", residuals)
        .withColumn("drift", drift)
        .drop("misses")
    )


def _with_dispersion(hourly_df: DataFrame) -> DataFrame:
    """Correct ``expected`` for drift and add ``scatter``, the dispersion of the sensor's residuals.

    Dispersion is doubled for isolated hours, which have too little data to estimate drift.
    """
    abs_residual = F.when(
        ~_is_idle_value(F.col("typical")), F.abs(F.col("typical") - F.col("expected"))
    )
    robust_sigma = _MAD_TO_SIGMA * F.median(abs_residual).over(
        Window.partitionBy(SERIES_KEY)
    )
    min_sigma = F.coalesce(
        map_lookup(F.col("parameter"), _MIN_DISPERSION), F.lit(_DEFAULT_MIN_DISPERSION)
    )
    multiplier = F.when(F.isnull("drift"), 2).otherwise(1)
    corrected_df = _with_drift(hourly_df).withColumn(
        "expected", F.col("expected") + F.zeroifnull("drift")
    )
    return corrected_df.withColumn(
        "scatter", multiplier * F.greatest(robust_sigma, min_sigma)
    )


def _with_stuck_values(hourly_df: DataFrame) -> DataFrame:
    """Add ``stuck_at``: the values of long constant runs covering this hour or an adjacent one."""
    series_window = Window.partitionBy(SERIES_KEY).orderBy("clock")
    run_window = Window.partitionBy(*SERIES_KEY, "spell")
    constant = F.when(F.col("low") == F.col("high"), F.col("low"))
    continues_run = F.coalesce(
        constant == F.lag(constant).over(series_window), F.lit(False)
    )
    duration = micros_between(
        F.min("first").over(run_window), F.max("last").over(run_window)
    )
    is_long_run = (F.sum("readings").over(run_window) >= MIN_STUCK_READINGS) & (
        duration >= to_micros(MIN_STUCK_DURATION)
    )
    return (
        hourly_df.withColumn("spell", F.count_if(~continues_run).over(series_window))
        .withColumn("stuck", F.when(is_long_run & ~_is_idle_value(constant), constant))
        .withColumn(
            "stuck_at",
            F.array(*(F.lag("stuck", n).over(series_window) for n in (-1, 0, 1))),
        )
    )


def _score(value: Column) -> Column:
    abs_residual = F.abs(value - F.col("expected"))
    wrapped_residual = F.when(
        _is_bearing() & ~_is_out_of_range(value), 360 - abs_residual
    )
    return F.least(abs_residual, wrapped_residual) / F.col("scatter")


def _is_spike(value: Column) -> Column:
    return _is_out_of_range(value) | (_score(value) > SPIKE_SCORE_THRESHOLD)


def _candidate_anomaly_hours(hourly_df: DataFrame) -> DataFrame:
    """Filter to the few hours whose readings need to be checked individually."""
    has_spike = _is_spike(F.col("low")) | _is_spike(F.col("high"))
    candidates = hourly_df.filter(has_spike | F.exists("stuck_at", F.isnotnull))
    return materialize(
        candidates.select(*_SERIES_HOUR_KEY, "expected", "scatter", "stuck_at"),
        "suspects",
    )


def find_sensor_anomalies(
    readings: DataFrame, history: DataFrame, stations: DataFrame
) -> DataFrame:
    """Return anomalous readings of any measure, with ``anomaly`` set to ``stuck`` or ``spike``.

    ``score`` is the distance from ``expected`` divided by the sensor's dispersion. Both columns are
    null for a bearing whose hour has no in-range readings.
    """
    hour_start = floor_to("observed_at", HOUR).alias("hour_start")
    non_null_df = readings.filter(F.isnotnull("value")).select(
        *SERIES_KEY, hour_start, "observed_at", "value"
    )
    hourly_df = materialize(_aggregate_hourly(non_null_df), "hours")
    hourly_stats = _with_stuck_values(
        _with_dispersion(_with_expected_values(hourly_df, history, stations))
    )
    value = _normalized_value().cast("double")
    anomaly = F.when(F.array_contains("stuck_at", value), "stuck").when(
        _is_spike(value), "spike"
    )
    return (
        join_lookup(
            non_null_df, _candidate_anomaly_hours(hourly_stats), _SERIES_HOUR_KEY
        )
        .withColumn("score", _score(value))
        .select(
            *SERIES_KEY,
            "observed_at",
            "value",
            "expected",
            "score",
            anomaly.alias("anomaly"),
        )
        .filter(F.isnotnull("anomaly"))
    )
