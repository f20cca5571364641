"""Test models against brute-force reference implementations or by accuracy on held-out data."""

import math
import random
import statistics
from collections import defaultdict
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from gaugehouse.catalog import STEADY_MEASURES
from gaugehouse.models.anomalies import find_sensor_anomalies
from gaugehouse.models.baselines import compute_clipped_baselines
from gaugehouse.models.climates import cluster_climates
from gaugehouse.models.heat_index import estimate_heat_index
from gaugehouse.models.hourly_temperature import predict_next_hour
from gaugehouse.queries import learning
from gaugehouse.sources.store import Folder
from gaugehouse.tables import (
    AGG_HOURLY,
    DIM_STATION,
    FACT_TELEMETRY,
    SERIES_KEY,
    VALUE_TYPE,
)
from tests.support import (
    NOW,
    ago,
    assert_tables_equal,
    build_df,
    collect_column,
    collect_sorted_rows,
    run_sql,
    stored,
)


def compute_reference_clipped_stats(values: list) -> tuple:
    retained, passes = list(map(Fraction, values)), 0
    while len(retained) > 1:
        mean, variance = statistics.mean(retained), statistics.variance(retained)
        inliers = [value for value in retained if (value - mean) ** 2 <= 9 * variance]
        if len(inliers) == len(retained):
            break
        retained, passes = inliers, passes + 1
    mean = pytest.approx(float(statistics.mean(retained)), rel=1e-12)
    return (
        passes,
        len(retained),
        len(values) - len(retained),
        mean,
        min(retained),
        max(retained),
    )


def median_absolute_error(pairs) -> float:
    return statistics.median(abs(float(a) - float(b)) for a, b in pairs)


def inject_outliers(df, column: str, condition):
    return df.withColumn(
        column, F.when(condition, 500).otherwise(F.col(column)).cast(VALUE_TYPE)
    )


@pytest.mark.parametrize("max_levels", [0, 3, 100])
def test_sigma_clipping_is_exact_within_and_across_tasks(spark, max_levels):
    boundary_values = [1000.1] * 17 + [1000.0, 1000.2]
    one_spike_per_pass = [0] * 30 + [-(10.0**power) for power in range(-1, 7, 2)]
    series = [
        [5],
        [7, 7],
        boundary_values,
        one_spike_per_pass,
        [9_999_999.999, -9_999_999.999],
    ]
    rows = (
        {"site_id": s, "value": v}
        for s, values in enumerate(series)
        for v in [*values, None]
    )
    actual = collect_sorted_rows(
        compute_clipped_baselines(build_df(spark, FACT_TELEMETRY, *rows), max_levels)
    )
    assert [row[2:] for row in actual] == [
        compute_reference_clipped_stats(list(map(str, v))) for v in series
    ]


def test_sigma_clipping_matches_reference_on_stored_series(spark, medium_data):
    is_steady_reading = F.col("parameter").isin(*STEADY_MEASURES) & F.isnotnull("value")
    series = defaultdict(list)
    readings_df = Folder(spark, medium_data).read(FACT_TELEMETRY)
    for site, parameter, value in collect_sorted_rows(
        readings_df.filter(is_steady_reading), *SERIES_KEY, "value"
    ):
        series[site, parameter].append(value)
    expected = [
        (*key, *compute_reference_clipped_stats(values))
        for key, values in series.items()
    ]
    assert (
        collect_sorted_rows(learning.clipped_series_baseline(spark, medium_data))
        == expected
    )


def test_heat_index_model_outperforms_median_baseline(spark, medium_data):
    examples_sql = (
        "FROM (PIVOT fact_telemetry ON replace(parameter, '-', '_') USING max(value) "
        "GROUP BY site_id, observed_at) WHERE temperature + humidity IS NOT NULL "
        f"AND observed_at {{}} '{learning.HEAT_INDEX_TRAINING_END}'"
    )
    result_df = learning.learn_heat_index(spark, medium_data)
    holdout = run_sql(
        f"SELECT {', '.join(result_df.columns[:-1])} {examples_sql.format('>=')}",
        medium_data,
    )
    assert_tables_equal(result_df.drop("predicted").toArrow(), holdout)
    training_median = run_sql(
        f"SELECT median(heat_index) {examples_sql.format('<')}", medium_data
    )[0][0].as_py()
    labelled = collect_sorted_rows(result_df.dropna(), "heat_index", "predicted")
    assert median_absolute_error(labelled) < 0.2 * median_absolute_error(
        (label, training_median) for label, _ in labelled
    )


def test_heat_index_model_does_not_leak_holdout_labels(spark, small_data):
    readings_df = Folder(spark, small_data).read(FACT_TELEMETRY)
    training_end = learning.HEAT_INDEX_TRAINING_END
    is_holdout_label = (F.col("parameter") == "heat-index") & (
        F.col("observed_at") >= training_end
    )
    original, perturbed = (
        np.array(
            collect_sorted_rows(estimate_heat_index(df, training_end), "predicted")
        )
        for df in (readings_df, inject_outliers(readings_df, "value", is_holdout_label))
    )
    assert np.isfinite(original).all() and np.allclose(original, perturbed)


@pytest.mark.parametrize(("examples", "estimate"), [(0, None), (1, 20.0), (3, 20.0)])
def test_heat_index_model_handles_few_or_identical_examples(spark, examples, estimate):
    rows = (
        {"observed_at": ago(hours=age), "parameter": code}
        for age in range(examples + 1)
        for code in ("temperature", "humidity", "heat-index")
    )
    predictions_df = estimate_heat_index(build_df(spark, FACT_TELEMETRY, *rows), NOW)
    assert collect_sorted_rows(predictions_df, "predicted") == [(estimate,)]


def test_heat_index_model_is_robust_when_a_third_of_labels_are_outliers(spark):
    rng, rows = random.Random(3), []
    for site in range(900):
        temperature = rng.uniform(22, 36)
        humidity = rng.uniform(50, 100)
        is_outlier = site < 800 and site % 3 == 0
        label = (
            999.9 if is_outlier else temperature + (temperature - 20) * humidity / 200
        )
        values = {"temperature": temperature, "humidity": humidity, "heat-index": label}
        base_row = {"site_id": site, "observed_at": ago(hours=site < 800)}
        rows += [
            base_row | {"parameter": code, "value": value}
            for code, value in values.items()
        ]
    predictions_df = estimate_heat_index(build_df(spark, FACT_TELEMETRY, *rows), NOW)
    assert (
        median_absolute_error(
            collect_sorted_rows(predictions_df, "heat_index", "predicted")
        )
        < 0.05
    )


def test_large_hourly_change_is_learned_without_clipping(spark):
    rows = (
        {"hour_start": ago(hours=age), "avg_value": 50 * (age == 24)}
        for age in (25, 24, 1, 0)
    )
    assert collect_sorted_rows(
        predict_next_hour(build_df(spark, AGG_HOURLY, *rows), NOW), "predicted"
    ) == [(50,)]


def test_hourly_prediction_outperforms_persistence_baseline(spark, medium_data):
    result_df = learning.predict_hourly_temperature(spark, medium_data)
    expected_pairs = run_sql(
        "SELECT site_id, a.hour_start, a.avg_value AS actual, b.avg_value AS previous "
        "FROM agg_hourly a JOIN agg_hourly b USING (site_id, parameter) "
        "WHERE parameter = 'temperature' AND b.hour_start = a.hour_start - INTERVAL 1 HOUR "
        f"AND a.hour_start >= '{learning.TEMPERATURE_TRAINING_END}' AND actual + previous NOTNULL",
        medium_data,
    )
    assert_tables_equal(result_df.drop("predicted").toArrow(), expected_pairs)
    errors = [
        median_absolute_error(collect_sorted_rows(result_df, "actual", column))
        for column in ("predicted", "previous")
    ]
    assert errors[0] < 0.6 * errors[1]


def test_hourly_prediction_does_not_leak_future_data(spark, small_data):
    hourly_df = Folder(spark, small_data).read(AGG_HOURLY)
    training_end = learning.TEMPERATURE_TRAINING_END
    hour = F.col("hour_start")
    original, perturbed = (
        collect_sorted_rows(
            predict_next_hour(df, training_end).filter(hour <= ago(days=5, minutes=20)),
            "predicted",
        )
        for df in (
            hourly_df,
            inject_outliers(hourly_df, "avg_value", hour >= ago(days=5, minutes=20)),
        )
    )
    assert original == perturbed != []
    untrained_df = predict_next_hour(hourly_df, ago(days=900))
    assert untrained_df.filter("predicted != double(previous)").isEmpty()


def test_unseen_station_falls_back_to_network_median_change(spark):
    training = [(1, 20, 21), (2, 10, 11), (3, 20, 999.9)]
    hourly_values = [
        (site, age, v)
        for site, *pair in training
        for age, v in zip((25, 24), pair, strict=True)
    ]
    hourly_values += [
        (9, 1, 5),
        (9, 0, 30),
        (9, -1, 7),
        (9, -3, 8),
        (8, 1, None),
        (8, 0, 4),
    ]
    rows = (
        {"site_id": s, "hour_start": ago(hours=age), "avg_value": v}
        for s, age, v in hourly_values
    )
    predictions_df = predict_next_hour(build_df(spark, AGG_HOURLY, *rows), NOW)
    assert collect_sorted_rows(predictions_df, "site_id", "previous", "predicted") == [
        (9, 5, 6),
        (9, 30, 30),
    ]


def test_climate_clusters_are_compact_ordered_and_deterministic(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    result_df = learning.cluster_station_climates(spark, data_dir)
    medians = run_sql(
        "SELECT site_id, median(value::DOUBLE) FILTER (parameter = 'temperature') AS t, "
        "median(value::DOUBLE) FILTER (parameter = 'humidity') AS h "
        "FROM fact_telemetry GROUP BY 1 HAVING t + h IS NOT NULL",
        data_dir,
    )
    assert_tables_equal(
        result_df.drop("cluster").toArrow(),
        medians.rename_columns(result_df.columns[:3]),
    )
    result_array = np.array(collect_sorted_rows(result_df))
    points, labels = result_array[:, 1:3], result_array[:, 3].astype(int)
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(3)])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).all()
    assert squared_distances.min(axis=1).sum() < (points**2).sum() / 3
    assert (np.diff(centroids[:, 0]) > 0).all()
    repartitioned_df = Folder(spark, data_dir).read(FACT_TELEMETRY).repartition(5)
    assert collect_sorted_rows(
        cluster_climates(repartitioned_df)
    ) == collect_sorted_rows(result_df)


@pytest.mark.parametrize(
    ("temperatures", "classes"),
    [([9], [0]), ([30, 10, 30], [1, 0, 1]), ([3, 2, *[1] * 50], [2, 1, *[0] * 50])],
)
def test_clustering_handles_few_distinct_climates(spark, temperatures, classes):
    rows = [
        {"site_id": site, "value": value} for site, value in enumerate(temperatures)
    ]
    rows += [row | {"parameter": "humidity", "value": 80.1} for row in rows]
    clusters_df = cluster_climates(build_df(spark, FACT_TELEMETRY, *rows))
    assert collect_column(clusters_df, "cluster", by="site_id") == classes


def test_flags_injected_faults_but_not_regional_weather(spark):
    rng = random.Random(5)
    readings = []
    injected_faults = set()
    for site in range(16):
        for step in range(4 * 48):
            timestamp = ago(minutes=15 * step)
            cold_front = -9 if site < 6 and 102 <= step < 114 else 0
            value = 20 + site / 2 + 4 * math.sin(step * math.pi / 48) + cold_front
            value += rng.gauss(0, 0.2)
            if (site, step) in {(1, 30), (9, 107), (12, 0)}:
                value -= 9
                injected_faults.add((site, timestamp, "spike"))
            if site == 14 and 51 <= step < 71:
                value = 27
                injected_faults.add((site, timestamp, "stuck"))
            readings.append({"site_id": site, "observed_at": timestamp, "value": value})
            readings.append(readings[-1] | {"parameter": "humidity", "value": 100})
    stations = (
        {"site_id": site, "latitude": 10.0 if site < 6 else 15.0} for site in range(15)
    )
    anomalies_df = find_sensor_anomalies(
        build_df(spark, FACT_TELEMETRY, *readings),
        build_df(spark, AGG_HOURLY),
        build_df(spark, DIM_STATION, *stations),
    )
    assert (
        set(collect_sorted_rows(anomalies_df, "site_id", "observed_at", "anomaly"))
        == injected_faults
    )


def test_flags_rain_and_wind_faults_but_not_dry_spells_calms_or_storms(spark):
    valid_values = {
        "rainfall": [0] * 30 + [12, 45, 80, 30, 2] + [0] * 30,
        "wind-speed": [0] * 30 + [3, 11, 24, 9, 2] + [0] * 30,
        "wind-direction": [0] * 30 + [355, 5, 360, 2, 180, 358],
    }
    faults = {
        "rainfall": [999.9, 0, 0, 0, -1],
        "wind-speed": [0, 0, 0, 120, 0, 0, 0, -9],
        "wind-direction": [999, 10, *[77] * 16],
    }
    readings = [
        {"parameter": code, "observed_at": ago(minutes=15 * step), "value": value}
        for code in valid_values
        for step, value in enumerate(valid_values[code] + faults[code])
    ]
    anomalies_df = find_sensor_anomalies(
        build_df(spark, FACT_TELEMETRY, *readings),
        build_df(spark, AGG_HOURLY),
        build_df(spark, DIM_STATION),
    )
    spikes = [("spike", stored(value)) for value in (-9, -1, 120, 999, 999.9)]
    assert (
        collect_sorted_rows(anomalies_df, "anomaly", "value")
        == spikes + [("stuck", 77)] * 16
    )


def test_flags_all_out_of_range_values_with_low_overall_anomaly_rate(
    spark, medium_data
):
    anomalies_df = learning.detect_sensor_anomalies(spark, medium_data)
    anomaly_keys = set(collect_sorted_rows(anomalies_df, *FACT_TELEMETRY.key))
    readings_df = Folder(spark, medium_data).read(FACT_TELEMETRY)
    out_of_range_df = readings_df.filter(
        "parameter = 'temperature' AND value NOT BETWEEN 0 AND 60 "
        "OR parameter RLIKE 'rain|wind' AND (value < 0 OR value >= 900)"
    )
    assert (
        set()
        < set(collect_sorted_rows(out_of_range_df, *FACT_TELEMETRY.key))
        < anomaly_keys
    )
    assert len(anomaly_keys) < readings_df.count() / 100
