"""Tests for time series operators, including irregularly spaced readings and skewed keys."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from gaugehouse.operators import availability, integrity, weather
from gaugehouse.operators.sequences import slice_hot_keys, with_lag_and_lead
from gaugehouse.queries.context import read_storable_queue
from gaugehouse.queries.weather import approx_reporting_stations, approx_value_quantiles
from gaugehouse.sources.store import Folder
from gaugehouse.tables import (
    AGG_HOURLY,
    DIM_PARAMETER,
    DIM_STATION,
    FACT_TELEMETRY,
    STAGED_READINGS,
)
from tests.support import (
    NOW,
    ago,
    assert_matches_sql,
    build_df,
    collect_sorted_rows,
    run_sql,
    build_default_catalog,
    stored,
)


@pytest.fixture(scope="module")
def irregular(spark, tmp_path_factory) -> str:
    """Write readings with intervals and ingestion delays at, or a microsecond off, each threshold."""
    rng, readings = random.Random(3), []
    interval_minutes = [0.001, 0.2, 0.2, 15, 89, 90, 90, 91, 400]
    for site in range(12):
        timestamp = ago(hours=55, minutes=20)
        while timestamp < ago(hours=-3):
            jitter = timedelta(microseconds=rng.choice([-1, 0, 0, 1]))
            timestamp += timedelta(
                minutes=rng.choice(interval_minutes if site % 2 else [15, 90, 105])
            )
            delay = timedelta(minutes=rng.choice([-5, 0, 7, 90, 48 * 60, 40 * 24 * 60]))
            readings.append(
                {
                    "site_id": site,
                    "observed_at": timestamp + jitter,
                    "ingested_at": timestamp + (delay if site else -timedelta(hours=1)),
                    "value": rng.choice([None, None, 1, 2.5]) if site != 1 else None,
                }
            )
    data_dir = str(tmp_path_factory.mktemp("irregular"))
    tables = {
        FACT_TELEMETRY: build_df(spark, FACT_TELEMETRY, *readings),
        DIM_STATION: build_df(
            spark, DIM_STATION, *({"site_id": site} for site in range(1, 14))
        ),
        DIM_PARAMETER: build_default_catalog(spark),
    }
    for table, df in tables.items():
        df.write.parquet(Folder(spark, data_dir).path(table))
    return data_dir


@pytest.mark.parametrize("busy_rows", [0, 45, 10_000])
def test_hot_key_slicing_does_not_change_results(spark, irregular, busy_rows):
    readings_df = Folder(spark, irregular).read(FACT_TELEMETRY)
    episodes_df = availability.fault_episodes(readings_df, busy_rows)
    assert_matches_sql(episodes_df, "fault_episodes", irregular)
    uptime_df = availability.compute_uptime(readings_df, NOW, busy_rows=busy_rows)
    assert_matches_sql(uptime_df, "series_uptime", irregular)


def test_hot_key_is_split_across_window_partitions(spark):
    skewed_df = spark.range(90_000).select(
        "id", F.expr("IF(id % 3 = 0, -1, id % 500)").alias("key")
    )
    sliced_df = slice_hot_keys(
        skewed_df, ["key"], F.floor(F.col("id") / 900), busy_rows=1000
    )
    assert (
        sliced_df.groupBy("key", "slice").count().agg(F.max("count")).first()[0] == 300
    )
    hot_key_df = with_lag_and_lead(sliced_df, ["key"], "id", "id").filter("key = -1")
    matching_df = hot_key_df.filter(
        "position = id / 3 + 1 AND previous = id - 3 AND next = id + 3"
    )
    assert matching_df.count() == 30_000 - 2


@pytest.mark.parametrize("busy_rows", [0, 100])
def test_reverting_station_name_creates_new_version(spark, busy_rows):
    rows = (
        {"batch_id": 30_000 * n, "site_name": name, "ingested_at": ago(hours=-n)}
        for n, name in enumerate("AAAAaBBA")
    )
    history_df = integrity.build_station_history(
        build_df(spark, STAGED_READINGS, *rows), busy_rows
    )
    assert collect_sorted_rows(
        history_df, "version", "site_name", "batches", "valid_to"
    ) == [
        (1, "A", 4, ago(hours=-4)),
        (2, "a", 1, ago(hours=-5)),
        (3, "B", 2, ago(hours=-7)),
        (4, "A", 1, None),
    ]


def test_sliced_station_history_matches_sql(spark, medium_data):
    history_df = integrity.build_station_history(
        read_storable_queue(spark, medium_data), busy_rows=0
    )
    assert_matches_sql(history_df, "station_change_history", medium_data)


def test_circular_mean_wraps_at_north_and_is_null_for_opposite_bearings(spark):
    bearings = [[350, 10], [0, 360], [90, 270], [270, 361, -1, None]]
    rows = (
        {"site_id": site, "parameter": "wind-direction", "value": value}
        for site, values in enumerate(bearings)
        for value in values
    )
    wind_df = weather.prevailing_wind(build_df(spark, FACT_TELEMETRY, *rows))
    assert collect_sorted_rows(wind_df, "site_id", "direction", "sample_count") == [
        (0, 0, 2),
        (1, 0, 2),
        (2, None, 2),
        (3, 270, 1),
    ]


def test_approx_quantiles_are_within_rank_error_bound(spark, medium_data):
    exact = run_sql(
        "SELECT parameter, timezone('Asia/Manila', observed_at)::DATE, list(value ORDER BY value) "
        "FROM fact_telemetry WHERE value IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2",
        medium_data,
    )
    estimated = collect_sorted_rows(approx_value_quantiles(spark, medium_data))
    for group, row in zip(exact.to_pylist(), estimated, strict=True):
        *key, values = group.values()
        assert row[:3] == (*key, len(values))
        for quantile, estimate in zip(weather.QUANTILES.values(), row[3:], strict=True):
            ranks = (rank for rank, value in enumerate(values, 1) if value == estimate)
            assert (
                min(abs(r - quantile * len(values)) for r in ranks)
                <= len(values) / 1000 + 1
            )


def test_approx_station_counts_are_within_tolerance(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    exact = run_sql(
        "SELECT parameter, timezone('Asia/Manila', hour_start)::DATE AS day, "
        "sum(sample_count)::BIGINT AS samples, list(DISTINCT site_id) AS sites "
        "FROM agg_hourly WHERE sample_count > 0 GROUP BY 1, 2",
        data_dir,
    )
    exact_by_key = {(row["parameter"], row["day"]): row for row in exact.to_pylist()}
    estimated = collect_sorted_rows(approx_reporting_stations(spark, data_dir))
    assert [row[:3] for row in estimated] == sorted(
        (*k, v["samples"]) for k, v in exact_by_key.items()
    )
    for parameter, day, _, *estimates in estimated:
        for window_days, estimate in zip((1, 7), estimates, strict=True):
            window_rows = (
                exact_by_key.get((parameter, day - timedelta(days=n)))
                for n in range(window_days)
            )
            exact_count = len(
                {site for row in window_rows if row for site in row["sites"]}
            )
            assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_small_sample_quantiles_are_observed_values(spark):
    values = [None, -9_999_999.999, 0.001, 0.001, 9_999_999.999]
    null_humidity_row = {"parameter": "humidity", "value": None}
    readings_df = build_df(
        spark,
        FACT_TELEMETRY,
        *({"value": value} for value in values),
        null_humidity_row,
    )
    [(_, _, count, *estimates)] = collect_sorted_rows(
        weather.estimate_value_quantiles(readings_df)
    )
    assert (count, estimates) == (4, [stored(values[index]) for index in (1, 2, 4, 4)])


def test_station_is_counted_once_per_seven_day_window(spark):
    reports = [(1, 0, 1), (1, 6, 1), (2**40, 6, 2), (3, 7, 1), (4, 0, 0), (4, 3, 0)]
    rows = (
        {"site_id": s, "hour_start": ago(days=age), "sample_count": n}
        for s, age, n in reports
    )
    estimates_df = weather.estimate_reporting_stations(
        build_df(spark, AGG_HOURLY, *rows)
    )
    assert [row[2:] for row in collect_sorted_rows(estimates_df)] == [
        (1, 1, 1),
        (3, 2, 3),
        (1, 1, 2),
    ]


def test_rolling_rainfall_uses_time_range_not_row_count(spark):
    rainfall_by_age = {25: 100, 24: 10, 23: 0, 1: None, 0: 1, -30: None}
    rows = (
        {"parameter": "rainfall", "hour_start": ago(hours=age), "avg_value": amount}
        for age, amount in rainfall_by_age.items()
    )
    totals = collect_sorted_rows(
        weather.rolling_rainfall(build_df(spark, AGG_HOURLY, *rows))
    )
    assert [row[3:] for row in totals[-3:]] == [(10, 2), (1, 2), (None, 0)]
