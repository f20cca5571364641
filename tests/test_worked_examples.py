"""Tests for the built-in jobs using small synthetic inputs and hand-calculated results."""

from collections.abc import Callable

import pyarrow.parquet as pq
import pytest

from gaugehouse.queries import feeds, maintenance, quality, records, weather
from gaugehouse.sources.store import Store
from gaugehouse.tables import (
    AGG_DAILY,
    FEED_RESPONSES,
    READING_KEY,
    STAGED_READINGS,
    STAR_SCHEMA,
    STATION_REMOVALS,
)
from tests.support import (
    NOW,
    ago,
    build_arrow_table,
    build_response_body,
    record,
    collect_sorted_rows,
    stored,
)

SIX_AM_UTC = ago(minutes=20)
TODAY = NOW.date()
CATALOG = [
    {"parameter_code": "temperature", "display_name": "Air", "default_unit": "K"}
]


@pytest.fixture
def run(spark, tmp_path) -> Callable:
    """Return a function that writes the given rows as input tables and runs a job on them.

    By default there is one station and one parameter, and all other tables are empty.
    """

    def run_job(job: Callable, options: dict | None = None, **overrides: list[dict]):
        rows_by_table = {"dim_station": [{}], "dim_parameter": CATALOG} | overrides
        for table in (*STAR_SCHEMA, STAGED_READINGS, FEED_RESPONSES, STATION_REMOVALS):
            arrow_table = build_arrow_table(table, *rows_by_table.get(table.name, []))
            pq.write_table(arrow_table, tmp_path / f"{table.name}.parquet")
        return job(spark, str(tmp_path), **options or {})

    return run_job


def summary(
    avg_value, min_value=None, max_value=None, samples: int = 1, **overrides
) -> dict:
    stats = {
        "avg_value": avg_value,
        "min_value": min_value,
        "max_value": max_value,
        "sample_count": samples,
    }
    return {"hour_start": SIX_AM_UTC, "day_local": TODAY} | stats | overrides


def build_sensor_readings(*readings: tuple[float, float | None]) -> list[dict]:
    """Build readings for one sensor from (minutes ago, value) pairs."""
    return [
        {"observed_at": ago(minutes=age), "value": value} for age, value in readings
    ]


def test_coverage_distinguishes_non_reporting_from_faulty_sensors(run):
    readings = [
        *build_sensor_readings((5, 1), (0, None)),
        {"site_id": 2, "value": None},
        {"site_id": 9},
    ]
    stations = [{"site_id": site_id} for site_id in (1, 2, 3)]
    coverage_df = run(
        quality.coverage_grid, dim_station=stations, fact_telemetry=readings
    )
    assert collect_sorted_rows(coverage_df.drop("parameter", "region")) == [
        (1, 2, 1, ago(minutes=5), NOW, "reporting"),
        (2, 1, 0, NOW, NOW, "faulty"),
        (3, 0, 0, None, None, "never"),
    ]


def test_regional_trend_weights_stations_equally(run):
    stations = [
        {"site_id": site_id, "region": region}
        for site_id, region in enumerate(["N", "N", "N", "n"])
    ]
    hourly_rows = [
        summary(10, 9, 11, 100),
        summary("20.001", 5),
        summary(99, samples=0),
        summary(7),
    ]
    hourly_rows = [
        row | {"site_id": site_id} for site_id, row in enumerate(hourly_rows)
    ]
    trend_df = run(
        weather.regional_hourly_trend, dim_station=stations, agg_hourly=hourly_rows
    )
    assert collect_sorted_rows(trend_df.drop("parameter", "hour_start")) == [
        ("N", 2, stored("15.001"), 5, 11, 101),
        ("n", 1, 7, None, None, 1),
    ]


def test_hottest_station_ranking_breaks_ties_by_name_then_id(run):
    station_highs = [("b", 30), ("B", 30), ("a", 30), ("z", 31), ("y", None)]
    stations = [
        {"site_id": site_id, "site_name": name}
        for site_id, (name, _) in enumerate(station_highs)
    ]
    daily_rows = [
        summary(1, 1, high, site_id=site_id)
        for site_id, (_, high) in enumerate(station_highs)
    ]
    ranked_df = run(
        weather.hottest_stations_per_day, dim_station=stations, agg_daily=daily_rows
    )
    assert collect_sorted_rows(ranked_df, "place", "site_id") == [
        (1, 3),
        (2, 2),
        (3, 0),
    ]


def test_pivots_readings_with_same_timestamp_into_one_row(run):
    other_readings = [{"parameter": "wind-speed", "value": 3}, {"parameter": "soil"}]
    pivoted_df = run(
        weather.wide_observations,
        fact_telemetry=build_sensor_readings((0, 20), (1, None)) + other_readings,
    )
    assert collect_sorted_rows(pivoted_df) == [
        (1, ago(minutes=1), *[None] * 7, 1),
        (1, NOW, None, 20, None, None, None, 3, None, 2),
    ]


def test_scorecard_counts_every_fetch_attempt(run):
    mixed_body = build_response_body(record(), 17, record(lat="north"))
    responses = [
        {"body": None},
        {"body": b"<html>"},
        {"body": mixed_body, "batch_id": 2},
    ]
    scorecard_df = run(feeds.feed_quality_scorecard, feed_responses=responses)
    assert collect_sorted_rows(scorecard_df) == [
        ("temperature", SIX_AM_UTC, 3, 2, 2, 3, 2, 6 + len(mixed_body))
    ]


def test_finds_keys_duplicated_in_staging_or_already_in_warehouse(run):
    staged_rows = [
        {"arrival_id": 9},
        {"arrival_id": 9},
        {"batch_id": 2},
        {"site_id": 2},
        {"site_id": 3},
    ]
    staged_rows += [{"site_id": None}] * 2
    duplicates_df = run(
        quality.find_duplicate_keys,
        staged_readings=staged_rows,
        fact_telemetry=[{"site_id": 2}],
    )
    assert collect_sorted_rows(duplicates_df.drop("observed_at", "parameter")) == [
        (1, 3, 2, 2, False),
        (2, 1, 1, 1, True),
    ]


def test_reconciliation_reports_first_mismatch_per_row(run):
    readings = [{"site_id": site_id} for site_id in range(4)]
    hourly_rows = [
        summary(20, 20, 20, 2),
        summary(20, 19, 20, site_id=2),
        summary(20, 20, 20, site_id=3),
    ]
    mismatches_df = run(
        quality.reconcile_hourly, fact_telemetry=readings, agg_hourly=hourly_rows
    )
    assert collect_sorted_rows(mismatches_df.drop("parameter", "hour_start")) == [
        (0, "missing", 1, 20, None, None),
        (1, "count", 1, 20, 2, 20),
        (2, "statistics", 1, 20, 1, 20),
    ]
    snapshot = [
        {"observed_at": SIX_AM_UTC},
        {"site_id": 2, "value": None},
        {"site_id": 3},
    ]
    mismatches_df = run(
        quality.reconcile_latest, fact_telemetry=readings, fact_latest=snapshot
    )
    assert collect_sorted_rows(mismatches_df, "site_id", "problem") == [
        (0, "missing"),
        (1, "behind"),
        (2, "different"),
    ]


def test_undercounted_day_is_rebuilt_from_hourly_aggregates_and_stored(
    spark, run, tmp_path
):
    hourly_rows = [
        summary(10, 8, 12, 3),
        summary(30, 30, 30, hour_start=ago(minutes=80)),
    ]
    daily_rows = [summary(30, 30, 30), summary(5, site_id=2)]
    output_dir = f"{tmp_path}/output"
    rebuilt_df = run(
        quality.rebuild_eroded_days,
        {"output": output_dir},
        agg_hourly=hourly_rows,
        agg_daily=daily_rows,
    )
    assert collect_sorted_rows(rebuilt_df) == [
        (1, "temperature", TODAY, 15, 8, 30, 4, 1)
    ]
    assert collect_sorted_rows(
        Store(spark, output_dir).read(AGG_DAILY), "site_id", "avg_value"
    ) == [(1, 15), (2, 5)]


def test_suggests_region_from_nearest_station_with_known_region(run):
    locations = [(0.0, "Unknown"), (0.1, "Near"), (-0.2, "Far"), (1.0, "Unknown")]
    stations = [
        {"site_id": site_id, "latitude": lat, "region": region}
        for site_id, (lat, region) in enumerate(locations)
    ]
    suggestions_df = run(weather.suggest_station_regions, dim_station=stations)
    assert collect_sorted_rows(suggestions_df) == [
        (0, 1, 11.119493, "Near"),
        (3, None, None, None),
    ]


def test_cascade_delete_affects_only_requested_stations_that_exist(run):
    counts_df = run(
        maintenance.cascade_station_delete,
        station_removals=[{}, {}, {"site_id": 9}],
        dim_station=[{}, {"site_id": 2}],
        fact_telemetry=[
            *build_sensor_readings((0, 1), (5, 1)),
            {"site_id": 2},
            {"site_id": 9},
        ],
        agg_hourly=[summary(1)],
    )
    assert collect_sorted_rows(counts_df) == [
        ("agg_daily", 0, 0, 0, 0),
        ("agg_hourly", 1, 0, 1, 0),
        ("dim_station", 1, 1, 1, 1),
        ("fact_latest", 0, 0, 0, 0),
        ("fact_telemetry", 2, 2, 1, 2),
    ]


def test_station_transitions_from_offline_to_active_to_stale(run):
    on_time_reading = {"observed_at": ago(minutes=230), "ingested_at": ago(minutes=200)}
    late_fault = {
        "observed_at": ago(hours=9),
        "ingested_at": ago(minutes=150),
        "value": None,
    }
    history = collect_sorted_rows(
        run(quality.status_history, fact_telemetry=[on_time_reading, late_fault])
    )
    assert [row[2:] for row in history] == [(0, 0, 1)] * 44 + [(1, 0, 0)] * 2 + [
        (0, 1, 0)
    ] * 2


def test_finds_reporting_gaps_longer_than_ninety_minutes(run):
    gaps_df = run(
        quality.reporting_gaps,
        fact_telemetry=build_sensor_readings((400, 1), (310, None), (91, 1), (-5, 1)),
    )
    assert collect_sorted_rows(gaps_df.drop("site_id", "parameter")) == [
        (ago(minutes=310), ago(minutes=91), 219 * 60),
        (ago(minutes=91), None, 91 * 60),
    ]


def test_resampling_forward_fills_until_next_reading_or_ninety_minutes(run):
    resampled_df = run(
        weather.resample_series,
        fact_telemetry=build_sensor_readings((51, 7), (20, None)),
    )
    forward_filled_rows = [(ago(minutes=20 - 15 * step), None) for step in range(7)]
    assert collect_sorted_rows(resampled_df, "grid_time", "value") == [
        (ago(minutes=50), 7),
        (ago(minutes=35), 7),
        *forward_filled_rows,
    ]


def test_consecutive_faults_form_one_episode(run):
    readings = build_sensor_readings(
        (900, 5), (800, None), (30, None), (20, 6), (0, None)
    )
    episodes_df = run(quality.fault_episodes, fact_telemetry=readings).drop(
        "site_id", "parameter"
    )
    assert collect_sorted_rows(episodes_df) == [
        (ago(minutes=800), ago(minutes=30), 2, SIX_AM_UTC, 5),
        (NOW, NOW, 1, None, 6),
    ]


def test_uptime_excludes_faulty_and_stale_periods(run):
    readings = build_sensor_readings((48 * 60 + 30, 1), (600, 1), (590, None), (2, 1))
    assert collect_sorted_rows(run(quality.series_uptime, fact_telemetry=readings)) == [
        (1, "temperature", (60 + 10 + 2) * 60, 0.025)
    ]


def test_latency_percentiles_are_not_interpolated(run):
    readings = build_sensor_readings((-1, 1), (0.5, 1), (2, None), (90, 1), (100, 1))
    assert collect_sorted_rows(
        run(quality.ingest_latency, fact_telemetry=readings)
    ) == [(1, 5, 1, 1, 120, 6000, 6000)]


def test_rain_event_ends_after_six_dry_hours(run):
    rainfall_by_hours_ago = {14: 2, 13: 2, 10: 0, 7: 1, 0: 5}
    hourly_rows = [
        summary(mm, parameter="rainfall", hour_start=ago(hours=age))
        for age, mm in rainfall_by_hours_ago.items()
    ]
    assert collect_sorted_rows(run(weather.rain_events, agg_hourly=hourly_rows)) == [
        (1, ago(hours=14), ago(hours=6), 3, 5, 2, ago(hours=14)),
        (1, NOW, ago(hours=-1), 1, 5, 5, NOW),
    ]


def test_weather_map_wraps_around_antimeridian_and_pole(run):
    coordinates = [(0.0, 180.0), (0.0, -180.0), (90.0, 0.0)]
    stations = [
        {"site_id": site_id, "latitude": lat, "longitude": lon}
        for site_id, (lat, lon) in enumerate(coordinates)
    ]
    readings = [{"site_id": site_id, "value": 10 * site_id} for site_id in range(3)]
    grid_df = run(weather.weather_map, dim_station=stations, fact_latest=readings)
    equator_rows = collect_sorted_rows(
        grid_df.filter("lat_tenths = 0"), "lon_tenths", "stations"
    )
    assert equator_rows == [
        (lon_tenths, 2) for lon_tenths in (-1800, -1799, -1798, 1798, 1799)
    ]
    assert grid_df.filter("lat_tenths = 0").first().value == pytest.approx(5)
    assert grid_df.filter("lat_tenths > 800").count() == 3 * 3600


def test_transformed_records_are_written_in_key_order(spark, small_data, tmp_path):
    records.transform_records(spark, small_data, output=str(tmp_path))
    for table_name, key_cols in (("stations", ["site_id"]), ("readings", READING_KEY)):
        files = sorted(tmp_path.glob(f"{table_name}/*/part-*.parquet"))
        tables = (pq.read_table(file, columns=key_cols) for file in files)
        rows = [list(row.values()) for table in tables for row in table.to_pylist()]
        assert rows == sorted(rows) != []
