"""Edge-case tests for constraints, deduplication, aggregations, merges and retention."""

import math
from datetime import date, timedelta

import pytest

from gaugehouse.operators import constraints, dedupe, integrity, merges, rollups
from gaugehouse.policy import Policy
from gaugehouse.tables import (
    AGG_DAILY,
    AGG_HOURLY,
    DIM_STATION,
    FACT_LATEST,
    FACT_TELEMETRY,
    FEED_RECORDS,
    STAGED_READINGS,
    STATISTICS,
)
from tests.support import (
    NOW,
    ago,
    build_df,
    collect_column,
    collect_sorted_rows,
    build_default_catalog,
    stored,
)


def test_each_constraint_violation_is_reported_once(spark):
    boundary_row = {"latitude": -90.0, "longitude": 180.0, "value": 9_999_999.9994}
    invalid_row = {
        "arrival_id": 2,
        "latitude": math.nan,
        "value": -math.inf,
        "parameter": "x" * 51,
    }
    staged_df = build_df(
        spark,
        STAGED_READINGS,
        boundary_row | {"site_name": "🌦" * 255},
        {"value": None},
        invalid_row,
        invalid_row,
        {"parameter": None, "unit": " " * 21},
    )
    assert collect_sorted_rows(
        constraints.find_violations(staged_df, build_default_catalog(spark))
    ) == [
        (2, "latitude", "range"),
        (2, "parameter", "length"),
        (2, "parameter", "unknown_code"),
        (2, "value", "range"),
        (4, "parameter", "not_null"),
        (4, "unit", "length"),
    ]
    storable_df = constraints.filter_storable(staged_df, build_default_catalog(spark))
    assert collect_sorted_rows(storable_df, "arrival_id") == [(0,), (1,)]


def test_rejected_record_reports_first_invalid_column_and_raw_text(spark):
    rows = [
        {"lat": "91", "value": "1e9"},
        {"requested": "", "parameter": "soil"},
        {"site_id": None},
    ]
    records_df = build_df(
        spark, FEED_RECORDS, *rows, {"site_name": "", "value": "junk"}
    )
    validated_df = constraints.clean_and_validate_records(
        records_df, build_default_catalog(spark)
    )
    assert collect_sorted_rows(validated_df, "record_id", "reason", "raw_text") == [
        (0, "latitude", "91"),
        (1, "parameter", "soil"),
        (2, "site_id", None),
        (3, None, None),
    ]


def test_dedupe_keeps_last_within_batch_and_first_across_batches(spark):
    arrivals = [(2, 22.0), (1, 20.0), (1, None), (3, None)]
    staged_df = build_df(
        spark, STAGED_READINGS, *({"batch_id": b, "value": v} for b, v in arrivals)
    )
    assert collect_sorted_rows(
        dedupe.dedupe_across_batches(staged_df), "arrival_id", "value"
    ) == [(2, None)]
    counts_df = dedupe.dedupe_with_arrival_counts(staged_df.union(staged_df))
    assert collect_column(counts_df, "arrivals", by="batch_id") == [2, 1, 1]
    ignored_df = integrity.find_ignored_corrections(
        staged_df, build_df(spark, FACT_TELEMETRY)
    )
    assert collect_sorted_rows(ignored_df, "batch_id", "kept_value", "kept_from") == [
        (2, None, "staged")
    ]


def test_values_round_half_away_from_zero_using_shortest_repr(spark):
    cases = {
        0.5005: "0.501",
        -2.0005: "-2.001",
        -0.0004: "0",
        9_999_999.9994: "9999999.999",
    }
    staged_df = build_df(
        spark,
        STAGED_READINGS,
        *({"site_id": n, "value": v} for n, v in enumerate(cases)),
    )
    rounded = collect_column(
        dedupe.dedupe_across_batches(staged_df), "value", by="site_id"
    )
    assert rounded == list(map(stored, cases.values()))


def test_new_readings_exclude_existing_keys_and_get_unique_ids(spark):
    existing_df = build_df(
        spark, FACT_TELEMETRY, {"site_id": 0, "value": None, "reading_id": 500}
    )
    staged_df = build_df(
        spark, STAGED_READINGS, *({"site_id": site} for site in range(3000))
    )
    site_by_reading_id = dict(
        collect_sorted_rows(
            merges.get_new_readings(staged_df, existing_df), "reading_id", "site_id"
        )
    )
    assert sorted(site_by_reading_id.values()) == list(range(1, 3000))
    assert min(site_by_reading_id) > 500
    assert (
        merges.with_reading_ids(staged_df.repartition(7), existing_df)
        .distinct()
        .count()
        == 3000
    )


def test_new_ids_are_unique_when_existing_ids_reach_int64_limits(spark):
    existing_ids = [2**63 - 1, -(2**63), 0]
    existing_df = build_df(
        spark, FACT_TELEMETRY, *({"site_id": n, "reading_id": n} for n in existing_ids)
    )
    staged_df = build_df(spark, STAGED_READINGS, {"site_id": 1}, {"site_id": 2})
    new_ids = collect_column(
        merges.get_new_readings(staged_df, existing_df), "reading_id", by="site_id"
    )
    assert len({*new_ids, *existing_ids}) == 5


@pytest.mark.parametrize("sign", [1, -1])
def test_monthly_mean_avoids_double_rounding_with_large_sample_counts(spark, sign):
    days = [(1, "20.001", 10_000_000), (2, "20.000", 10_000_001)]
    rows = (
        {
            "day_local": date(2025, 7, day),
            "avg_value": sign * stored(mean),
            "sample_count": samples,
        }
        for day, mean, samples in days
    )
    assert collect_sorted_rows(
        rollups.aggregate_monthly(build_df(spark, AGG_DAILY, *rows)), "avg_value"
    ) == [(sign * 20,)]


def test_hourly_aggregation_rounds_once_and_keeps_all_null_hours(spark):
    just_under_half = [{"value": 0.001}] * 10_000 + [{"value": 0}] * 10_001
    negative_half = [{"site_id": 2, "value": value} for value in (-0.001, 0, None)]
    readings_df = build_df(
        spark,
        FACT_TELEMETRY,
        *just_under_half,
        *negative_half,
        {"site_id": 3, "value": None},
    )
    assert collect_sorted_rows(
        rollups.aggregate_hourly(readings_df), "site_id", "avg_value", "sample_count"
    ) == [
        (1, stored(0), 20_001),
        (2, stored(-0.001), 2),
        (3, None, 0),
    ]


def test_monthly_aggregation_weights_by_sample_count_and_picks_earliest_max_day(spark):
    days = [(31, 10, -1.001, 1), (2, 20, -1, 3), (1, 30, -1.001, 0), (30, 20, -1, 1)]
    columns = ("day_local", "avg_value", "max_value", "sample_count")
    rows = (
        dict(zip(columns, (date(2025, 1, day), *stats), strict=True))
        for day, *stats in days
    )
    monthly_df = rollups.aggregate_monthly(build_df(spark, AGG_DAILY, *rows))
    assert collect_sorted_rows(monthly_df, "days", *STATISTICS, "max_day") == [
        (3, 18, None, -1, 5, date(2025, 1, 2))
    ]


def test_station_upsert_preserves_region_on_rename(spark):
    existing_df = build_df(spark, DIM_STATION, {"site_id": 1}, {"site_id": 2})
    updates_df = build_df(
        spark, DIM_STATION, *({"site_id": s, "site_name": "New"} for s in (2, 3))
    )
    merged_df = merges.upsert_stations(existing_df, updates_df.drop("region"))
    assert collect_sorted_rows(
        merged_df, "site_id", "site_name", "region", "change"
    ) == [
        (1, "Hilltop", "North", "kept"),
        (2, "New", "North", "updated"),
        (3, "New", "Unknown", "inserted"),
    ]


@pytest.mark.parametrize(
    ("monotonic", "fate_of_older"),
    [(False, ("K", "updated")), (True, ("°C", "refused"))],
)
def test_snapshot_updates_only_when_timestamp_or_value_changes(
    spark, monotonic, fate_of_older
):
    snapshot_df = build_df(
        spark, FACT_LATEST, *({"site_id": site} for site in (1, 2, 3))
    )
    changes = {1: {}, 2: {"value": None}, 3: {"observed_at": ago(hours=1)}, 4: {}}
    updates = (
        {"site_id": site, "unit": "K"} | change for site, change in changes.items()
    )
    policy = Policy(monotonic_snapshot=monotonic)
    merged_df = merges.merge_latest(
        snapshot_df, build_df(spark, FACT_LATEST, *updates), policy
    )
    assert collect_sorted_rows(merged_df, "site_id", "unit", "change") == [
        (1, "°C", "kept"),
        (2, "K", "updated"),
        (3, *fate_of_older),
        (4, "K", "inserted"),
    ]


@pytest.mark.parametrize(
    ("seal", "fate"), [(False, (30, "replaced")), (True, (20, "sealed"))]
)
def test_partially_expired_bucket_is_overwritten_unless_sealed(spark, seal, fate):
    policy = Policy(seal_summaries=seal)
    retained_rows = (
        {"site_id": s, "observed_at": ago(hours=47.5), "value": 30} for s in (1, 2)
    )
    readings_df = build_df(spark, FACT_TELEMETRY, *retained_rows)
    existing_aggregate = {
        "avg_value": 20,
        "hour_start": ago(hours=48, minutes=20),
        "day_local": date(2025, 7, 16),
    }
    for table, recompute, merge in [
        (AGG_HOURLY, rollups.recent_hourly, merges.merge_hourly),
        (AGG_DAILY, rollups.recent_daily, merges.merge_daily),
    ]:
        merged_df = merge(
            build_df(spark, table, existing_aggregate),
            recompute(readings_df, NOW),
            NOW,
            policy,
        )
        actual = collect_sorted_rows(merged_df, "site_id", "avg_value", "change")
        assert actual == [(1, *fate), (2, 30, "inserted")]


def test_orphans_are_counted_by_row_and_by_key(spark):
    keys = [
        (1, "rainfall"),
        (10, "Rainfall"),
        (9, None),
        (9, "Rainfall"),
        (None, "rainfall"),
    ]
    staged_df = build_df(
        spark, STAGED_READINGS, *({"site_id": s, "parameter": p} for s, p in keys)
    )
    orphan_counts_df = integrity.count_orphans(
        {"q": staged_df}, build_df(spark, DIM_STATION, {}), build_default_catalog(spark)
    )
    assert collect_sorted_rows(orphan_counts_df) == [
        ("q", "parameter", 5, 2, 1, "Rainfall"),
        ("q", "site_id", 5, 3, 2, "9"),
    ]


def test_aggregate_retention_must_exceed_reading_retention():
    with pytest.raises(ValueError):
        Policy(hourly_retention=timedelta(hours=48))
