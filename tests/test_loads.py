"""Test end-to-end loads against a pure Python reference, and test failure recovery."""

import random
from collections import defaultdict
from datetime import timedelta
from decimal import ROUND_HALF_UP
from zoneinfo import ZoneInfo

import pytest
from gaugehouse.plans import load, upkeep
from gaugehouse.plans.load import Load, LoadFailed, UnstorableReadings
from gaugehouse.plans.replay import catch_up, build_run_log
from gaugehouse.policy import DEFAULT_POLICY, Policy
from gaugehouse.queries import sql
from gaugehouse.queries.loading import load_new_batches, load_next_poll
from gaugehouse.queries.maintenance import (
    init_warehouse,
    merge_hourly_sealed,
    purge_storage,
)
from gaugehouse.sources.store import Folder, Store
from gaugehouse.tables import (
    AGG_DAILY,
    AGG_HOURLY,
    DIM_PARAMETER,
    DIM_STATION,
    ETL_RUN,
    FACT_LATEST,
    FACT_TELEMETRY,
    QUARANTINE,
    STAGED_READINGS,
    STAR_SCHEMA,
    STATION_TABLES,
)
from tests.support import (
    NOW,
    ago,
    build_df,
    record,
    collect_sorted_rows,
    run_sql,
    build_default_catalog,
    stored,
)


class ReferenceWarehouse:
    """Reference implementation of the load rules that applies loads sequentially to dicts."""

    def __init__(self, policy: Policy):
        self.policy = policy
        self.stations = {}
        self.raw = {}
        self.latest = {}
        self.hours = {}
        self.days = {}
        self.log, self.notes = [], []

    def load(self, now, staged_rows: list[dict]) -> None:
        policy, incoming = self.policy, {}
        for row in sorted(
            staged_rows, key=lambda row: (-row["batch_id"], row["arrival_id"])
        ):
            key = row["site_id"], row["parameter"], row["observed_at"]
            incoming[key] = stored(row["value"]), row["unit"], now
        for row in sorted(
            staged_rows, key=lambda row: (row["batch_id"], row["arrival_id"])
        ):
            self.stations[row["site_id"],] = row["site_name"], now
        inserted_count = len(incoming.keys() - self.raw.keys())
        self.raw = incoming | self.raw

        recent_keys = sorted(
            k for k, row in self.raw.items() if row[2] >= now - policy.snapshot_lookback
        )
        for series, candidate in {
            key[:2]: (key[2], *self.raw[key]) for key in recent_keys
        }.items():
            if self.latest.get(series, ())[:2] != candidate[:2]:
                self.latest[series] = candidate
        zone = ZoneInfo(policy.zone)
        self.hours |= self._summarise(
            now - policy.raw_retention, lambda t: t.replace(minute=0)
        )
        self.days |= self._summarise(
            now - policy.daily_lookback, lambda t: t.astimezone(zone).date()
        )

        deleted_counts = [
            self._expire(self.raw, now - policy.raw_retention),
            self._expire(self.hours, now - policy.hourly_retention),
            self._expire(self.days, (now - policy.daily_retention).date()),
        ]
        counters = (
            len(incoming),
            inserted_count,
            len({key[0] for key in incoming}),
            deleted_counts[0],
        )
        sample_counts = (
            sum(row[3] for row in table.values()) for table in (self.hours, self.days)
        )
        self.log.append(
            (now, *counters, len(self.raw), len(self.latest), *sample_counts)
        )
        self.notes.append(
            "deleted_raw={} deleted_hourly={} deleted_daily={}".format(*deleted_counts)
        )

    def _summarise(self, since, bucket_fn) -> dict:
        buckets = defaultdict(list)
        for (*series, observed_at), (value, *_) in self.raw.items():
            if observed_at >= since:
                buckets[*series, bucket_fn(observed_at)] += (
                    [] if value is None else [value]
                )
        return {
            key: (
                (
                    (sum(v) / len(v)).quantize(stored(0), ROUND_HALF_UP),
                    min(v),
                    max(v),
                    len(v),
                )
                if v
                else (None, None, None, 0)
            )
            for key, v in buckets.items()
        }

    @staticmethod
    def _expire(table: dict, cutoff) -> int:
        return len([table.pop(key) for key in list(table) if key[2] < cutoff])


def generate_random_polls(seed: int) -> dict:
    """Generate polls minutes to weeks apart, with duplicates and readings at and near each cutoff."""
    rng, now, polls, timestamps = random.Random(seed), NOW, {}, []
    ages = [0, 0.25, 1, 2, 30, 47.75, 48, 48.25, 72, 24 * 40, 24 * 41, -3, -100]
    for poll_index in range(16):
        now += timedelta(hours=rng.choice([0.25, 0.25, 0.5, 2, 2.25, 18, 48, 150]))
        timestamps += [now - timedelta(hours=age) for age in rng.sample(ages, 5)]
        polls[now] = [
            {
                "arrival_id": 100 * poll_index + row_index,
                "batch_id": 10 * poll_index + rng.randrange(2),
                "site_id": rng.randrange(1 + poll_index % 4),
                "site_name": rng.choice("ABC"),
                "parameter": rng.choice(["rainfall", "humidity"]),
                "observed_at": rng.choice(timestamps[-15:]),
                "value": rng.choice([None, 1.0, -2.5, 0.001]),
                "unit": rng.choice(["mm", "%"]),
                "ingested_at": now,
            }
            for row_index in range(rng.choice([2, 40]))
        ]
    return polls


def collect_station_tables(store: Store) -> dict:
    return {
        table.name: collect_sorted_rows(store.read(table).drop("reading_id"))
        for table in STATION_TABLES
    }


@pytest.fixture
def warehouse(spark, small_data, tmp_path) -> Store:
    return upkeep.adopt(
        Store(spark, str(tmp_path / "warehouse")), Folder(spark, small_data)
    )


@pytest.fixture
def queue(spark, small_data):
    return Folder(spark, small_data).read(STAGED_READINGS)


SHORT_RETENTION_POLICY = Policy(
    zone="America/Santiago",
    daily_lookback=timedelta(days=3),
    hourly_retention=timedelta(days=10),
    daily_retention=timedelta(days=13),
)


@pytest.mark.parametrize(
    ("seed", "policy", "polls_at_once"),
    [
        (1, DEFAULT_POLICY, 96),
        (2, DEFAULT_POLICY, 5),
        (3, SHORT_RETENTION_POLICY, 96),
        (4, SHORT_RETENTION_POLICY, 1),
    ],
)
def test_catch_up_matches_sequential_loads(
    spark, tmp_path, seed, policy, polls_at_once
):
    polls = generate_random_polls(seed)
    reference = ReferenceWarehouse(policy)
    for now, staged_rows in polls.items():
        reference.load(now, staged_rows)
    staged_df = build_df(
        spark, STAGED_READINGS, *(row for rows in polls.values() for row in rows)
    )
    store, applied = catch_up(
        Store(spark, str(tmp_path)), staged_df, policy, polls_at_once
    )

    def to_sorted_rows(table: dict) -> list:
        return [(*key, *row) for key, row in sorted(table.items())]

    assert collect_sorted_rows(
        store.read(FACT_TELEMETRY), *FACT_LATEST.columns
    ) == to_sorted_rows(reference.raw)
    assert collect_sorted_rows(store.read(FACT_LATEST)) == to_sorted_rows(
        reference.latest
    )
    assert collect_sorted_rows(store.read(AGG_HOURLY)) == to_sorted_rows(
        reference.hours
    )
    assert collect_sorted_rows(store.read(AGG_DAILY)) == to_sorted_rows(reference.days)
    stations = collect_sorted_rows(
        store.read(DIM_STATION), "site_id", "site_name", "updated_at"
    )
    assert stations == to_sorted_rows(reference.stations)
    assert collect_sorted_rows(store.read(ETL_RUN), "run_id", "notes") == list(
        enumerate(reference.notes, 1)
    )
    assert collect_sorted_rows(build_run_log(store, applied)) == reference.log
    assert catch_up(store, staged_df, policy)[1] == []


def test_schedule_loads_all_valid_batches_and_fails_when_idle(
    spark, small_data, tmp_path
):
    runs = (
        load_new_batches(spark, small_data, output=str(tmp_path))
        .orderBy("as_of")
        .collect()
    )
    exit_codes = run_sql(sql.build_statement("batch_exit_codes"), small_data)[
        "exit_code"
    ].to_pylist()
    assert sum(run.loaded_batches for run in runs) == exit_codes.count(0)
    assert runs[1][1:] == (
        1,
        0,
        0,
        0,
        *runs[0][5:8],
        runs[1].active_series,
        *runs[0][9:],
    )
    assert (
        runs[-1].telemetry_rows
        == Store(spark, str(tmp_path)).read(FACT_TELEMETRY).count()
    )


def test_uncommitted_load_is_invisible_and_restart_matches_clean_run(
    spark, warehouse, queue, small_data, tmp_path
):
    before = collect_station_tables(warehouse)
    Load.screened(warehouse, queue, NOW).write_facts()
    assert collect_station_tables(Store(spark, warehouse.root)) == before

    restarted_load = Load.screened(Store(spark, warehouse.root), queue, NOW)
    restarted_load.write_facts()
    restarted_load.write_derived()
    recovered_store = restarted_load.commit()
    baseline_store = upkeep.adopt(
        Store(spark, str(tmp_path / "other")), Folder(spark, small_data)
    )
    assert (
        collect_station_tables(recovered_store)
        == collect_station_tables(Load.screened(baseline_store, queue, NOW).run())
        != before
    )
    assert recovered_store.read(ETL_RUN).count() == warehouse.read(ETL_RUN).count() + 1


def test_failed_load_updates_only_audit_log(spark, warehouse, queue, monkeypatch):
    def raise_os_error(*_):
        raise OSError("made up for the test")

    monkeypatch.setattr(load, "write_summaries", raise_os_error)
    with pytest.raises(LoadFailed):
        Load.screened(warehouse, queue, NOW).run()
    after = Store(spark, warehouse.root)
    assert all(after.parts(table) == warehouse.parts(table) for table in STATION_TABLES)
    assert collect_sorted_rows(load.last_run(after), "status", "notes") == [
        ("failed", "load stopped: OSError")
    ]


def test_incremental_load_does_not_rewrite_unaffected_partitions(
    spark, warehouse, queue, events
):
    first = Load.screened(warehouse, queue, NOW).run()
    next_poll_time = ago(minutes=-15)
    poll_df = build_df(
        spark, STAGED_READINGS, {"ingested_at": next_poll_time}, {"latitude": 99.0}
    )
    events.skip()
    second = Load.screened(first, poll_df, next_poll_time).run()
    assert (
        0
        < events.rows_scanned("/fact_telemetry/")
        <= first.read(FACT_TELEMETRY).count()
    )
    for table, max_new_parts in [(FACT_TELEMETRY, 2), (AGG_HOURLY, 2), (AGG_DAILY, 2)]:
        assert (
            0 < len(set(second.parts(table)) - set(first.parts(table))) <= max_new_parts
        )
    assert len(set(second.parts(AGG_HOURLY)) & set(first.parts(AGG_HOURLY))) > 20
    assert second.read(QUARANTINE).count() == first.read(QUARANTINE).count() + 1
    readings_df = second.read(FACT_TELEMETRY)
    assert readings_df.select("reading_id").distinct().count() == readings_df.count()


def test_log_compaction_and_purge_limit_file_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(upkeep, "MAX_PARTS_PER_PERIOD", 3)
    for age in (90, *[0] * 7):
        draft = Store(spark, str(tmp_path)).draft()
        entry_df = build_df(spark, QUARANTINE, {"ingested_at": ago(days=age)})
        upkeep.extend_log(draft, QUARANTINE, entry_df, keep_since=ago(days=30).date())
        store = draft.commit()
        upkeep.purge(spark, store.root)
        assert len(list(tmp_path.rglob("part-*.parquet"))) <= 3
    assert collect_sorted_rows(store.read(QUARANTINE), "ingested_at") == [(NOW,)] * 7


def test_purge_preserves_files_not_written_by_current_run(spark, tmp_path):
    build_df(spark, DIM_STATION, {}).write.parquet(f"{tmp_path}/dim_station.parquet")
    store = upkeep.adopt(Store(spark, str(tmp_path)), Folder(spark, str(tmp_path)))
    store.replace({DIM_STATION: build_df(spark, DIM_STATION)})
    upkeep.purge(spark, store.root)
    assert store.read(DIM_STATION).count() == 1


def test_purge_leaves_only_live_rows_on_disk(spark, medium_data):
    report = purge_storage(spark, medium_data).collect()
    deleted_counts = run_sql(
        sql.build_statement("cascade_station_delete"), medium_data
    )["deleted_rows"]
    assert (
        sum(row.removed_rows for row in report) == sum(deleted_counts.to_pylist()) > 0
    )
    for row in report:
        assert row.rows_before == row.removed_rows + row.expired_rows + row.kept_rows
        assert row.rows_on_disk == row.kept_rows
        assert row.bytes_after < row.bytes_before or row.kept_rows == row.rows_before


def test_strict_load_rejects_invalid_readings_before_writing(spark, warehouse):
    with pytest.raises(UnstorableReadings, match="latitude:range"):
        Load.screened(
            warehouse,
            build_df(spark, STAGED_READINGS, {"latitude": 99.0}),
            NOW,
            strict=True,
        )


def test_sealed_monotonic_policy_preserves_complete_hours_and_latest_reading(
    spark, tmp_path
):
    initial_rows = [
        {"observed_at": ago(minutes=m), "value": v} for m, v in [(70, 10.0), (30, 30.0)]
    ]
    late_row = {"observed_at": ago(hours=9), "ingested_at": ago(hours=-47)}
    staged_df = build_df(
        spark,
        STAGED_READINGS,
        *initial_rows,
        late_row | {"ingested_at": ago(hours=-47, minutes=-5)},
    )
    policy = Policy(seal_summaries=True, monotonic_snapshot=True)
    store, _ = catch_up(Store(spark, str(tmp_path)), staged_df, policy)
    assert collect_sorted_rows(store.read(AGG_HOURLY), "avg_value", "sample_count") == [
        (20, 2)
    ]
    assert collect_sorted_rows(store.read(FACT_LATEST), "observed_at") == [
        (ago(minutes=30),)
    ]


def test_retention_drops_expired_partitions_without_scanning_and_is_idempotent(
    spark, tmp_path
):
    timestamps = (ago(hours=age) for age in (0, 24, 48, 49, 72))
    readings_df = build_df(
        spark,
        FACT_TELEMETRY,
        *({"observed_at": t, "ingested_at": t} for t in timestamps),
    )
    before = Store(spark, str(tmp_path)).replace({FACT_TELEMETRY: readings_df})
    for file in tmp_path.glob("*/*/period=2025-07-15/*.parquet"):
        file.write_bytes(b"unreadable")
    after = upkeep.apply_retention(upkeep.apply_retention(before, NOW), NOW)
    assert collect_sorted_rows(after.read(FACT_TELEMETRY), "reading_id") == [
        (0,),
        (1,),
        (2,),
    ]
    assert (
        len(set(before.parts(FACT_TELEMETRY)) & set(after.parts(FACT_TELEMETRY))) == 2
    )


def test_sealed_merge_is_idempotent(spark, small_data, tmp_path):
    first, second = (
        collect_sorted_rows(
            merge_hourly_sealed(spark, small_data, output=str(tmp_path)).drop("change")
        )
        for _ in range(2)
    )
    assert first == second
    versions = (
        Store(spark, str(tmp_path), version).read(AGG_HOURLY) for version in (2, 3)
    )
    assert collect_sorted_rows(next(versions)) == collect_sorted_rows(next(versions))


def test_init_warehouse_is_idempotent_and_creates_views(spark, small_data, tmp_path):
    first, second = (
        collect_sorted_rows(init_warehouse(spark, small_data, output=str(tmp_path)))
        for _ in "12"
    )
    assert first == second
    assert [
        row[0]
        for row in set(first) - set(collect_sorted_rows(build_default_catalog(spark)))
    ] == ["dew-point"]
    assert ("pressure", "Pressure (MSLP)", "hPa", True) in first
    store = Store(spark, str(tmp_path))
    source = Folder(spark, small_data)
    counts = {table: source.read(table).count() for table in STAR_SCHEMA}
    assert {table: store.read(table).count() for table in STAR_SCHEMA} == counts
    assert (
        spark.table("vw_latest").count() == counts[DIM_STATION] * counts[DIM_PARAMETER]
    )
    assert spark.table("vw_hourly").count() == counts[AGG_HOURLY]
    assert spark.table("vw_daily").count() == counts[AGG_DAILY]
    assert (
        spark.sql("SELECT telemetry_rows FROM vw_health").first()[0]
        == counts[FACT_TELEMETRY]
    )
