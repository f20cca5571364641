"""Tests for atomic commits, partition pruning and scratch storage."""

import shutil
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from gaugehouse.sources import scratch
from gaugehouse.sources.store import ConcurrentCommitError, Store
from gaugehouse.tables import AGG_DAILY, DIM_STATION, FACT_TELEMETRY
from tests.support import ago, build_df, collect_sorted_rows


def test_round_trip_preserves_rows(spark, tmp_path):
    edge_cases = [
        {"value": None, "unit": ""},
        {"observed_at": ago(days=40_000, microseconds=1)},
    ]
    daily_rows = [{"day_local": day} for day in (date.min, date(2024, 2, 29), date.max)]
    table_dfs = {
        FACT_TELEMETRY: build_df(spark, FACT_TELEMETRY, *edge_cases),
        AGG_DAILY: build_df(spark, AGG_DAILY, *daily_rows),
        DIM_STATION: build_df(spark, DIM_STATION, {"site_name": 'Ñ "a", b\n'}),
    }
    Store(spark, str(tmp_path)).replace(table_dfs).replace(table_dfs)
    for table, df in table_dfs.items():
        assert collect_sorted_rows(
            Store(spark, str(tmp_path)).read(table)
        ) == collect_sorted_rows(df)


def test_date_range_read_prunes_partitions(spark, tmp_path):
    on_time_rows = (
        {"observed_at": ago(days=n), "ingested_at": ago(days=n)} for n in range(5)
    )
    late_rows = ({"observed_at": ago(days=n)} for n in range(20, 40))
    readings_df = build_df(spark, FACT_TELEMETRY, *on_time_rows, *late_rows)
    store = Store(spark, str(tmp_path)).replace({FACT_TELEMETRY: readings_df})
    two_days_df = store.read_days(FACT_TELEMETRY, date(2025, 7, 16), date(2025, 7, 17))
    assert collect_sorted_rows(two_days_df, "reading_id") == [(1,), (2,)]
    assert len(two_days_df.inputFiles()) == 2
    assert len(store.parts(FACT_TELEMETRY)) == 5 + 1
    assert (
        store.read_days(FACT_TELEMETRY, date(2025, 6, 20), date(2025, 6, 21)).count()
        == 2
    )


def test_uncommitted_writes_are_invisible_and_concurrent_commit_fails(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    first_txn = store.draft()
    second_txn = store.draft()
    first_txn.write(DIM_STATION, build_df(spark, DIM_STATION, {"site_id": 1}))
    second_txn.write(DIM_STATION, build_df(spark, DIM_STATION, {"site_id": 2}))
    assert Store(spark, store.root).read(DIM_STATION).isEmpty()
    first_txn.commit()
    with pytest.raises(ConcurrentCommitError):
        second_txn.commit()
    assert collect_sorted_rows(
        Store(spark, store.root).read(DIM_STATION), "site_id"
    ) == [(1,)]


def test_old_versions_stay_readable_and_unused_folders_are_listed(spark, tmp_path):
    old_store = Store(spark, str(tmp_path)).replace(
        {DIM_STATION: build_df(spark, DIM_STATION, {})}
    )
    new_store = old_store.replace({DIM_STATION: build_df(spark, DIM_STATION)})
    assert Store(spark, new_store.root, version=1).read(DIM_STATION).count() == 1
    assert new_store.unused_folders(keep_versions=1) == [
        old_store.parts(DIM_STATION)[0].path
    ]
    assert new_store.unused_folders(keep_versions=2) == []


def test_copied_store_resolves_paths_against_new_root(spark, tmp_path):
    Store(spark, str(tmp_path / "a")).replace(
        {DIM_STATION: build_df(spark, DIM_STATION, {})}
    )
    shutil.copytree(tmp_path / "a", tmp_path / "the copy")
    copied_store = Store(spark, str(tmp_path / "the copy"))
    assert "the copy" in copied_store.parts(DIM_STATION)[0].path
    assert copied_store.read(DIM_STATION).count() == 1


def test_scratch_folder_is_under_configured_checkpoint_dir(spark, checkpoint_folder):
    scratch_dir = scratch.scratch_folder(spark, "trial")
    assert Path(scratch_dir.removeprefix("file:")).parent == checkpoint_folder


def test_scratch_cleanup_deletes_only_folders_created_in_scope(spark):
    materialized_df = scratch.materialize(spark.range(3), "trial")
    with scratch.short_lived():
        scoped_dir = Path(scratch.scratch_folder(spark, "trial").removeprefix("file:"))
        assert scoped_dir.exists()
    assert not scoped_dir.exists()
    assert materialized_df.count() == 3


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.scratch_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context), "trial"
        )
