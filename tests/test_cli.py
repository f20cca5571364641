"""Test the CLI end to end, from landing files to warehouse tables."""

from pathlib import Path

import pytest

from gaugehouse import cli
from gaugehouse.plans.ingest import BATCH_REPORT, REJECTED_INPUT
from gaugehouse.sources.store import Store
from gaugehouse.tables import DIM_STATION, ETL_RUN, FACT_LATEST, STAR_SCHEMA
from tests.support import NOW, build_response_body, record, collect_sorted_rows


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


@pytest.fixture
def load_command(tmp_path) -> list[str]:
    batches = {1: [record(value="0"), 17], 2: [record(site_id=2, lat=91)], 3: []}
    for batch_id, records in batches.items():
        partition_dir = (
            tmp_path / "landing" / f"batch_id={batch_id}" / "requested=rainfall"
        )
        partition_dir.mkdir(parents=True)
        (partition_dir / f"{batch_id}.json").write_bytes(build_response_body(*records))
    paths = (str(tmp_path / name) for name in ("landing", "warehouse"))
    return ["load", *paths, "--feeds", "rainfall", "--as-of", NOW.isoformat()]


def test_load_commits_valid_batch_and_returns_highest_exit_code(
    spark, load_command, capsys
):
    assert cli.main(load_command) == 2
    store = Store(spark, load_command[2])
    assert all(map(store.has, STAR_SCHEMA))
    assert collect_sorted_rows(
        store.read(FACT_LATEST), "site_id", "parameter", "value"
    ) == [(1, "rainfall", 0)]
    assert collect_sorted_rows(store.read(BATCH_REPORT), "batch_id", "exit_code") == [
        (1, 0),
        (2, 2),
        (3, 1),
    ]
    assert collect_sorted_rows(store.read(REJECTED_INPUT), "reason", "raw_text") == [
        ("not_object", "17")
    ]
    assert collect_sorted_rows(
        store.read(ETL_RUN), "run_id", "status", "rows_inserted"
    ) == [(1, "success", 1)]
    assert cli.main(["health", store.root]) == 0
    assert "fact_telemetry" in capsys.readouterr().out


def test_dry_run_does_not_create_warehouse(load_command, capsys):
    assert cli.main([*load_command, "--dry-run"]) == 1
    assert capsys.readouterr().out.count("rainfall") == 2
    assert not Path(load_command[2]).exists()


def test_adopted_files_are_never_listed_as_unused(spark, small_data, tmp_path, capsys):
    for _ in range(2):
        cli.main(["init", str(tmp_path), "--adopt", small_data])
    assert not Store(spark, str(tmp_path)).read(DIM_STATION).isEmpty()
    cli.main(["unused", str(tmp_path), "--keep-versions", "1"])
    [first_catalog_path] = capsys.readouterr().out.split()
    assert first_catalog_path.startswith(f"file:{tmp_path}/dim_parameter/")


def test_listed_job_runs_and_saves_output(spark, small_data, tmp_path, capsys):
    cli.main(["jobs"])
    assert "run_reliability" in capsys.readouterr().out
    cli.main(["run", "run_reliability", small_data, "--save", str(tmp_path / "days")])
    assert spark.read.parquet(str(tmp_path / "days")).count() > 0


def test_publish_requires_database_url(tmp_path, monkeypatch):
    monkeypatch.delenv(cli.DATABASE_URL_ENV_VAR, raising=False)
    with pytest.raises(ValueError, match="No database address"):
        cli.main(["publish", str(tmp_path)])


def test_rejects_as_of_timestamp_without_time_zone():
    with pytest.raises(SystemExit):
        cli.main(["load", "a", "b", "--as-of", "2025-07-18T06:20"])
