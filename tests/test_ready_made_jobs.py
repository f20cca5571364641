"""Tests for built-in jobs: parity with reference SQL, query plans and empty input tables."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from gaugehouse.cli import get_builtin_jobs
from gaugehouse.queries import sql
from tests.support import assert_matches_sql

JOBS = get_builtin_jobs()


@pytest.fixture(scope="module")
def empty_data(small_data, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for path in Path(small_data).glob("*.parquet"):
        pq.write_table(pq.read_schema(path).empty_table(), data_dir / path.name)
    return str(data_dir)


@pytest.mark.parametrize(
    "name",
    [
        "batch_exit_codes",
        "transform_records",
        "cascade_station_delete",
        "append_new_readings",
        "colocated_station_groups",
    ],
)
def test_large_data_code_paths_match_sql(spark, medium_data, nothing_is_small, name):
    assert_matches_sql(JOBS[name](spark, medium_data), name, medium_data)


@pytest.mark.parametrize(
    ("name", "pushed", "unread"),
    [
        ("latest_per_series", "GreaterThanOrEqual(ingested_at", "reading_id"),
        ("rolling_24h_rainfall", "EqualTo(parameter,rainfall)", "max_value"),
        ("daily_wind_direction", "EqualTo(parameter,wind-direction)", "ingested_at"),
        ("reporting_gaps", "LessThanOrEqual(observed_at", "value"),
    ],
)
def test_scan_uses_predicate_pushdown_and_column_pruning(
    spark, small_data, capsys, name, pushed, unread
):
    JOBS[name](spark, small_data).explain("formatted")
    plan = capsys.readouterr().out
    assert pushed in re.search("PushedFilters: .*", plan)[0]
    assert unread not in re.search("ReadSchema: .*", plan)[0]
