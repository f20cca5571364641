"""Tests for the serving layer: views, KPIs, exports, health metrics and the database."""

import logging
import math
from pathlib import Path

import pytest
from gaugehouse.queries.quality import capacity_report, health_view
from gaugehouse.tables import STAR_SCHEMA, Table
from tests.support import collect_sorted_rows, run_sql


def test_health_and_capacity_metrics_match_parquet_files(spark, small_data):
    file_sizes = {
        t.name: Path(small_data, f"{t.name}.parquet").stat().st_size
        for t in STAR_SCHEMA
    }

    def query_scalar(query: str):
        return run_sql(f"SELECT {query}", small_data)[0][0].as_py()

    row_counts = {name: query_scalar(f"count(*) FROM {name}") for name in file_sizes}
    total_bytes = sum(file_sizes.values())
    assert collect_sorted_rows(
        capacity_report(spark, small_data).drop("table_size")
    ) == [
        (name, row_counts[name], file_sizes[name], total_bytes, False)
        for name in sorted(file_sizes)
    ]
    assert collect_sorted_rows(health_view(spark, small_data)) == [
        (
            *(
                row_counts[name]
                for name in ("dim_station", "fact_telemetry", "fact_latest")
            ),
            query_scalar("max(observed_at) FROM fact_telemetry"),
            query_scalar("max(finished_at) FROM etl_run WHERE status = 'success'"),
            f"{round(total_bytes / 1024)} kB",
            total_bytes,
        )
    ]
