"""Helpers for building small test inputs and comparing results."""

import json
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gaugehouse.operators.merges import reseed_catalog
from gaugehouse.queries import sql
from gaugehouse.tables import DIM_PARAMETER, FEED_RECORDS, VALUE_TYPE, Table

NOW = datetime(2025, 7, 18, 6, 20, tzinfo=UTC)


def ago(**duration: float) -> datetime:
    return NOW - timedelta(**duration)


def stored(value: float | str | None) -> Decimal | None:
    return None if value is None else Decimal(str(value)).quantize(Decimal("0.001"))


# All stations, readings and responses built by the tests are synthetic.
_DEFAULT_VALUES = {
    "batch_id": 1,
    "site_id": 1,
    "site_name": "Hilltop",
    "latitude": 10.0,
    "longitude": 120.0,
    "region": "North",
    "parameter": "temperature",
    "requested": "temperature",
    "observed_at": NOW,
    "ingested_at": NOW,
    "fetched_at": NOW,
    "updated_at": ago(days=1),
    "value": 20.0,
    "unit": "°C",
    "sample_count": 1,
}
_DEFAULT_TEXT_VALUES = {
    "site_id": "1",
    "site_name": "Hilltop",
    "lat": "10",
    "lon": "120",
    "parameter": "temperature",
    "readable_unit": "°C",
    "observed_at": "2025-07-18 14:20:00",
    "value": "20",
}
ABSENT = object()


def build_arrow_table(table: Table, *rows: dict) -> pa.Table:
    """Build an Arrow table, filling omitted columns with defaults and sequential IDs from 0."""
    defaults = _DEFAULT_VALUES | (_DEFAULT_TEXT_VALUES if table is FEED_RECORDS else {})

    def fill_defaults(index: int, row: dict) -> dict:
        ids = dict.fromkeys(
            ("reading_id", "arrival_id", "record_id", "response_id"), index
        )
        values = defaults | ids | row
        return {
            name: (
                stored(values.get(name))
                if data_type == VALUE_TYPE
                else values.get(name)
            )
            for name, data_type in table.types.items()
        }

    schema = to_arrow_schema(StructType.fromDDL(table.schema))
    return pa.Table.from_pylist(
        [fill_defaults(*row) for row in enumerate(rows)], schema
    )


def build_df(spark: SparkSession, table: Table, *rows: dict) -> DataFrame:
    """Build a DataFrame with the same defaults as ``build_arrow_table``."""
    return spark.createDataFrame(build_arrow_table(table, *rows), table.schema)


def build_default_catalog(spark: SparkSession) -> DataFrame:
    return reseed_catalog(build_df(spark, DIM_PARAMETER))


def record(**overrides) -> dict:
    """Return a valid JSON record with overrides applied, omitting fields set to ``ABSENT``."""
    return {
        key: value
        for key, value in (_DEFAULT_TEXT_VALUES | overrides).items()
        if value is not ABSENT
    }


def build_response_body(*elements) -> bytes:
    return json.dumps({"success": True, "data": elements}).encode()


def collect_column(df: DataFrame, column: str, by: str) -> list:
    return [value for _, value in collect_sorted_rows(df, by, column)]


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with timestamps in UTC regardless of the system time zone."""
    table = _sort_table(df.select(*columns or "*").toArrow())
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return connection.sql(statement).to_arrow_table()


def _sort_table(table: pa.Table) -> pa.Table:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and tiny float differences."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name, actual_col, expected_col in zip(
        actual.column_names, actual, expected, strict=True
    ):
        if actual_col.equals(expected_col):
            continue
        if pa.types.is_floating(actual_col.type):
            matches = np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                1e-11,
                2e-9,
                equal_nan=True,
            )
        else:
            matches = np.array(
                [a == b for a, b in zip(actual_col, expected_col, strict=True)]
            )
        mismatch_indices = np.flatnonzero(~matches)[:3]
        assert (
            actual.take(mismatch_indices).to_pylist()
            == expected.take(mismatch_indices).to_pylist()
        ), name


def assert_matches_sql(result_df: DataFrame, query_name: str, data_dir: str) -> None:
    assert_tables_equal(
        result_df.toArrow(), run_sql(sql.build_statement(query_name), data_dir)
    )
