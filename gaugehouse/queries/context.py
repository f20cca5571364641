"""Default run timestamps and storage locations for the built-in jobs."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from gaugehouse.catalog import parse_feed_list
from gaugehouse.operators.constraints import filter_storable
from gaugehouse.operators.joins import narrowed_to
from gaugehouse.plans.upkeep import adopt
from gaugehouse.session import spread
from gaugehouse.sources.landing import land_responses
from gaugehouse.sources.scratch import scratch_folder
from gaugehouse.sources.store import Folder, Store
from gaugehouse.tables import (
    DIM_PARAMETER,
    FACT_TELEMETRY,
    FEED_RESPONSES,
    READING_KEY,
    STAGED_READINGS,
    STAR_SCHEMA,
    Table,
)

# Fixed defaults keep results reproducible on the station network data captured on 18 July 2025:
# the warehouse snapshot time, and the arrival times of the last response and the last flat record.
WAREHOUSE_CLOCK = datetime(2025, 7, 18, 6, 20, tzinfo=UTC)
RESPONSES_CLOCK = datetime(2025, 7, 18, 11, 55, tzinfo=UTC)
RECORDS_CLOCK = datetime(2025, 7, 18, 22, 0, tzinfo=UTC)


def read(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table from ``data_dir`` with its declared schema."""
    return Folder(spark, data_dir).read(table)


def read_for_parsing(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table of raw feed text with enough partitions to use all cores."""
    return spread(read(spark, data_dir, table))


def read_each(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    return list(map(Folder(spark, data_dir).read, tables))


def read_storable_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the staged readings that satisfy all warehouse constraints."""
    return filter_storable(*read_each(spark, data_dir, STAGED_READINGS, DIM_PARAMETER))


def read_conflict_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a superset of the stored readings whose key matches a staged reading."""
    return narrowed_to(
        *read_each(spark, data_dir, FACT_TELEMETRY, STAGED_READINGS), READING_KEY
    )


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if set, otherwise a new scratch folder."""
    return output or scratch_folder(spark, "output")


def create_working_copy(
    spark: SparkSession, data_dir: str, output: str | None, *tables: Table
) -> Store:
    """Create a warehouse at ``output`` from tables in ``data_dir``, by default all seven."""
    store = Store(spark, resolve_output_folder(spark, output))
    return adopt(store, Folder(spark, data_dir), tables or STAR_SCHEMA)


def create_landing_zone(spark: SparkSession, data_dir: str, feed_list: str = "") -> str:
    """Create a landing zone with the responses in ``data_dir`` for the listed feeds."""
    landing_dir = scratch_folder(spark, "landing")
    responses = read(spark, data_dir, FEED_RESPONSES)
    land_responses(
        responses.filter(responses.requested.isin(*parse_feed_list(feed_list))),
        landing_dir,
    )
    return landing_dir
