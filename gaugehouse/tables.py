"""Schemas, keys and time partitioning for the source tables and the star schema."""

from dataclasses import dataclass, replace

SERIES_KEY = ["site_id", "parameter"]
READING_KEY = ["site_id", "observed_at", "parameter"]
STATION_DETAILS = ["site_name", "latitude", "longitude"]
STATISTICS = ["avg_value", "min_value", "max_value", "sample_count"]

VALUE_TYPE = "decimal(10,3)"
DEFAULT_REGION = "Unknown"
SUCCESS, FAILED = "success", "failed"


@dataclass(frozen=True)
class Table:
    """A table definition.

    Attributes:
        schema: Column names and types, separated by a comma and a space.
        key: Columns that uniquely identify a row.
        time_column: Timestamp or date column used for partitioning and retention.
        period: Partition granularity, ``day`` or ``month``, if the table is partitioned.
        stragglers: SQL predicate for rows outside the few days that hold most of the data.
            These rows are partitioned by month to avoid creating hundreds of small files.
        value_column: Measure column summed for control totals.
        is_permanent: For an append-only log, whether old partitions are retained indefinitely.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    time_column: str | None = None
    period: str | None = None
    stragglers: str | None = None
    value_column: str | None = None
    is_permanent: bool = False

    @property
    def types(self) -> dict[str, str]:
        return dict(field.split(" ", 1) for field in self.schema.split(", "))

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def is_dated(self) -> bool:
        """Whether the time column is a date rather than a timestamp."""
        return self.types[self.time_column] == "date"

    @property
    def unfiled(self) -> "Table":
        """An unpartitioned copy of this table definition."""
        return replace(self, period=None)


FEED_RESPONSES = Table(
    "feed_responses",
    "response_id bigint, batch_id bigint, requested string, fetched_at timestamp, body binary",
)
FEED_RECORDS = Table(
    "feed_records",
    "record_id bigint, batch_id bigint, requested string, fetched_at timestamp, site_id string, "
    "site_name string, lat string, lon string, parameter string, readable_parameter string, "
    "readable_unit string, observed_at string, value string, hr_value_24 string",
)
STAGED_READINGS = Table(
    "staged_readings",
    "arrival_id bigint, batch_id bigint, site_id bigint, site_name string, latitude double, "
    "longitude double, parameter string, observed_at timestamp, value double, unit string, "
    "ingested_at timestamp",
)
STATION_REMOVALS = Table(
    "station_removals", "site_id bigint, requested_at timestamp, reason string"
)

_STATISTICS = f"avg_value {VALUE_TYPE}, min_value {VALUE_TYPE}, max_value {VALUE_TYPE}, sample_count int"

DIM_STATION = Table(
    "dim_station",
    "site_id bigint, site_name string, latitude double, longitude double, region string, "
    "updated_at timestamp",
    key=("site_id",),
)
DIM_PARAMETER = Table(
    "dim_parameter",
    "parameter_code string, display_name string, default_unit string, zero_is_fault boolean",
    key=("parameter_code",),
)
FACT_TELEMETRY = Table(
    "fact_telemetry",
    "reading_id bigint, site_id bigint, observed_at timestamp, parameter string, "
    f"value {VALUE_TYPE}, unit string, ingested_at timestamp",
    key=tuple(READING_KEY),
    time_column="observed_at",
    period="day",
    stragglers="abs(unix_seconds(ingested_at) - unix_seconds(observed_at)) > 48 * 3600",
    value_column="value",
)
FACT_LATEST = Table(
    "fact_latest",
    f"site_id bigint, parameter string, observed_at timestamp, value {VALUE_TYPE}, unit string, "
    "ingested_at timestamp",
    key=tuple(SERIES_KEY),
    time_column="observed_at",
    value_column="value",
)
AGG_HOURLY = Table(
    "agg_hourly",
    f"site_id bigint, parameter string, hour_start timestamp, {_STATISTICS}",
    key=(*SERIES_KEY, "hour_start"),
    time_column="hour_start",
    period="day",
    value_column="avg_value",
)
AGG_DAILY = Table(
    "agg_daily",
    f"site_id bigint, parameter string, day_local date, {_STATISTICS}",
    key=(*SERIES_KEY, "day_local"),
    time_column="day_local",
    period="month",
    value_column="avg_value",
)
# A run can load more than 2**31 rows, so counters are 64-bit. 32-bit logs are widened on read.
ETL_RUN = Table(
    "etl_run",
    "run_id bigint, started_at timestamp, finished_at timestamp, status string, "
    "rows_extracted bigint, rows_inserted bigint, stations_upserted bigint, notes string",
    key=("run_id",),
)
QUARANTINE = Table(
    "quarantined_readings",
    f"{STAGED_READINGS.schema}, reasons string",
    time_column="ingested_at",
    period="month",
)

STATION_CHILDREN = (FACT_TELEMETRY, FACT_LATEST, AGG_HOURLY, AGG_DAILY)
STATION_TABLES = (DIM_STATION, *STATION_CHILDREN)
EXPIRING_TABLES = (FACT_TELEMETRY, AGG_HOURLY, AGG_DAILY)
STAR_SCHEMA = (DIM_STATION, DIM_PARAMETER, *STATION_CHILDREN, ETL_RUN)
