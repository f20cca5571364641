"""Streaming jobs that process a table's currently available files and then stop.

When rerun with the same ``output``, a job resumes from its checkpoint and reads only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from gaugehouse.plans.health import series_holdings
from gaugehouse.queries.context import (
    resolve_output_folder,
    read,
    read_each,
    create_working_copy,
)
from gaugehouse.session import spread
from gaugehouse.sources.store import Folder
from gaugehouse.streaming.intake import LatenessRouter, ResponseIngestion
from gaugehouse.streaming.job import read_parquet_stream
from gaugehouse.streaming.polls import ReadingDeduplicator, WarehouseLoader
from gaugehouse.streaming.silences import SilenceAlerts
from gaugehouse.streaming.summaries import (
    DailySummaries,
    HourlySummaries,
    LatestReadings,
)
from gaugehouse.tables import (
    DIM_PARAMETER,
    FACT_TELEMETRY,
    FEED_RESPONSES,
    STAGED_READINGS,
    Table,
)


def _read_table_stream(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    return read_parquet_stream(spark, Folder(spark, data_dir).path(table), table)


def stream_ingest(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Parse newly landed responses into clean readings, quarantining bad responses and records."""
    job = ResponseIngestion(spark, resolve_output_folder(spark, output))
    static_df = read(spark, data_dir, FEED_RESPONSES)
    job.run_once(
        spread(_read_table_stream(spark, data_dir, FEED_RESPONSES), like=static_df)
    )
    return job.read()


def stream_load(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Load a stream of polls into a warehouse and return a summary of its contents per series."""
    folder = resolve_output_folder(spark, output)
    warehouse = create_working_copy(
        spark, data_dir, f"{folder}/warehouse", DIM_PARAMETER
    )
    job = WarehouseLoader(spark, folder, warehouse.root)
    job.run_once(_read_table_stream(spark, data_dir, STAGED_READINGS))
    return series_holdings(job.warehouse())


def stream_dedupe(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Deduplicate readings across overlapping polls, keeping keys in state for 48 hours."""
    catalog, backlog = read_each(spark, data_dir, DIM_PARAMETER, STAGED_READINGS)
    job = ReadingDeduplicator(
        spark,
        resolve_output_folder(spark, output),
        catalog,
        largest_trigger=backlog.count(),
    )
    job.run_once(_read_table_stream(spark, data_dir, STAGED_READINGS))
    return job.read()


def stream_hourly(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Maintain hourly aggregates, updating them with readings up to 48 hours late."""
    job = HourlySummaries(spark, resolve_output_folder(spark, output))
    job.run_once(_read_table_stream(spark, data_dir, FACT_TELEMETRY))
    return job.read()


def stream_daily(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Maintain aggregates by local day, updating them with readings up to 40 days late."""
    job = DailySummaries(spark, resolve_output_folder(spark, output))
    job.run_once(_read_table_stream(spark, data_dir, FACT_TELEMETRY))
    return job.read()


def stream_latest(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Maintain the latest reading per series, with no expiry and monotonic event time."""
    job = LatestReadings(spark, resolve_output_folder(spark, output))
    job.run_once(_read_table_stream(spark, data_dir, FACT_TELEMETRY))
    return job.read()


def stream_route_late(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Route each reading by lateness to the tables it is still eligible to update."""
    job = LatenessRouter(spark, resolve_output_folder(spark, output))
    job.run_once(_read_table_stream(spark, data_dir, FACT_TELEMETRY))
    return job.read()


def stream_silence_alerts(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Open an alert when a station sends no data for over 90 minutes, and close it on recovery."""
    job = SilenceAlerts(spark, resolve_output_folder(spark, output))
    job.run_once(_read_table_stream(spark, data_dir, FACT_TELEMETRY))
    return job.read()
