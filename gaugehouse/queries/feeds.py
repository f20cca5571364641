"""Jobs that validate, ingest and profile the source's JSON responses."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugehouse.catalog import parse_feed_list
from gaugehouse.operators import batches, feeds, responses
from gaugehouse.operators.joins import join_lookup
from gaugehouse.plans.ingest import ingest, report_batch_results
from gaugehouse.plans.scheduled import run_scheduled_load
from gaugehouse.queries.context import (
    create_landing_zone,
    resolve_output_folder,
    read,
    read_for_parsing,
)
from gaugehouse.sources.landing import read_responses
from gaugehouse.sources.store import save
from gaugehouse.tables import DIM_PARAMETER, FEED_RESPONSES

log = logging.getLogger(__name__)


def _read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_for_parsing(spark, data_dir, FEED_RESPONSES)


def check_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each response envelope and return its error or record count."""
    envelopes = responses.parse_envelopes(_read_responses(spark, data_dir))
    record_count = F.array_size("data").alias("record_count")
    return envelopes.select(
        "response_id", "batch_id", "requested", "error", record_count
    )


def explode_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the accepted responses into one raw JSON record per row, keeping its position."""
    return responses.extract_raw_records(_read_responses(spark, data_dir))


def validate_records(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Report each record's failing field, if any. Rejected records are saved with raw text."""
    elements = responses.explode_envelopes(
        responses.parse_envelopes(_read_responses(spark, data_dir))
    )
    validated = responses.validate(elements.filter(F.isnotnull("pos"))).select(
        "response_id", "pos", "reject_reason", "record"
    )
    [written] = save(resolve_output_folder(spark, output), record_verdicts=validated)
    log.info(
        "Rejected %d records", written.filter(F.isnotnull("reject_reason")).count()
    )
    return written.drop("record")


def gate_batches(
    spark: SparkSession, data_dir: str, *, feed_list: str = ""
) -> DataFrame:
    """Check whether each batch is loadable: every expected feed must contain a valid record."""
    elements = responses.explode_envelopes(
        responses.parse_envelopes(_read_responses(spark, data_dir))
    )
    outcomes = batches.classify_by_schema(responses.validate(elements))
    return batches.evaluate_batches(outcomes, parse_feed_list(feed_list)).select(
        "batch_id", "loadable", "failed_feeds", "valid_records", "invalid_records"
    )


def batch_exit_codes(
    spark: SparkSession, data_dir: str, *, feed_list: str = ""
) -> DataFrame:
    """Return each batch's exit code: loaded, aborted, or rejected by the warehouse."""
    expected_feeds = parse_feed_list(feed_list)
    catalog = read(spark, data_dir, DIM_PARAMETER)
    batch_results = ingest(
        _read_responses(spark, data_dir), expected_feeds, catalog
    ).verdicts
    return batch_results.select("batch_id", "exit_code", "failed_stage")


def ingest_responses(
    spark: SparkSession,
    data_dir: str,
    *,
    feed_list: str = "",
    output: str | None = None,
) -> DataFrame:
    """Land the responses and transform each batch into cleaned stations and readings.

    The output contains those two tables, each batch's result, and the rejected input with reasons.
    """
    expected_feeds = parse_feed_list(feed_list)
    landed = read_responses(
        spark, create_landing_zone(spark, data_dir, feed_list), expected_feeds
    )
    ingested = ingest(landed, expected_feeds)
    stations, readings = ingested.stations_and_readings()
    reports_by_table = ingested.reports(judged_at=F.now())
    reports = {
        table.name: df.select(table.columns) for table, df in reports_by_table.items()
    }
    output_dir = resolve_output_folder(spark, output)
    stations, readings, *_ = save(
        output_dir, stations=stations, readings=readings, **reports
    )
    report_batch_results(ingested.verdicts)
    return join_lookup(readings, stations, ["batch_id", "site_id"])


def ingest_selected_feeds(
    spark: SparkSession,
    data_dir: str,
    *,
    feed_list: str = " wind-speed, ,rainfall,",
    output: str | None = None,
) -> DataFrame:
    """Ingest only the listed feeds, so that the others are not read and cannot abort a batch."""
    return ingest_responses(spark, data_dir, feed_list=feed_list, output=output)


def dry_run(spark: SparkSession, data_dir: str, *, feed_list: str = "") -> DataFrame:
    """Dry-run the scheduled load and return each batch's counts and first five clean readings."""
    landing_dir = create_landing_zone(spark, data_dir, feed_list)
    return run_scheduled_load(spark, landing_dir, None, feed_list, dry_run=True).preview


def feed_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly quality metrics per feed: failed responses, invalid records and volume."""
    return feeds.build_scorecard(_read_responses(spark, data_dir))


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the keys and JSON types observed in each feed."""
    return feeds.profile_feed_schemas(_read_responses(spark, data_dir))
