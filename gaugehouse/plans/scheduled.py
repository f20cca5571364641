"""Scheduled job that loads responses from the landing zone into the warehouse after each poll."""

from collections.abc import Sequence
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from gaugehouse.catalog import parse_feed_list
from gaugehouse.functions.times import to_timestamp_column
from gaugehouse.operators.batches import preview
from gaugehouse.operators.joins import join_lookup
from gaugehouse.plans.health import report_health
from gaugehouse.plans.ingest import ingest, report_batch_results
from gaugehouse.plans.load import Load, build_log_writes, write_failure
from gaugehouse.plans.upkeep import open_warehouse
from gaugehouse.policy import DEFAULT_POLICY, Policy
from gaugehouse.session import run_concurrently
from gaugehouse.sources.landing import read_responses
from gaugehouse.sources.scratch import materialize
from gaugehouse.sources.store import Store
from gaugehouse.tables import DIM_PARAMETER, Table

# One row per batch validation attempt, with a digest of the batch's response IDs at that time.
HANDLED_BATCHES = Table(
    "handled_batches",
    "batch_id bigint, digest bigint, loaded boolean, judged_at timestamp",
    time_column="judged_at",
    period="month",
    is_permanent=True,
)


class ScheduledRunResult(NamedTuple):
    """Result of a scheduled run.

    Attributes:
        exit_code: Highest exit code among the evaluated batches: 0 loaded, 1 aborted, 2 rejected
            by the warehouse. It is 1 if no batch was evaluated.
        verdicts: Exit code, failed stage and record counts for each evaluated batch.
        preview: Each batch's counts and first readings. Only set for a dry run.
        warehouse: New warehouse version, or ``None`` for a dry run.
        health: Warehouse health row, or ``None`` for a dry run.
    """

    exit_code: int
    verdicts: DataFrame
    preview: DataFrame | None = None
    warehouse: Store | None = None
    health: Row | None = None


def _find_pending_batches(
    store: Store, landing_dir: str, feeds: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return unloaded batches that are new or changed since validation, and their responses.

    Change detection uses IDs only. Responses for feeds not in ``feeds`` have a null body.
    """
    spark = store.spark
    handled = store.read(HANDLED_BATCHES)
    loaded_ids = handled.filter("loaded").select("batch_id")
    metadata = read_responses(spark, landing_dir, None, loaded_ids).drop("body")
    digest = F.bit_xor(F.xxhash64("response_id")).alias("digest")
    batches = (
        metadata.select("batch_id", "response_id")
        .distinct()
        .groupBy("batch_id")
        .agg(digest)
    )
    unprocessed = batches.join(loaded_ids, "batch_id", "anti").join(
        handled, ["batch_id", "digest"], "anti"
    )
    pending = materialize(unprocessed, "batches")
    # Literal bounds enable predicate pushdown, so older files are skipped using their statistics.
    in_range = F.col("batch_id").between(
        *pending.agg(F.min("batch_id"), F.max("batch_id")).first()
    )
    other_feeds = metadata.filter(~F.col("requested").isin(*feeds))
    responses = (
        read_responses(spark, landing_dir, feeds, loaded_ids)
        .unionByName(other_feeds, True)
        .filter(in_range)
    )
    return pending, join_lookup(
        responses, pending.select("batch_id"), ["batch_id"], "left_semi"
    )


def run_scheduled_load(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None,
    feed_list: str = "",
    as_of: datetime | None = None,
    dry_run: bool = False,
    policy: Policy = DEFAULT_POLICY,
    even_if_idle: bool = False,
) -> ScheduledRunResult:
    """Load all new batches in the landing zone that pass batch-level validation, in one run.

    A batch is loaded only once: the commit that updates the tables also marks it as handled. A
    failed batch is revalidated when another response for it arrives. If no batch loads, the run is
    logged as failed.

    Args:
        warehouse_dir: Warehouse directory, initialized if new. Ignored in a dry run.
        feed_list: Comma-separated feeds required in each batch; blank selects the default feeds.
        as_of: Run timestamp. Defaults to the current time.
        dry_run: Stop after cleaning and deduplicating.
        even_if_idle: Refresh the tables, apply retention and log success even if no batch loads.
    """
    if not dry_run and not warehouse_dir:
        raise ValueError("No warehouse folder is set")
    expected_feeds = parse_feed_list(feed_list)
    if dry_run:
        ingested = ingest(
            read_responses(spark, landing_dir, expected_feeds),
            expected_feeds,
            policy=policy,
        )
        _, readings = ingested.stations_and_readings()
        return ScheduledRunResult(
            report_batch_results(ingested.verdicts),
            ingested.verdicts,
            preview(readings),
        )

    store = open_warehouse(spark, warehouse_dir)
    as_of = as_of or datetime.now(UTC)
    pending, responses = _find_pending_batches(store, landing_dir, expected_feeds)
    ingested = ingest(responses, expected_feeds, store.read(DIM_PARAMETER), policy)
    batch_results = pending.join(ingested.verdicts, "batch_id").withColumn(
        "loaded", F.col("exit_code") == 0
    )
    logs = ingested.reports(to_timestamp_column(as_of))
    logs[HANDLED_BATCHES] = batch_results.withColumn(
        "judged_at", to_timestamp_column(as_of)
    )
    if even_if_idle or not ingested.verdicts.filter("exit_code = 0").isEmpty():
        queue = ingested.records.withColumn("ingested_at", to_timestamp_column(as_of))
        store = Load(store, queue, as_of, policy, logs).run()
    else:
        draft = store.draft()
        run_concurrently(spark, *build_log_writes(draft, logs, as_of, policy))
        write_failure(draft, as_of, "no batch to load")
        store = draft.commit()
    exit_code, health = run_concurrently(
        spark,
        lambda: report_batch_results(ingested.verdicts),
        lambda: report_health(store, policy),
    )
    return ScheduledRunResult(
        exit_code, ingested.verdicts, warehouse=store, health=health
    )
