"""Parse and validate responses into deduplicated stations and readings for each batch."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugehouse.catalog import DEFAULT_FEEDS
from gaugehouse.operators import batches
from gaugehouse.operators.responses import parse_responses
from gaugehouse.policy import DEFAULT_POLICY, Policy
from gaugehouse.sources.scratch import materialize
from gaugehouse.tables import Table

log = logging.getLogger(__name__)

BATCH_REPORT = Table(
    "batch_report",
    "batch_id bigint, exit_code int, failed_stage string, failed_feeds string, "
    "valid_records bigint, invalid_records bigint, unreadable_records bigint, judged_at timestamp",
    time_column="judged_at",
    period="day",
)
REJECTED_INPUT = Table(
    "rejected_input",
    "response_id bigint, pos int, batch_id bigint, requested string, fetched_at timestamp, "
    "outcome string, reason string, raw_text string, judged_at timestamp",
    time_column="judged_at",
    period="day",
)


class IngestResult(NamedTuple):
    """Per-batch validation results, rejected input, and clean records from batches that passed."""

    verdicts: DataFrame
    rejected: DataFrame
    records: DataFrame

    def stations_and_readings(self) -> tuple[DataFrame, DataFrame]:
        """Split the records into stations and readings, deduplicated within each batch."""
        return batches.split_stations_and_readings(self.records, within=("batch_id",))

    def reports(self, judged_at: Column) -> dict[Table, DataFrame]:
        """Return the audit rows recording what was rejected and why, keyed by target table."""
        rows_by_table = {BATCH_REPORT: self.verdicts, REJECTED_INPUT: self.rejected}
        return {
            table: df.withColumn("judged_at", judged_at)
            for table, df in rows_by_table.items()
        }


def ingest(
    responses: DataFrame,
    feeds: Sequence[str] = DEFAULT_FEEDS,
    catalog: DataFrame | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> IngestResult:
    """Validate and clean the responses. A batch in which an expected feed fails yields no rows.

    If a warehouse ``catalog`` is given, batches that violate a warehouse constraint also yield no
    rows. The JSON is parsed once into typed rows, and only those rows are shuffled.
    """
    parsed = materialize(parse_responses(responses, policy), "parsed")
    batch_results = batches.evaluate_batches(parsed, feeds)
    if catalog is not None:
        batch_results = batches.check_batch_constraints(batch_results, parsed, catalog)
    batch_results = materialize(batches.with_exit_codes(batch_results), "verdicts")
    rejected = parsed.filter(F.isnotnull("reason") & F.col("requested").isin(*feeds))
    return IngestResult(
        batch_results, rejected, batches.get_accepted_records(parsed, batch_results)
    )


def report_batch_results(batch_results: DataFrame) -> int:
    """Log batch outcomes and return the highest exit code. Empty input counts as a failure."""
    outcomes = (
        batch_results.groupBy("exit_code", "failed_stage")
        .agg(F.count("*"), F.sum("invalid_records"))
        .collect()
    )
    for code, stage, count, invalid in outcomes:
        level, status = (
            (logging.WARNING, f"failed at {stage}")
            if code
            else (logging.INFO, "passed")
        )
        log.log(
            level,
            "%d batches %s (exit code %d); %d invalid records",
            count,
            status,
            code,
            invalid,
        )
    return max(
        (outcome.exit_code for outcome in outcomes),
        default=batches.EXIT_CODES["extract"],
    )
