"""Validate each batch (one poll of one network) as a unit and split it into star schema rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugehouse.catalog import DEFAULT_FEEDS
from gaugehouse.functions.text import map_lookup
from gaugehouse.operators.constraints import is_storable
from gaugehouse.operators.dedupe import keep_last
from gaugehouse.operators.joins import flag_known_codes, join_lookup
from gaugehouse.tables import READING_KEY, STATION_DETAILS

# Exit code by failed stage. A successful batch has exit code 0.
EXIT_CODES = {"extract": 1, "transform": 1, "load": 2}


def classify_by_schema(validated: DataFrame) -> DataFrame:
    """Add ``outcome`` for ``evaluate_batches`` without cleaning, when only ``loadable`` is needed."""
    outcome = F.when(F.isnotnull("reject_reason"), "invalid").when(
        F.isnotnull("pos"), "clean"
    )
    return validated.withColumn("outcome", outcome)


def evaluate_batches(
    parsed: DataFrame, feeds: Sequence[str] = DEFAULT_FEEDS
) -> DataFrame:
    """Return one validation result per batch of ``parse_responses`` rows.

    Only the last attempt for each expected feed is used; ``responses`` lists their ids in feed order.
    A batch is ``loadable`` if each of them contains a valid record. Its ``failed_stage`` is
    ``extract`` if it is not loadable, and ``transform`` if a valid record's id or time fails to parse.
    """
    outcome = F.col("outcome")
    attempts = parsed.groupBy("response_id", "batch_id", "requested").agg(
        F.count_if(outcome.isin("clean", "unreadable")).alias("valid"),
        F.count_if(outcome == "invalid").alias("invalid"),
        F.count_if(outcome == "unreadable").alias("unreadable"),
    )
    attempt = F.struct("response_id", "valid", "invalid", "unreadable")
    last_attempts = (
        F.max(F.when(F.col("requested") == feed, attempt)) for feed in feeds
    )
    feed_names = F.lit(list(feeds))
    failed_feeds = F.filter(
        feed_names, lambda _, i: F.zeroifnull(F.get("counted.valid", i)) == 0
    )

    def sum_counts(name: str) -> Column:
        counts = F.array_compact(f"counted.{name}")
        return F.aggregate(counts, F.lit(0).cast("bigint"), lambda acc, x: acc + x)

    failed_stage = F.when(~F.col("loadable"), "extract").when(
        F.col("unreadable_records") > 0, "transform"
    )
    return (
        attempts.groupBy("batch_id")
        .agg(F.array(*last_attempts).alias("counted"))
        .select(
            "batch_id",
            F.array_join(failed_feeds, ",").alias("failed_feeds"),
            *(
                sum_counts(name).alias(f"{name}_records")
                for name in ("valid", "invalid", "unreadable")
            ),
            F.col("counted.response_id").alias("responses"),
        )
        .withColumn("loadable", F.col("failed_feeds") == "")
        .withColumn("failed_stage", failed_stage)
    )


def get_accepted_records(parsed: DataFrame, batch_results: DataFrame) -> DataFrame:
    """Return the clean records from each feed's last attempt in batches that passed validation.

    ``arrival_id`` orders a batch's records by feed and then by position in the response.
    """
    accepted_responses = batch_results.filter(F.isnull("failed_stage")).select(
        F.posexplode("responses").alias("feed_order", "response_id")
    )
    arrival_id = F.shiftleft(F.col("feed_order").cast("bigint"), 32) + F.col("pos")
    clean = parsed.filter(F.col("outcome") == "clean")
    return clean.join(accepted_responses, "response_id").withColumn(
        "arrival_id", arrival_id
    )


def split_stations_and_readings(
    records: DataFrame, within: tuple[str, ...] = ()
) -> tuple[DataFrame, DataFrame]:
    """Split clean records into stations and readings, keeping the highest ``arrival_id`` per key.

    ``within`` lists additional deduplication key columns, such as the batch id.
    """

    def deduplicate(keys: list[str], value_cols: list[str]) -> DataFrame:
        projected = records.select(*within, *keys, *value_cols, "arrival_id")
        return keep_last(projected, [*within, *keys], "arrival_id").drop("arrival_id")

    return deduplicate(["site_id"], STATION_DETAILS), deduplicate(
        READING_KEY, ["value", "unit"]
    )


def with_exit_codes(batch_results: DataFrame) -> DataFrame:
    """Add the ``exit_code`` for each batch's ``failed_stage``."""
    exit_code = F.zeroifnull(map_lookup(F.col("failed_stage"), EXIT_CODES))
    return batch_results.withColumn("exit_code", exit_code)


def check_batch_constraints(
    batch_results: DataFrame, parsed: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Mark a batch as failed at ``load`` if any station or reading violates a storage constraint.

    A violation is ignored if a later record in the same batch supersedes it. Only the few stations
    with a violation need to be deduplicated to check this.
    """
    flagged = flag_known_codes(
        parsed.filter(F.col("outcome") == "clean"), catalog
    ).withColumns(
        {
            "bad_station": ~is_storable(STATION_DETAILS),
            "bad_reading": ~is_storable(["parameter", "value", "unit"]),
        }
    )
    station_key = ["batch_id", "site_id"]
    flagged_stations = (
        flagged.filter("bad_station OR bad_reading").select(station_key).distinct()
    )
    rejected_batches = (
        get_accepted_records(
            join_lookup(flagged, flagged_stations, station_key), batch_results
        )
        .groupBy("batch_id", *READING_KEY)
        .agg(
            F.max("arrival_id").alias("arrival_id"),
            *(
                F.max_by(flag, "arrival_id").alias(flag)
                for flag in ("bad_station", "bad_reading")
            ),
        )
        .groupBy(station_key)
        .agg(
            (F.max_by("bad_station", "arrival_id") | F.bool_or("bad_reading")).alias(
                "refused"
            )
        )
        .filter("refused")
        .select("batch_id", F.lit("load").alias("refused_at"))
        .distinct()
    )
    failed_stage = F.coalesce("failed_stage", "refused_at")
    joined = batch_results.join(rejected_batches, "batch_id", "left")
    return joined.withColumn("failed_stage", failed_stage).drop("refused_at")


def profile_batches(readings: DataFrame) -> DataFrame:
    """Count the stations, readings and null values in each batch."""
    return readings.groupBy("batch_id").agg(
        F.count_distinct("site_id").alias("stations"),
        F.count("*").alias("readings"),
        F.count_if(F.isnull("value")).alias("null_values"),
    )


def preview(readings: DataFrame, num_rows: int = 5) -> DataFrame:
    """Return each batch's first ``num_rows`` readings by key, with its ``profile_batches`` counts.

    Spark applies the limit in each task before the shuffle, so a large batch does not skew the window.
    """
    row_number = F.row_number().over(
        Window.partitionBy("batch_id").orderBy(*READING_KEY)
    )
    return (
        readings.select(
            "batch_id", row_number.alias("preview_row"), *READING_KEY, "value", "unit"
        )
        .filter(F.col("preview_row") <= num_rows)
        .join(profile_batches(readings), "batch_id")
    )
