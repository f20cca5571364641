"""Cross-table consistency checks and audit reports for data discarded during loading."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugehouse.operators import rollups
from gaugehouse.operators.dedupe import (
    dedupe_within_batches,
    get_latest_stations,
    get_latest_readings,
)
from gaugehouse.operators.joins import HOT_KEY_THRESHOLD, flag_known_codes
from gaugehouse.operators.merges import flag_stored
from gaugehouse.operators.sequences import find_consecutive_runs, slice_hot_keys
from gaugehouse.policy import DEFAULT_POLICY, Policy
from gaugehouse.session import literal_frame, union_all
from gaugehouse.tables import (
    AGG_DAILY,
    AGG_HOURLY,
    READING_KEY,
    SERIES_KEY,
    STATION_DETAILS,
    STATISTICS,
)


def duplicate_keys(staged: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the staged reading keys that occur more than once or are already stored."""
    key_counts = (
        staged.dropna(subset=READING_KEY)
        .groupBy(READING_KEY)
        .agg(
            F.count("*").alias("staged_rows"),
            F.count_distinct("arrival_id").alias("arrivals"),
            F.count_distinct("batch_id").alias("batches"),
        )
    )
    return flag_stored(key_counts, stored).filter(
        (F.col("staged_rows") > 1) | F.col("already_stored")
    )


def count_orphans(
    child_tables: Mapping[str, DataFrame], stations: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Count rows referencing a missing station or parameter, per child table and foreign key.

    Each table is scanned once and pre-aggregated per series before joining to the dimensions.
    """
    placeholders = literal_frame(
        stations.sparkSession,
        [(name, None, None, 0) for name in child_tables],
        "table_name string, site_id bigint, parameter string, count bigint",
    )
    counts = (
        df.groupBy(SERIES_KEY).count().withColumn("table_name", F.lit(name))
        for name, df in child_tables.items()
    )
    known_sites = stations.select("site_id", F.lit(True).alias("known_site"))
    series = union_all([placeholders, *counts]).join(known_sites, "site_id", "left")
    column = F.col("column_name")
    orphan_site = F.when(
        (column == "site_id") & F.isnull("known_site"), F.col("site_id")
    )
    orphan_code = F.when(
        (column == "parameter") & ~F.col("known_code"), F.col("parameter")
    )
    orphan_key = F.coalesce(orphan_site.cast("string"), orphan_code)
    return (
        flag_known_codes(series, catalog)
        .withColumn("column_name", F.explode(F.lit(SERIES_KEY)))
        .groupBy("table_name", "column_name")
        .agg(
            F.sum("count").alias("checked_rows"),
            F.sum(F.when(orphan_key.isNotNull(), F.col("count")).otherwise(0)).alias(
                "orphan_rows"
            ),
            F.count_distinct(orphan_key).alias("missing_keys"),
            F.coalesce(F.min(orphan_site).cast("string"), F.min(orphan_code)).alias(
                "first_missing"
            ),
        )
    )


def find_ignored_corrections(staged: DataFrame, stored: DataFrame) -> DataFrame:
    """Return staged readings that differ from the retained value (stored, else first staged)."""
    incoming = dedupe_within_batches(staged).withColumnRenamed("value", "offered_value")
    first = incoming.groupBy(READING_KEY).agg(
        F.min_by("offered_value", "batch_id").alias("first")
    )
    is_stored = F.isnotnull("is_stored")
    stored_values = stored.select(*READING_KEY, "value", F.lit(True).alias("is_stored"))
    retained_values = first.join(stored_values, READING_KEY, "left").select(
        *READING_KEY,
        F.when(is_stored, F.col("value")).otherwise(F.col("first")).alias("kept_value"),
        F.when(is_stored, "stored").otherwise("staged").alias("kept_from"),
    )
    return (
        incoming.join(retained_values, READING_KEY)
        .filter(~F.col("offered_value").eqNullSafe(F.col("kept_value")))
        .select("batch_id", *READING_KEY, "offered_value", "kept_value", "kept_from")
    )


def build_station_history(
    staged: DataFrame, busy_rows: int = HOT_KEY_THRESHOLD
) -> DataFrame:
    """Build an SCD Type 2 history of each station's name and position."""
    states = get_latest_stations(staged, within=("batch_id",)).drop("arrival_id")
    sliced = slice_hot_keys(
        states, ["site_id"], F.shiftright("batch_id", 16), busy_rows
    )
    return find_consecutive_runs(
        sliced, ["site_id"], "batch_id", F.struct(*STATION_DETAILS)
    ).select(
        "site_id",
        F.col("number").cast("int").alias("version"),
        *(f"first.{name}" for name in STATION_DETAILS),
        F.col("first.ingested_at").alias("valid_from"),
        F.col("after.ingested_at").alias("valid_to"),
        F.col("length").alias("batches"),
    )


def find_hourly_mismatches(hourly: DataFrame, readings: DataFrame) -> DataFrame:
    """Return the hours whose summary is missing or does not match the remaining raw readings."""
    key = list(AGG_HOURLY.key)
    raw = rollups.aggregate_hourly(readings).select(
        *key, F.struct(*STATISTICS).alias("raw")
    )
    stored = hourly.select(*key, F.struct(*STATISTICS).alias("stored"))
    problem = (
        F.when(F.isnull("stored"), "missing")
        .when(F.col("raw.sample_count") != F.col("stored.sample_count"), "count")
        .when(F.col("raw") != F.col("stored"), "statistics")
    )
    compared = raw.join(stored, key, "left").select(
        *key,
        problem.alias("problem"),
        F.col("raw.sample_count").alias("raw_count"),
        F.col("raw.avg_value").alias("raw_avg"),
        F.col("stored.sample_count").alias("stored_count"),
        F.col("stored.avg_value").alias("stored_avg"),
    )
    return compared.filter(F.isnotnull("problem"))


def find_snapshot_mismatches(snapshot: DataFrame, readings: DataFrame) -> DataFrame:
    """Return the series whose snapshot row is ``missing``, ``behind`` or ``different``.

    Each row is compared with its series' latest reading. A newer snapshot row is not a mismatch,
    since readings expire and the snapshot does not.
    """
    observation = F.struct("observed_at", "value")
    raw = get_latest_readings(readings).select(*SERIES_KEY, observation.alias("raw"))
    problem = (
        F.when(F.isnull("stored"), "missing")
        .when(F.col("stored.observed_at") < F.col("raw.observed_at"), "behind")
        .when(F.col("stored.observed_at") > F.col("raw.observed_at"), None)
        .when(F.col("stored") != F.col("raw"), "different")
    )
    compared = raw.join(
        snapshot.select(*SERIES_KEY, observation.alias("stored")), SERIES_KEY, "left"
    ).select(
        *SERIES_KEY,
        problem.alias("problem"),
        F.col("raw.observed_at").alias("raw_observed_at"),
        F.col("raw.value").alias("raw_value"),
        F.col("stored.observed_at").alias("stored_observed_at"),
        F.col("stored.value").alias("stored_value"),
    )
    return compared.filter(F.isnotnull("problem"))


def rebuild_undercounted_days(
    daily: DataFrame, hourly: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Rebuild daily summaries from hourly ones where the hourly data has more samples.

    A load recomputes a day from its remaining raw readings, so an unsealed day loses samples as
    they expire. ``stored_count`` is null for a day with no stored summary.
    """
    key = list(AGG_DAILY.key)
    stored = daily.select(*key, F.col("sample_count").alias("stored_count"))
    rebuilt = rollups.daily_from_hourly(hourly, policy).join(stored, key, "left")
    return rebuilt.filter(F.col("sample_count") > F.zeroifnull("stored_count"))
