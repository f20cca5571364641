"""Parse flat string records into typed readings and report the effect of each cleaning rule."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugehouse.catalog import DEFAULT_FEEDS
from gaugehouse.functions.measures import (
    canonical_code,
    is_fault,
    normalize_unit,
    clean_unit,
)
from gaugehouse.functions.text import (
    extract_parenthesized_number,
    extract_decimal_text,
    to_finite_double,
    default_if_empty,
    null_to_empty,
    parse_decimal,
    parse_integer,
    strip,
)
from gaugehouse.functions.times import (
    HOUR,
    floor_to,
    local_date,
    parse_local_timestamp,
    to_local_timestamp,
)
from gaugehouse.policy import DEFAULT_POLICY, Policy
from gaugehouse.tables import STATION_DETAILS

CLEAN_COLUMNS = [
    "site_id",
    *STATION_DETAILS,
    "parameter",
    "observed_at",
    "value",
    "unit",
]

# Missing-value markers used by the feeds: an empty string, NA, N/A, NULL or a dash.
_MISSING_VALUE_PATTERN = r"(?i)\A(?:NA|N/A|NULL|-)?\z"


def source_parameter() -> Column:
    """Return the requested feed, falling back to the record's own parameter."""
    return default_if_empty("requested", "parameter")


def _parse_values(records: DataFrame, parameter: Column) -> DataFrame:
    """Canonicalize ``parameter`` and add ``parsed``, the numeric value before faults are nulled."""
    raw_value = F.col("value")
    bearing = F.when(
        F.col("parameter") == "wind-direction", extract_parenthesized_number(raw_value)
    )
    return records.withColumn("parameter", canonical_code(parameter)).withColumn(
        "parsed", to_finite_double(F.coalesce(bearing, extract_decimal_text(raw_value)))
    )


def clean_records(
    records: DataFrame,
    *keep: Column | str,
    parameter: Column | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return the ``keep`` columns and the typed ``CLEAN_COLUMNS``, with nulls where parsing fails.

    ``parameter`` selects which rules apply and defaults to ``source_parameter()``. Sensor faults
    are kept with a null value so that the station shows as offline rather than stale.
    """
    parsed = _parse_values(
        records, source_parameter() if parameter is None else parameter
    )
    return parsed.withColumn("unit", clean_unit(F.col("readable_unit"))).select(
        *keep,
        parse_integer(F.col("site_id")).alias("site_id"),
        strip(F.col("site_name")).alias("site_name"),
        parse_decimal(F.col("lat")).alias("latitude"),
        parse_decimal(F.col("lon")).alias("longitude"),
        "parameter",
        parse_local_timestamp(F.col("observed_at"), policy.zone).alias("observed_at"),
        F.when(~is_fault(F.col("parsed"), F.col("parameter")), F.col("parsed")).alias(
            "value"
        ),
        normalize_unit(F.col("unit"), F.col("parameter")).alias("unit"),
    )


def classify_values(records: DataFrame) -> DataFrame:
    """Parse each value and classify it as ``ok``, ``missing``, ``unparseable`` or ``fault``."""
    parsed = F.col("parsed")
    outcome = (
        F.when(is_fault(parsed, F.col("parameter")), "fault")
        .when(parsed.isNotNull(), "ok")
        .when(strip(null_to_empty("value")).rlike(_MISSING_VALUE_PATTERN), "missing")
        .otherwise("unparseable")
    )
    return (
        _parse_values(records, source_parameter())
        .withColumn("outcome", outcome)
        .withColumn("value", F.when(F.col("outcome") == "ok", parsed))
        .select("record_id", "parameter", "parsed", "value", "outcome")
    )


def extract_wind_degrees(records: DataFrame) -> DataFrame:
    """The bearing of each wind-direction record and whether it stood in brackets or alone."""
    bracket, plain = F.col("bracket"), F.col("plain")
    source = F.when(bracket.isNotNull(), "bracket").when(plain.isNotNull(), "plain")
    return (
        records.filter(canonical_code(source_parameter()) == "wind-direction")
        .withColumn(
            "bracket", to_finite_double(extract_parenthesized_number(F.col("value")))
        )
        .withColumn("plain", parse_decimal(F.col("value")))
        .select(
            "record_id",
            F.coalesce(bracket, plain).alias("degrees"),
            source.otherwise("none").alias("source"),
        )
    )


def parse_observation_times(
    records: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Parse each record's timestamp and derive its local time, UTC hour and local date."""
    observed_at = parse_local_timestamp(F.col("observed_at"), policy.zone)
    return records.withColumn("observed_at", observed_at).select(
        "record_id",
        "observed_at",
        to_local_timestamp("observed_at", policy.zone).alias("observed_at_manila"),
        floor_to("observed_at", HOUR).alias("hour_start"),
        local_date("observed_at", policy.zone).alias("day_local"),
    )


def count_parameter_mappings(records: DataFrame) -> DataFrame:
    """Return the canonical code and record count for each (requested feed, raw parameter) pair."""
    pair_counts = records.groupBy(
        null_to_empty("requested").alias("requested"),
        null_to_empty("parameter").alias("raw_parameter"),
    ).count()
    own_code = canonical_code(F.col("raw_parameter"))
    resolved_code = canonical_code(default_if_empty("requested", "raw_parameter"))
    return pair_counts.select(
        "requested",
        "raw_parameter",
        own_code.alias("own_code"),
        resolved_code.alias("parameter"),
        (resolved_code != own_code).alias("overridden"),
        resolved_code.isin(*DEFAULT_FEEDS).alias("known"),
        F.col("count").alias("record_count"),
    )


def count_unit_repairs(records: DataFrame) -> DataFrame:
    """Count raw-to-normalized unit mappings per parameter, aggregating first to normalize each once."""
    unit_counts = records.groupBy(
        null_to_empty(canonical_code(source_parameter())).alias("parameter"),
        null_to_empty("readable_unit").alias("raw_unit"),
    ).count()
    return unit_counts.select(
        "parameter",
        "raw_unit",
        normalize_unit(clean_unit(F.col("raw_unit")), F.col("parameter")).alias("unit"),
        F.col("count").alias("record_count"),
    )
