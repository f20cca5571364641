"""Measure-specific rules for codes, units, faults, storage and status."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from gaugehouse.catalog import MEASURES, FaultSentinel
from gaugehouse.functions.text import map_lookup, null_to_empty, strip
from gaugehouse.functions.times import to_timestamp_column, to_micros, micros_between
from gaugehouse.policy import Policy
from gaugehouse.tables import VALUE_TYPE

ACTIVE = "Active"
STALE = "Stale"
OFFLINE = "Offline / Fault"


def canonical_code(name: Column) -> Column:
    """Map an exact alias to its catalog code, leaving any other text unchanged."""
    return F.coalesce(
        map_lookup(name, {m.alias: m.code for m in MEASURES if m.alias}), name
    )


def clean_unit(raw_unit: Column) -> Column:
    """Strip surrounding whitespace from a unit and restore degree signs lost to bad encoding."""
    return strip(
        F.replace(
            null_to_empty(raw_unit), F.lit("\N{REPLACEMENT CHARACTER}"), F.lit("°")
        )
    )


def normalize_unit(unit: Column, code: Column) -> Column:
    """Standardize Celsius in a ``clean_unit`` result, or use the catalog unit if none is given."""
    default_unit = map_lookup(code, {m.code: m.unit for m in MEASURES})
    return (
        F.when(unit.rlike(r"(?i)\A(?:mslp)?\z"), F.coalesce(default_unit, unit))
        .when(unit.contains("C") & ~unit.contains("°"), "°C")
        .otherwise(unit)
    )


def is_fault(value: Column, code: Column) -> Column:
    """Check whether the value is a fault sentinel for its measure. The result is never null."""

    def uses_sentinel(sentinel: FaultSentinel) -> Column:
        return code.isin([m.code for m in MEASURES if m.fault is sentinel])

    faulty = (uses_sentinel(FaultSentinel.ZERO) & (value == 0)) | (
        uses_sentinel(FaultSentinel.ZERO_OR_LESS) & (value <= 0)
    )
    return F.coalesce(faulty, F.lit(False))


def to_stored_decimal(value: Column) -> Column:
    """Round a double's shortest decimal representation to three places, ties away from zero."""
    return value.try_cast(VALUE_TYPE)


def rounded_mean(total: Column, count: Column) -> Column:
    """Return the exact mean, rounded once. ``avg`` would round to seven places, then to three."""
    return F.try_divide(total, count).cast(VALUE_TYPE)


def weighted_mean(total: Column, weight: Column) -> Column:
    """Compute ``rounded_mean`` for a decimal total so wide that division rounds to six places."""
    abs_thousandths = F.call_function("div", F.abs(total) * 2000 + weight, 2 * weight)
    return from_thousandths(
        F.when(total < 0, -abs_thousandths).otherwise(abs_thousandths)
    )


def to_thousandths(value: Column) -> Column:
    """Convert a stored decimal to an exact integer number of thousandths."""
    return (value * 1000).cast("bigint")


def from_thousandths(thousandths: Column) -> Column:
    """Convert integer thousandths to a stored decimal; the inverse of ``to_thousandths``."""
    return (thousandths.cast("decimal(13,0)") / 1000).cast(VALUE_TYPE)


def reading_status(
    value: Column, observed_at: Column, as_of: datetime | Column, stale_after: timedelta
) -> Column:
    """Classify a reading as offline if null, stale if older than ``stale_after``, else active."""
    return (
        F.when(value.isNull(), OFFLINE)
        .when(observed_at < to_timestamp_column(as_of, -stale_after), STALE)
        .otherwise(ACTIVE)
    )


def arrived_within(max_delay: timedelta) -> Column:
    """Check that a reading's ingestion delay is between zero and ``max_delay``, inclusive."""
    return micros_between("observed_at", "ingested_at").between(0, to_micros(max_delay))


def lateness_tier(policy: Policy) -> Column:
    """Classify a reading by the tables it can still update, given its ingestion delay."""
    return (
        F.when(F.col("observed_at") > F.col("ingested_at"), "future")
        .when(arrived_within(policy.raw_retention), "all_tables")
        .when(arrived_within(policy.daily_lookback), "daily_and_snapshot")
        .otherwise("snapshot_only")
    )
