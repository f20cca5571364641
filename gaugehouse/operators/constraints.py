"""Storage constraints for readings, defined once and shared by several checks."""

from collections.abc import Collection
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugehouse.functions.text import default_if_empty
from gaugehouse.operators.cleaning import CLEAN_COLUMNS, clean_records
from gaugehouse.operators.joins import flag_known_codes
from gaugehouse.policy import DEFAULT_POLICY, Policy

# Warehouse column limits: string length in code points, absolute coordinate in degrees, and the
# smallest magnitude that overflows DECIMAL(10, 3) after rounding.
MAX_LENGTH = {"site_name": 255, "parameter": 50, "unit": 20}
MAX_DEGREES = {"latitude": 90, "longitude": 180}
VALUE_LIMIT = 9_999_999.9995


class Rule(NamedTuple):
    """A constraint on a single column."""

    column: str
    name: str
    broken: Column


def _build_rules(columns: Collection[str] = CLEAN_COLUMNS) -> list[Rule]:
    """Build the rules in column order. ``broken`` is null when there is no value to check."""
    rules = []
    for name in columns:
        if name == "value":
            rules.append((name, "range", f"abs({name}) >= {VALUE_LIMIT}"))
        else:
            rules.append((name, "not_null", f"{name} IS NULL"))
        if name in MAX_DEGREES:
            rules.append((name, "range", f"abs({name}) > {MAX_DEGREES[name]}"))
        if name in MAX_LENGTH:
            rules.append((name, "length", f"length({name}) > {MAX_LENGTH[name]}"))
        if name == "parameter":
            rules.append(
                (name, "unknown_code", f"{name} IS NOT NULL AND NOT known_code")
            )
    return [
        Rule(column, rule_name, F.expr(violation_sql))
        for column, rule_name, violation_sql in rules
    ]


def _any_violated(rules: list[Rule]) -> Column:
    return reduce(or_, (rule.broken for rule in rules)).eqNullSafe(True)


def is_storable(columns: Collection[str] = CLEAN_COLUMNS) -> Column:
    """Return whether ``columns`` satisfy all rules. ``parameter`` requires ``flag_known_codes``."""
    return ~_any_violated(_build_rules(columns))


def filter_storable(queue: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the queued readings that satisfy all rules."""
    return flag_known_codes(queue, catalog).filter(is_storable()).drop("known_code")


def with_reject_reasons(queue: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``reasons``, such as ``latitude:range,unit:length``; null for a storable reading."""
    rules = _build_rules()
    reason_exprs = (F.when(rule.broken, f"{rule.column}:{rule.name}") for rule in rules)
    reasons = F.when(_any_violated(rules), F.concat_ws(",", *reason_exprs))
    return (
        flag_known_codes(queue, catalog)
        .withColumn("reasons", reasons)
        .drop("known_code")
    )


def find_violations(queue: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return one row per arrival, column and violated rule."""
    violations = (
        F.when(
            is_violated,
            F.struct(
                F.lit(column).alias("column_name"), F.lit(rule_name).alias("rule")
            ),
        )
        for column, rule_name, is_violated in _build_rules()
    )
    rejected = flag_known_codes(queue, catalog).filter(~is_storable())
    return rejected.select(
        "arrival_id", F.inline(F.array_compact(F.array(*violations)))
    ).distinct()


def clean_and_validate_records(
    records: DataFrame, catalog: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Clean flat records and set ``reason`` to the first column that violates a constraint.

    Rejected records also include that column's ``raw_text`` and the full ``raw`` record.
    """
    with_raw = records.withColumn("raw", F.struct(*records.columns))
    cleaned = clean_records(
        with_raw, "record_id", "batch_id", "fetched_at", "raw", policy=policy
    )
    source_cols = {name: F.col("raw")[name] for name in CLEAN_COLUMNS} | {
        "latitude": F.col("raw.lat"),
        "longitude": F.col("raw.lon"),
        "parameter": default_if_empty("raw.requested", "raw.parameter"),
        "unit": F.col("raw.readable_unit"),
    }
    reason = F.col("reason")
    raw_text_exprs = (
        F.when(reason == name, source_col) for name, source_col in source_cols.items()
    )
    return (
        flag_known_codes(cleaned, catalog)
        .withColumn(
            "reason",
            F.coalesce(*(F.when(rule.broken, rule.column) for rule in _build_rules())),
        )
        .withColumn("raw_text", F.coalesce(*raw_text_exprs))
        .withColumn("raw", F.when(reason.isNotNull(), F.col("raw")))
        .drop("known_code")
    )
