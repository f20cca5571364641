"""Jobs that process flat records whose fields are still unparsed strings."""

import logging
from datetime import datetime
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugehouse.functions.times import to_timestamp_column
from gaugehouse.operators import cleaning
from gaugehouse.operators.batches import split_stations_and_readings
from gaugehouse.operators.constraints import clean_and_validate_records
from gaugehouse.operators.joins import join_lookup
from gaugehouse.queries.context import (
    RECORDS_CLOCK,
    resolve_output_folder,
    read,
    read_for_parsing,
)
from gaugehouse.sources.scratch import materialize
from gaugehouse.sources.store import save
from gaugehouse.tables import DIM_PARAMETER, FEED_RECORDS, READING_KEY, STATION_DETAILS

log = logging.getLogger(__name__)


def normalize_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize parameters and units, parse values, null sensor faults and convert times to UTC."""
    return cleaning.clean_records(
        read_for_parsing(spark, data_dir, FEED_RECORDS), "record_id"
    )


def canonicalize_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map feed names and aliases to codes, reporting mismatches between a record and its feed."""
    return cleaning.count_parameter_mappings(read(spark, data_dir, FEED_RECORDS))


def repair_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair corrupted or missing unit strings and count the repairs by parameter."""
    return cleaning.count_unit_repairs(read(spark, data_dir, FEED_RECORDS))


def null_sensor_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse values, set sensor faults to null and report the reason for each null value."""
    return cleaning.classify_values(read(spark, data_dir, FEED_RECORDS))


def parse_wind_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the degrees from compass text such as ``SW (231.4°)``."""
    return cleaning.extract_wind_degrees(read(spark, data_dir, FEED_RECORDS))


def convert_observation_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse local time strings into timestamps and derive the UTC hour and local date."""
    return cleaning.parse_observation_times(read(spark, data_dir, FEED_RECORDS))


def quarantine_records(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Quarantine records that would fail a load, with the reason, and write the cleaned rest."""
    records = read_for_parsing(spark, data_dir, FEED_RECORDS)
    catalog = read(spark, data_dir, DIM_PARAMETER)
    validated = materialize(clean_and_validate_records(records, catalog), "screened")
    is_invalid = F.isnotnull("reason")
    quarantined, _ = save(
        resolve_output_folder(spark, output),
        quarantined_records=validated.filter(is_invalid).select(
            "raw.*", "reason", "raw_text"
        ),
        clean_records=validated.filter(~is_invalid).drop("raw", "reason", "raw_text"),
    )
    return quarantined.select("record_id", "batch_id", "reason", "raw_text")


def transform_records(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = RECORDS_CLOCK,
    output: str | None = None,
) -> DataFrame:
    """Clean records using their ``parameter`` column and write sorted stations and readings.

    Records with a missing or unparseable station, location, parameter or timestamp are skipped, and
    their count is logged.
    """
    records = read_for_parsing(spark, data_dir, FEED_RECORDS)
    arrival_id = F.col("record_id").alias("arrival_id")
    cleaned = materialize(
        cleaning.clean_records(records, arrival_id, parameter=F.col("parameter")),
        "cleaned",
    )
    is_complete = reduce(and_, map(F.isnotnull, [*READING_KEY, *STATION_DETAILS]))
    log.info("Skipped %d records", cleaned.filter(~is_complete).count())
    stations, readings = split_stations_and_readings(cleaned.filter(is_complete))
    stations, readings = save(
        resolve_output_folder(spark, output),
        stations=stations.orderBy("site_id"),
        readings=readings.withColumn("ingested_at", to_timestamp_column(as_of)).orderBy(
            READING_KEY
        ),
    )
    return join_lookup(readings, stations, ["site_id"])
