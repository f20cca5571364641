"""Data quality metrics and schema profiling for feeds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugehouse.functions.json_values import json_type
from gaugehouse.functions.times import HOUR, floor_to
from gaugehouse.operators.responses import (
    RECORD_FIELDS,
    UNCHECKED_FIELDS,
    parse_envelopes,
    explode_envelopes,
    validate,
)


def build_scorecard(responses: DataFrame) -> DataFrame:
    """Aggregate failed responses, invalid records and data volume per feed and fetch hour."""
    with_size = responses.withColumn("bytes", F.zeroifnull(F.octet_length("body")))
    is_first_in_response = F.zeroifnull("pos") == 0
    return (
        validate(explode_envelopes(parse_envelopes(with_size)))
        .groupBy("requested", floor_to("fetched_at", HOUR).alias("hour_start"))
        .agg(
            F.count_if(is_first_in_response).alias("responses"),
            F.count_distinct("batch_id").alias("batches"),
            F.count("error").alias("rejected_responses"),
            F.count("pos").alias("records"),
            F.count_if(F.isnotnull("reject_reason")).alias("invalid_records"),
            F.sum(F.when(is_first_in_response, F.col("bytes"))).alias("body_bytes"),
        )
    )


def profile_feed_schemas(responses: DataFrame) -> DataFrame:
    """Profile the fields and JSON types in each feed's records, including unvalidated fields."""
    entries = F.explode_outer(F.col("element").try_cast("map<string,variant>"))
    return (
        explode_envelopes(parse_envelopes(responses))
        .select("requested", "fetched_at", entries.alias("field", "content"))
        .filter(F.isnotnull("field"))
        .groupBy("requested", "field", json_type(F.col("content")).alias("json_type"))
        .agg(
            F.count("*").alias("record_count"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
        .withColumn("in_schema", F.col("field").isin(*RECORD_FIELDS, *UNCHECKED_FIELDS))
    )
