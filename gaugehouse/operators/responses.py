"""Parse landed response bodies into validated, cleaned records.

Nothing here shuffles: each body is parsed once, in the task that reads it, so these functions work
on both batch and streaming DataFrames.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugehouse.functions.json_text import MIN_OVERSIZED_LENGTH, split_json_body
from gaugehouse.functions.json_values import is_truthy, json_type, members
from gaugehouse.functions.text import extract_decimal_text, null_to_empty, strip
from gaugehouse.operators.cleaning import clean_records
from gaugehouse.policy import DEFAULT_POLICY, Policy
from gaugehouse.session import apply_required_settings

ABSENT = "absent"

# Record fields in validation order, mapped to their allowed JSON types.
RECORD_FIELDS = {
    "site_id": ("string", "number"),
    "site_name": ("string",),
    "lat": ("number", "string"),
    "lon": ("number", "string"),
    "parameter": ("string",),
    "readable_parameter": ("string", "null", ABSENT),
    "readable_unit": ("string", ABSENT),
    "observed_at": ("string",),
    "value": ("string", "number", "null", "boolean", "array", "object"),
}
# Both field names for the 24-hour rainfall total, which is neither validated nor stored.
UNCHECKED_FIELDS = ("24_hr_value", "hr_value_24")

RESPONSE_COLUMNS = ["response_id", "batch_id", "requested", "fetched_at"]

# Matches numbers that may exceed the precision or exponent range of a double.
_LOSSY_NUMBER_PATTERN = "[0-9.]{17}|[0-9][eE][+-]?[0-9]{3}"


def parse_envelopes(responses: DataFrame) -> DataFrame:
    """Add the body's ``text``, the envelope's ``error`` and, if there is none, its ``data``."""
    apply_required_settings(responses.sparkSession)
    text = F.col("text")
    sentinel = F.col("mark")
    envelope = F.col("envelope")

    def parse_with_sentinel(document: Column) -> Column:
        # Spark's parser ignores trailing content after the first document. Parsing
        # ``[text, sentinel]`` detects it. The sentinel is the text's own hash, so the text cannot
        # spoof it.
        return F.try_parse_json(
            F.concat(F.lit("["), document, F.lit(","), sentinel, F.lit("]"))
        )

    is_single_document = F.try_variant_get("pair", "$[1]", "string").eqNullSafe(
        sentinel
    )
    has_data = F.try_variant_get("pair", "$[0].data", "variant").isNotNull()
    error = (
        F.when(
            ~is_single_document,
            F.when(strip(text) == "", "blank").otherwise("not_json"),
        )
        .when(envelope.isNull(), "not_object")
        .when(~is_truthy(envelope["success"]), "unsuccessful")
        .when(
            envelope["data"].isNull(),
            F.when(has_data, "data_not_list").otherwise("no_data"),
        )
    )
    maybe_oversized = ~is_single_document & (
        F.octet_length(text) >= MIN_OVERSIZED_LENGTH
    )
    parsed_elements = F.transform(
        "pieces.tamed", lambda element: F.try_parse_json(element)
    )
    envelope_schema = "struct<success:variant,data:array<variant>>"
    return (
        responses.withColumn(
            "text", null_to_empty(F.make_valid_utf8(F.col("body").cast("string")))
        )
        .withColumn("mark", F.xxhash64(text).cast("string"))
        .withColumn("pair", parse_with_sentinel(text))
        .withColumn("pieces", split_json_body(F.when(maybe_oversized, text)))
        .withColumn(
            "pair", F.coalesce(parse_with_sentinel(F.col("pieces.envelope")), "pair")
        )
        .withColumn("envelope", F.try_variant_get("pair", "$[0]", envelope_schema))
        .withColumn("error", error)
        .withColumn(
            "data",
            F.when(F.isnull("error"), F.coalesce(parsed_elements, envelope["data"])),
        )
        .drop("mark", "pair", "pieces", "envelope")
    )


def explode_envelopes(envelopes: DataFrame) -> DataFrame:
    """Explode ``data`` into ``element`` rows; a response with none keeps a row with null ``pos``."""
    return envelopes.select(
        "*", F.posexplode_outer("data").alias("pos", "element")
    ).drop("data")


def extract_raw_records(responses: DataFrame) -> DataFrame:
    """Return each element of the accepted responses as JSON text, with its type and station name."""
    # Variants normalize numbers (1.0 becomes 1), so element text comes from a second, untyped
    # parse. If that fails or might alter a number, the elements are sliced from the raw body.
    text = F.col("text")
    envelopes = parse_envelopes(responses)
    reparsed = envelopes.withColumn(
        "reparsed", F.from_json(text, "data array<string>")["data"]
    )
    needs_fallback = F.isnull("error") & (
        F.isnull("reparsed") | text.rlike(_LOSSY_NUMBER_PATTERN)
    )
    verbatim = F.coalesce(
        split_json_body(F.when(needs_fallback, text))["as_written"], F.array()
    )
    text_arrays = verbatim.alias("cut_out"), F.coalesce("reparsed", F.array()).alias(
        "reparsed"
    )
    element = F.col("element.data")
    name = F.col("name")
    is_string = F.col("element_type") == "string"
    serialized = F.coalesce(
        F.when(~is_string, F.col("element.reparsed")), F.to_json(element)
    )
    return (
        explode_envelopes(
            reparsed.withColumn("data", F.arrays_zip("data", *text_arrays))
        )
        .filter(F.isnotnull("pos"))
        .withColumn("element_type", json_type(element))
        .withColumn("name", F.try_variant_get(element, "$.site_name", "variant"))
        .select(
            "response_id",
            "pos",
            "batch_id",
            "requested",
            "fetched_at",
            "element_type",
            F.when(json_type(name) == "string", name.cast("string")).alias("site_name"),
            F.coalesce("element.cut_out", serialized).alias("record"),
        )
    )


def _violates_rule(field: str) -> Column:
    wrong_type = F.expr(
        f"{field}_type NOT IN ({', '.join(map(repr, RECORD_FIELDS[field]))})"
    )
    if field == "site_id":
        number = F.col("fields.site_id")
        text_has_fraction = number.try_cast("string").rlike(r"\.[0-9]*[1-9]0*\z")
        has_fraction = text_has_fraction | (
            F.nanvl(number.try_cast("double") % 1, F.lit(0.0)) != 0
        )
        return wrong_type | ((F.col("site_id_type") == "number") & has_fraction)
    if field in ("lat", "lon"):
        decimal_text = extract_decimal_text(F.col(f"fields.{field}").try_cast("string"))
        return wrong_type | (
            (F.col(f"{field}_type") == "string") & (decimal_text == "")
        )
    return wrong_type


def validate(elements: DataFrame) -> DataFrame:
    """Add ``reject_reason`` (the first invalid field) and, for rejected rows, the JSON ``record``."""
    type_cols = {
        f"{field}_type": F.coalesce(json_type(F.col(f"fields.{field}")), F.lit(ABSENT))
        for field in RECORD_FIELDS
    }
    reason = F.when(F.col("pos").isNull(), None).when(
        F.col("fields").isNull(), "not_object"
    )
    for field in RECORD_FIELDS:
        reason = reason.when(_violates_rule(field), field)
    return (
        elements.withColumn("fields", members(F.col("element"), RECORD_FIELDS))
        .withColumns(type_cols)
        .withColumn("reject_reason", reason)
        .withColumn(
            "record", F.when(F.col("reject_reason").isNotNull(), F.to_json("element"))
        )
    )


def _as_flat_text(validated: DataFrame, *keep: str) -> DataFrame:
    """Convert the fields to flat-format strings, so both formats share the same cleaning rules."""
    fields = F.col("fields")
    text = {field: fields[field].try_cast("string") for field in RECORD_FIELDS}
    del text["readable_parameter"]
    for field, type_name in (("site_id", "number"), ("value", "boolean")):
        int_text = fields[field].try_cast("bigint").cast("string")
        text[field] = F.when(F.col(f"{field}_type") == type_name, int_text).otherwise(
            text[field]
        )
    text["value"] = F.when(~F.col("value_type").isin("array", "object"), text["value"])
    row = F.struct(*keep, *(column.alias(field) for field, column in text.items()))
    # The generator makes codegen start a new method. Validating and cleaning in a single method
    # would exceed the JVM's method size limit for compilation.
    return validated.select(F.array(row).alias("row")).select(F.inline_outer("row"))


def parse_responses(responses: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Parse, explode, validate and clean the responses without dropping any records.

    Returns one row per element, and one for each response without elements. ``outcome`` is one of:

    - ``rejected``: the envelope is invalid; ``reason`` is the error and ``raw_text`` is the body;
    - ``empty``: the envelope is valid but has no elements;
    - ``invalid``: the element violates the record schema; ``reason`` names the field;
    - ``unreadable``: the record is valid, but its id or timestamp (``reason``) cannot be parsed;
    - ``clean``: the cleaned columns contain a reading.
    """
    rejected_body = F.when(F.isnotnull("error"), F.col("text"))
    elements = explode_envelopes(
        parse_envelopes(responses).withColumn("text", rejected_body)
    )
    diagnostic_cols = ["error", "reject_reason", "text", "element"]
    flat = _as_flat_text(validate(elements), *RESPONSE_COLUMNS, "pos", *diagnostic_cols)
    cleaned = clean_records(
        flat, *RESPONSE_COLUMNS, "pos", *diagnostic_cols, policy=policy
    )
    unreadable = F.coalesce(
        *(F.when(F.isnull(name), name) for name in ("site_id", "observed_at"))
    )
    outcome = (
        F.when(F.isnotnull("error"), "rejected")
        .when(F.isnull("pos"), "empty")
        .when(F.isnotnull("reject_reason"), "invalid")
        .when(unreadable.isNotNull(), "unreadable")
        .otherwise("clean")
    )
    reason = F.coalesce(
        "error", "reject_reason", F.when(F.isnotnull("pos"), unreadable)
    )
    raw_text = F.when(F.isnotnull("reason"), F.coalesce(F.to_json("element"), "text"))
    return (
        cleaned.withColumns({"outcome": outcome, "reason": reason})
        .withColumn("raw_text", raw_text)
        .drop(*diagnostic_cols)
    )
