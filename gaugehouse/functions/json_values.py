"""Helpers for JSON variants, which distinguish missing keys, nulls and quoted numbers."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from gaugehouse.functions.text import map_lookup

# Maps the first four letters of a parsed value's SQL type to its JSON type.
_JSON_TYPES = {
    "STRI": "string",
    "DECI": "number",
    "BIGI": "number",
    "DOUB": "number",
    "OBJE": "object",
    "ARRA": "array",
    "BOOL": "boolean",
    "VOID": "null",
}
_FALSY = ("null", "false", "0", "0.0", "-0.0", '""', "[]", "{}")


def members(value: Column, keys: Iterable[str]) -> Column:
    """Extract ``keys`` as a struct of variants, null where missing; null for a non-object."""
    return value.try_cast(f"struct<{','.join(f'{key}:variant' for key in keys)}>")


def json_type(value: Column) -> Column:
    """Return the JSON type name, or null if the value is missing.

    The name is ``object``, ``array``, ``string``, ``number``, ``boolean`` or ``null``.
    """
    return map_lookup(F.substring(F.schema_of_variant(value), 1, 4), _JSON_TYPES)


def is_truthy(value: Column) -> Column:
    """Return false for a missing value, null, false, zero or an empty string, array or object."""
    return F.coalesce(~F.to_json(value).isin(*_FALSY), F.lit(False))
