"""Strict parsers for feed text. Malformed input yields null instead of raising an error."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear on long malformed input.
_PADDING = r"\p{IsWhite_Space}*+"
_STRIPPED = rf"(?s)\A{_PADDING}(.*\P{{IsWhite_Space}})"
_INTEGER = rf"\A{_PADDING}([+-]?+[0-9]++){_PADDING}\z"
_NUMBER = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
_DECIMAL = rf"\A{_PADDING}({_NUMBER}){_PADDING}\z"
_AFTER_BRACKET = r"(?<=\()[+-]?+[0-9]++(?:\.[0-9]++)?+"

_SIZE_UNITS = ("bytes", "kB", "MB", "GB", "TB")


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace; ``trim`` would remove only spaces."""
    return F.regexp_extract(text, _STRIPPED, 1)


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def default_if_empty(text: Column | str, fallback: Column | str) -> Column:
    """Return the text, or ``fallback`` if the text is null or empty."""
    return F.coalesce(F.nullif(text, F.lit("")), fallback)


def map_lookup(key: Column, mapping: dict) -> Column:
    """Look up ``key`` in ``mapping``, returning null if there is no exact match."""
    literals = (F.lit(item) for entry in mapping.items() for item in entry)
    return F.try_element_at(F.create_map(*literals), key)


def parse_integer(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a 64-bit integer, ignoring surrounding whitespace."""
    return F.regexp_extract(text, _INTEGER, 1).try_cast("bigint")


def extract_decimal_text(text: Column) -> Column:
    """Return the stripped text if it is a decimal number, otherwise an empty string.

    A plain cast would also accept ``25F``, ``0x1p3`` and ``nan``.
    """
    return F.regexp_extract(text, _DECIMAL, 1)


def extract_parenthesized_number(text: Column) -> Column:
    """Extract the first number directly after a ``(``, as in ``SW (231.4°)``; null if none."""
    return F.regexp_substr(text, F.lit(_AFTER_BRACKET))


def to_finite_double(digits: Column) -> Column:
    """Cast numeric text to a double, or null on overflow, where modulo infinity yields NaN."""
    return F.nanvl(
        F.nullif(digits, F.lit("")).try_cast("double") % math.inf, F.lit(None)
    )


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal such as ``+1``, ``.5``, ``7.`` or ``1e3``, with optional padding."""
    return to_finite_double(extract_decimal_text(text))


def format_byte_size(size: Column) -> Column:
    """Format a byte count in the smallest unit that keeps the rounded value under 10,240."""
    labels = []
    for power, unit in enumerate(_SIZE_UNITS):
        scaled_size = F.shiftright(size.cast("bigint") + 1024**power // 2, 10 * power)
        label = F.concat(scaled_size.cast("string"), F.lit(f" {unit}"))
        labels.append(
            label if unit == _SIZE_UNITS[-1] else F.when(scaled_size < 10_240, label)
        )
    return F.coalesce(*labels)
