"""Column expression helpers for operators that use only built-in Spark functions."""

import json
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCAN_BLOCK = 256


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func``, evaluating ``value`` once; Spark does not reuse subexpressions in lambdas."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def typed_literal(value: Any, schema: str) -> Column:
    """Build a single literal with the given schema from a list or dict of any size."""
    return F.from_json(F.lit(json.dumps(value)), schema)


def total(values: Column, func: Callable[[Column], Column] = lambda x: x) -> Column:
    """Sum ``func`` over the elements of an array, as a double."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + func(x))


def running_totals(numbers: Column) -> Column:
    """Return the cumulative sums of an integer array.

    Appending copies the array, so the sums are computed in blocks to stay fast on long arrays.
    """

    def append_sum(sums: Column, number: Column) -> Column:
        return F.concat(sums, F.array(F.element_at(sums, -1) + number))

    def scan_blocks(values: Column) -> Column:
        def append_block(acc: Column, start: Column) -> Column:
            carry = F.slice(F.element_at(acc, -1), -1, 1)
            sums = F.aggregate(F.slice(values, start, _SCAN_BLOCK), carry, append_sum)
            return F.concat(acc, F.array(sums))

        starts = F.sequence(
            F.lit(1), F.greatest(F.size(values), F.lit(1)), F.lit(_SCAN_BLOCK)
        )
        blocks = F.aggregate(
            starts, typed_literal([[0]], "array<array<int>>"), append_block
        )
        return F.flatten(
            F.transform(blocks, lambda sums: F.slice(sums, 2, _SCAN_BLOCK))
        )

    return bind_once(numbers, scan_blocks)


def find_regex_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches of a pattern that has no zero-length matches.

    Each match has its ``text``, ``start`` and exclusive ``end``. Offsets are in code points and are
    derived from the lengths of the matches and the gaps between them.
    """

    def add_offsets(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        lengths = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        spans = F.zip_with(
            matches,
            running_totals(lengths),
            lambda match, end: F.struct(
                match.alias("text"),
                (end - F.length(match)).alias("start"),
                end.alias("end"),
            ),
        )
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return bind_once(F.regexp_extract_all(text, F.lit(pattern), 0), add_offsets)


def mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """Replace each contiguous range covered by (``start``, ``end``) spans with one ``mask``."""

    def apply_mask(characters: Column) -> Column:
        gap_starts = F.concat(F.array(F.lit(0)), F.sort_array(spans["end"]))
        gap_ends = F.concat(
            F.sort_array(spans["start"]), F.array(F.size(characters) + 1)
        )
        gaps = F.zip_with(gap_starts, gap_ends, lambda start, end: F.array(start, end))
        valid_gaps = F.filter(gaps, lambda gap, i: (i == 0) | (gap[0] < gap[1]))
        unmasked_parts = F.transform(
            valid_gaps,
            lambda gap: F.array_join(
                F.slice(characters, gap[0] + 1, gap[1] - gap[0]), ""
            ),
        )
        return F.array_join(unmasked_parts, mask)

    return F.when(
        F.size(spans) > 0, bind_once(F.split(text, ""), apply_mask)
    ).otherwise(text)
