"""A battery of tests of whether a string was drawn at random from its alphabet, as expressions.

Each test gives the logarithm of its p-value under the hypothesis that the characters are
independent and uniform. Words, identifiers and counters get tiny p-values; generated keys get
uniform ones.
"""

import math
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from gaugehouse.llm.expressions import bind_once, typed_literal, total

_BASE62 = digits + ascii_uppercase + ascii_lowercase
# The encodings of generated keys, narrowest first: alphabet, and whether the string must have a
# digit. Letters of one case without any digit are a word, to be held against the mixed alphabet.
ENCODINGS = {
    "decimal": (digits, False),
    "hex": (digits + "abcdef", False),
    "upper_hex": (digits + "ABCDEF", False),
    "base32": ("234567" + ascii_uppercase, True),
    "base36": (digits + ascii_lowercase, True),
    "upper_base36": (digits + ascii_uppercase, True),
    "base62": (_BASE62, False),
    "base64": ("+/" + _BASE62, False),
    "base64url": ("-_" + _BASE62, False),
    "mixed": ("+/-_" + _BASE62, False),
}
# Kinds of character that prose and identifiers use in other proportions than keys do.
CHAR_CLASSES = (digits, ascii_uppercase, "aeiou", "bcdfghjklmnpqrstvwxyz", "+/-_")


def infer_alphabet(token: Column) -> Column:
    """The alphabet of the narrowest of the ``ENCODINGS`` that can spell the token."""
    choices = []
    for alphabet, needs_digit in ENCODINGS.values():
        fits = F.btrim(token, F.lit(alphabet)) == ""
        choices.append(
            F.when(fits & token.rlike("[0-9]") if needs_digit else fits, alphabet)
        )
    return F.coalesce(*choices)


def _log_normal_tail(score: Column) -> Column:
    """log P(Z > score), by Börjesson and Sundberg's formula, which holds far into the tail."""

    def of(z: Column) -> Column:
        scale = (0.661 * F.abs(z) + 0.339 * F.sqrt(z * z + 5.51)) * math.sqrt(
            2 * math.pi
        )
        beyond = -z * z / 2 - F.log(scale)
        return F.when(z >= 0, beyond).otherwise(F.log1p(-F.exp(beyond)))

    return bind_once(score, of)


def _two_sided_log_p_value(score: Column) -> Column:
    return F.coalesce(_log_normal_tail(F.abs(score)) + math.log(2), F.lit(0.0))


def uniformity_test(token: Column, alphabet: Column, cells: Column) -> Column:
    """Pearson's chi-squared test of the counts in cells of characters, by Wilson and Hilferty."""

    def count_in(text: Column, cell: Column) -> Column:
        return F.length(text) - F.length(
            F.call_function("translate", text, cell, F.lit(""))
        )

    def deviation(cell: Column) -> Column:
        expected = count_in(alphabet, cell) / F.length(alphabet) * F.length(token)
        return bind_once(
            expected, lambda mean: F.pow(count_in(token, cell) - mean, 2) / mean
        )

    def score(used: Column) -> Column:
        freedom = F.size(used) - 1
        spread = F.try_divide(F.lit(2 / 9), freedom)
        return (
            F.cbrt(F.try_divide(total(used, deviation), freedom)) - 1 + spread
        ) / F.sqrt(spread)

    used = F.filter(cells, lambda cell: count_in(alphabet, cell) > 0)
    return F.coalesce(_log_normal_tail(bind_once(used, score)), F.lit(0.0))


def _neighbour_products(values: Column) -> Column:
    pairs = F.size(values) - 1
    return F.zip_with(
        F.slice(values, 1, pairs), F.slice(values, 2, pairs), lambda a, b: a * b
    )


def runs_test(products: Column) -> Column:
    """Whether runs in the alphabet's lower and upper half end as often as a fair coin's would."""
    return _two_sided_log_p_value(total(products, F.signum) / F.sqrt(F.size(products)))


def serial_correlation_test(products: Column) -> Column:
    """Whether a character's place in the alphabet says anything about the next one's."""
    return _two_sided_log_p_value(total(products) / F.sqrt(F.size(products)))


def surprisal(token: Column) -> Column:
    """Minus the logarithm of the battery's p-value, combined by Fisher's method.

    Uniformity is tested twice: by single characters, and by ``CLASSES``, which keeps its power on
    strings much shorter than their alphabet. The token needs two characters or more.
    """

    def evidence(alphabet: Column) -> Column:
        size = F.length(alphabet)
        middle = (size + 1) / 2
        deviation = F.sqrt((size * size - 1) / 12)
        standard = F.transform(
            F.split(token, ""),
            lambda character: (F.instr(alphabet, character) - middle) / deviation,
        )
        order = bind_once(
            bind_once(standard, _neighbour_products),
            lambda products: runs_test(products) + serial_correlation_test(products),
        )
        by_character = uniformity_test(token, alphabet, F.split(alphabet, ""))
        by_class = uniformity_test(
            token, alphabet, typed_literal(CHAR_CLASSES, "array<string>")
        )
        return F.greatest(-(order + by_character + by_class), F.lit(0.0))

    return bind_once(
        bind_once(infer_alphabet(token), evidence),
        lambda x: x - F.log(1 + x + x * x / 2 + x * x * x / 6),
    )
