"""Detect licences by sentence matching (German, Manabe and Inoue, 2010).

Text is split into sentences, and those containing a legal keyword are normalised and mapped to the
identifiers in ``license_rules``. Ordered rules then match the identifier sequence to licences.
The scan is a single projection using built-in Spark functions and requires no shuffle.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugehouse.llm.corpus import select_text_columns
from gaugehouse.llm.expressions import bind_once, typed_literal
from gaugehouse.llm.license_rules import (
    CATEGORIES,
    CONTEXT_PATTERNS,
    LEGAL_STEMS,
    LEGAL_WORDS,
    RULES,
    SENTENCE_PATTERNS,
    UNKNOWN_PATTERN,
    UNKNOWN_SENTENCE,
    LicenseRule,
)

# Split on end punctuation (except in "v."), a blank line, or the start of a licence declaration.
_SENTENCE_END = r"[.!?](?<!\b[vV]\.)\s|\n[ \t\r*#/;-]*+(?:\n|(?=SPDX|Licen[cs]e:))"
_NORMALIZATION_RULES = (
    ("licenc", "licens"),
    ("©", " copyright "),
    (r"[^\p{L}0-9.]|(?<![0-9])\.|\.(?![0-9])", " "),
    (r"\bversion\b|(?:\b|(?<=gpl))v(?= *[0-9])", " "),
    (" +", " "),
)


def _has_legal_terms(text: Column) -> Column:
    word_pattern = f"(?<![a-z])(?:{'|'.join(LEGAL_WORDS)})(?![a-z])"
    return bind_once(
        F.lower(text),
        lambda lowered: reduce(or_, map(lowered.contains, LEGAL_STEMS))
        | lowered.rlike(word_pattern),
    )


def _normalize_sentence(sentence: Column) -> Column:
    text = F.lower(sentence)
    for pattern, replacement in _NORMALIZATION_RULES:
        text = F.regexp_replace(text, pattern, replacement)
    return F.trim(text)


def _find_pattern_position(sentence: Column, name: str) -> Column:
    position = F.regexp_instr(sentence, F.lit(rf"\b(?:{SENTENCE_PATTERNS[name]})\b"))
    return (
        F.when(sentence.rlike(CONTEXT_PATTERNS[name]), position).otherwise(0)
        if name in CONTEXT_PATTERNS
        else position
    )


def _match_known_sentences(sentence: Column) -> Column:
    """Return the identifiers of the patterns found in a normalised sentence, ordered by position.

    Several patterns may match, because one sentence often contains multiple licence clauses.
    """
    positions = F.array(
        *(_find_pattern_position(sentence, name) for name in SENTENCE_PATTERNS)
    )
    indexed_positions = F.transform(
        positions, lambda position, index: F.array(position, index)
    )
    names = typed_literal(list(SENTENCE_PATTERNS), "array<string>")
    matches = F.sort_array(F.filter(indexed_positions, lambda pair: pair[0] > 0))
    unknown_ids = F.array_compact(
        F.array(F.when(sentence.rlike(UNKNOWN_PATTERN), UNKNOWN_SENTENCE))
    )
    known_ids = F.transform(matches, lambda pair: names[pair[1]])
    return bind_once(
        known_ids, lambda ids: F.when(F.size(ids) > 0, ids).otherwise(unknown_ids)
    )


def extract_sentence_identifiers(text: Column) -> Column:
    """Return the identifiers of the licence sentences in ``text``, in order of appearance."""
    legal_sentences = F.transform(
        F.filter(F.split(text, _SENTENCE_END), _has_legal_terms), _normalize_sentence
    )
    return F.when(
        _has_legal_terms(text),
        F.flatten(F.transform(legal_sentences, _match_known_sentences)),
    ).otherwise(F.array())


def _build_sequence_pattern(rule: LicenseRule) -> str:
    tokens = [
        (token.rstrip("?"), "?" * token.endswith("?"))
        for token in rule.sentences.split()
    ]
    if undefined_names := {name for name, _ in tokens} - {
        *SENTENCE_PATTERNS,
        UNKNOWN_SENTENCE,
    }:
        raise ValueError(
            f"The rule for {rule.license} names no known sentence: {sorted(undefined_names)}"
        )
    return "".join(f"(?:<{name}>){quantifier}" for name, quantifier in tokens)


def _match_rules(identifiers: Column, rules: Sequence[LicenseRule]) -> Column:
    """Apply rules in order, consuming matched identifiers, and return the matching rule indices."""
    patterns = typed_literal(
        [_build_sequence_pattern(rule) for rule in rules], "array<string>"
    )
    fallback_indices = [index for index, rule in enumerate(rules) if rule.fallback]

    def apply_rule(state: Column, index: Column) -> Column:
        next_state = F.struct(
            F.regexp_replace(state["rest"], patterns[index], F.lit("<>")).alias("rest"),
            F.array_append(state["fitting"], index).alias("fitting"),
        )
        return F.when(
            F.regexp_like(state["rest"], patterns[index]), next_state
        ).otherwise(state)

    def drop_redundant_fallbacks(matches: Column) -> Column:
        regular_matches = F.filter(matches, lambda index: ~index.isin(fallback_indices))
        return F.when(F.size(regular_matches) > 0, regular_matches).otherwise(matches)

    empty_array = typed_literal([], "array<int>")
    sequence = F.concat(F.lit("<"), F.array_join(identifiers, "><"), F.lit(">"))
    initial_state = F.struct(sequence.alias("rest"), empty_array.alias("fitting"))
    final_state = F.aggregate(
        typed_literal(list(range(len(rules))), "array<int>"), initial_state, apply_rule
    )
    matches = bind_once(final_state["fitting"], drop_redundant_fallbacks)
    return F.when(F.size(identifiers) > 0, matches).otherwise(empty_array)


def scan_licenses(
    documents: DataFrame,
    rules: Sequence[LicenseRule] = RULES,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Detect the licences in each document.

    Returns ``doc_id``, ``text`` and the ``carry`` columns, plus ``sentences`` (the matched
    identifiers), ``licenses`` (distinct licences in rule order, using SPDX names where available)
    and ``category`` (the most restrictive of their ``CATEGORIES``, or ``none``). "All rights
    reserved" applies only when no licence is granted.

    Null or empty text has no licence; long text is not truncated. Ids are not used and may be null
    or duplicated; duplicate rows get the same result. Other columns are ignored, and empty input
    yields empty output.
    """
    names = typed_literal([rule.license for rule in rules], "array<string>")
    category_ranks = typed_literal(
        [CATEGORIES.index(rule.category) for rule in rules], "array<int>"
    )
    strictest_rank = F.array_min(
        F.transform("fitting", lambda index: category_ranks[index])
    )
    return (
        select_text_columns(documents, *carry)
        .withColumn("sentences", extract_sentence_identifiers(F.col("text")))
        .withColumn("fitting", _match_rules(F.col("sentences"), rules))
        .withColumn(
            "licenses",
            F.array_distinct(F.transform("fitting", lambda index: names[index])),
        )
        .withColumn(
            "category",
            F.coalesce(F.get(F.lit(list(CATEGORIES)), strictest_rank), F.lit("none")),
        )
        .drop("fitting")
    )
