"""Detect and mask secrets: known patterns, and any other string that appears random.

Every long token of key characters goes through the tests in ``randomness``. Classifying a token as
non-random counts as a discovery, so a false discovery leaks a key. The Benjamini-Hochberg procedure
therefore sets a corpus-wide cutoff for each length bucket. The tests have more power on long
strings, so the allowed false discovery rate halves each time the length doubles. Everything uses
built-in Spark functions, and no text is shuffled.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugehouse.llm.corpus import select_text_columns
from gaugehouse.llm.expressions import typed_literal, mask_spans, find_regex_matches
from gaugehouse.llm.randomness import surprisal

FALSE_DISCOVERY_RATE = 0.02
MASK = "[REDACTED]"
MIN_ASSIGNED_LENGTH = 6
MIN_RANDOM_LENGTH = 20
PATTERNS = {
    "assign": (
        r"(?i)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    ),
    "access": "AKIA[A-Z0-9]{16,}",
    "hex": "[0-9a-f]{24,}",
    "random": rf"[\w+/-]{{{MIN_RANDOM_LENGTH},}}",
}
KINDS = tuple(PATTERNS)

_BINS_PER_NAT = 100
_MAX_SURPRISAL_BIN = 50 * _BINS_PER_NAT


def _length_bucket(token: Column) -> Column:
    """Return the token's length bucket, ``floor(log2(length / MIN_RANDOM_LENGTH))``."""
    return F.length(F.bin(F.floor(F.length(token) / MIN_RANDOM_LENGTH))) - 1


def _surprisal_bin(token: Column) -> Column:
    """Bin the token's surprisal; rounding down errs towards treating the token as a secret."""
    return F.least(F.floor(surprisal(token) * _BINS_PER_NAT), F.lit(_MAX_SURPRISAL_BIN))


def fit_cutoffs(
    documents: DataFrame, rate: float = FALSE_DISCOVERY_RATE
) -> dict[int, int]:
    """Return the lowest surprisal bin classified as non-random for each length bucket.

    All candidate tokens in the corpus are aggregated into a fixed-size histogram. Buckets in which
    no token can be classified as non-random are omitted.
    """
    candidates = F.regexp_extract_all("text", F.lit(PATTERNS["random"]), 0)
    tokens_df = select_text_columns(documents).select(
        F.explode(candidates).alias("token")
    )
    token = F.col("token")
    binned_df = tokens_df.select(
        _length_bucket(token).alias("band"), _surprisal_bin(token).alias("grade")
    )
    window = Window.partitionBy("band")
    rank_fraction = F.sum("count").over(window.orderBy(F.desc("grade"))) / F.sum(
        "count"
    ).over(window)
    ranked_df = (
        binned_df.groupBy("band", "grade").count().withColumn("share", rank_fraction)
    )
    p_value = F.exp(-F.col("grade") / _BINS_PER_NAT)
    significant_df = ranked_df.filter(
        p_value <= F.col("share") * rate / F.pow(2, "band")
    )
    return dict(significant_df.groupBy("band").agg(F.min("grade")).collect())


def find_secret_spans(text: Column, cutoffs: Mapping[int, int]) -> Column:
    """Return the ``kind``, ``start`` and ``end`` of each secret, sorted by start, then kind."""
    cutoff_array = typed_literal(
        [cutoffs.get(bucket, _MAX_SURPRISAL_BIN + 1) for bucket in range(32)],
        "array<long>",
    )
    predicates = {
        "assign": lambda match: (
            F.length(F.regexp_extract(match["text"], PATTERNS["assign"], 2))
            >= MIN_ASSIGNED_LENGTH
        ),
        "random": lambda match: (
            ~match["text"].rlike(f"^(?:{PATTERNS['access']}|{PATTERNS['hex']})$")
            & (
                _surprisal_bin(match["text"])
                < cutoff_array[_length_bucket(match["text"])]
            )
        ),
    }

    def find_spans(kind: str) -> Column:
        matches = find_regex_matches(F.coalesce(text, F.lit("")), PATTERNS[kind])
        valid_matches = (
            F.filter(matches, predicates[kind]) if kind in predicates else matches
        )
        rank = F.lit(KINDS.index(kind))
        return F.transform(
            valid_matches, lambda match: F.array(match["start"], rank, match["end"])
        )

    kind_names = typed_literal(KINDS, "array<string>")
    return F.transform(
        F.sort_array(F.concat(*map(find_spans, KINDS))),
        lambda span: F.struct(
            kind_names[span[1]].alias("kind"),
            span[0].alias("start"),
            span[2].alias("end"),
        ),
    )


def scan_secrets(
    documents: DataFrame, rate: float = FALSE_DISCOVERY_RATE, carry: Sequence[str] = ()
) -> DataFrame:
    """Return ``doc_id``, ``text``, ``carry`` columns, secret ``spans`` and ``masked`` text per row.

    Span offsets are in code points, end exclusive. ``assign``, ``access`` and ``hex`` are the
    leftmost non-overlapping matches of their patterns, excluding assigned values shorter than
    ``MIN_ASSIGNED_LENGTH``; ``random`` is any other candidate token not classified as non-random.
    Spans of different kinds may overlap, and those with the same start are in ``KINDS`` order.

    Null or empty text has no spans and is returned unchanged; long text is not truncated. Ids are
    not used, so they may be null or duplicated; duplicate rows get the same spans. Other columns
    are ignored, and empty input produces empty output.
    """
    spans = find_secret_spans(F.col("text"), fit_cutoffs(documents, rate))
    scanned_df = select_text_columns(documents, *carry).withColumn("spans", spans)
    return scanned_df.withColumn(
        "masked", mask_spans(F.col("text"), F.col("spans"), MASK)
    )
