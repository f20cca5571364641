"""Detect and mask PII using regex patterns for fixed formats and a trained CRF for the rest.

The skip-chain CRF in ``crf`` adds names, street addresses, local phone numbers and national ids.
Once context identifies a person, as in "Dr. Varelo", the CRF propagates that label to every bare
"Varelo" in the document. Documents are tagged within their input partitions, without a shuffle.
"""

from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructField, StructType

from gaugehouse.llm.corpus import select_text_columns
from gaugehouse.llm.crf import PUNCTUATION, SkipChainCRF, Span, fit_crf
from gaugehouse.llm.expressions import mask_spans
from gaugehouse.llm.personal_examples import generate_training_examples
from gaugehouse.llm.words import Words, iter_chunks

CONFIDENCE_THRESHOLD = 0.7
MASK = "[PERSONAL]"
MAX_TRAINING_CHARS = 2_000_000

# (*SKIP) does not affect the matches. It avoids retrying a long non-matching run at every offset.
PATTERNS = {
    "email": regex.compile(
        r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
    ),
    "ip": regex.compile(r"[0-9]++(*SKIP)(?:\.[0-9]+){3}"),
    "card": regex.compile(r"[0-9]++(?:[\x20-][0-9]++)*+"),
    "phone": regex.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)
_CHUNK_BYTES = 256 << 10


def _is_valid_match(kind: str, matched_text: str) -> bool:
    """Return whether a match passes the range, length or Luhn check for its kind."""
    if kind == "email":
        return True
    if kind == "ip":
        octets = (octet.lstrip("0") for octet in matched_text.split("."))
        return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)
    digits = [int(character) for character in matched_text if character.isdigit()]
    if kind == "phone":
        return 10 <= len(digits) <= 15
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return 14 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0


def _find_pattern_spans(text: str) -> list[Span]:
    return [
        (kind, *match.span())
        for kind, pattern in PATTERNS.items()
        for match in pattern.finditer(text)
        if _is_valid_match(kind, match[0])
    ]


def _tags_to_spans(
    text: str, tags: np.ndarray, labels: Sequence[str]
) -> Iterator[Span]:
    """Yield a span for each run of words with the same label, trimming surrounding punctuation."""
    word_spans = [word.span() for word in regex.finditer(r"[^\x20\x09-\x0D]+", text)]
    boundaries = np.flatnonzero(np.diff(tags, prepend=0, append=0))
    for run_start, run_end in zip(boundaries, boundaries[1:], strict=False):
        if tags[run_start]:
            start = word_spans[run_start][0]
            end = word_spans[run_end - 1][1]
            end = start + len(text[start:end].rstrip(PUNCTUATION).removesuffix("'s"))
            start = end - len(text[start:end].lstrip(PUNCTUATION.replace("(", "")))
            if start < end:
                yield labels[tags[run_start]], start, end


def _detect_pii_spans(
    texts: pa.Array, crf: SkipChainCRF, confidence: float
) -> pa.Array:
    words = Words.of(texts)
    tags = crf.tag(words, confidence)
    has_tags = words.totals(tags > 0) > 0
    may_match = pc.match_substring_regex(texts, "[0-9@]").fill_null(False)
    spans_by_row: list[Sequence[Span]] = [()] * len(texts)
    for row in np.flatnonzero(has_tags | may_match.to_numpy(zero_copy_only=False)):
        text = texts[row].as_py()
        spans = _find_pattern_spans(text)
        if has_tags[row]:
            covered = np.zeros(len(text), bool)
            for _, start, end in spans:
                covered[start:end] = True
            row_tags = tags[words.offsets[row] : words.offsets[row + 1]]
            crf_spans = _tags_to_spans(text, row_tags, crf.labels)
            spans += [
                span for span in crf_spans if not covered[span[1] : span[2]].any()
            ]
        spans_by_row[row] = sorted(spans, key=lambda span: span[1])
    return pa.array(spans_by_row, _SPANS_TYPE)


@cache
def starter_field() -> SkipChainCRF:
    """Return the default CRF, trained on the synthetic texts from ``personal_examples``."""
    return fit_crf(generate_training_examples())


def fit_pii_crf(
    labelled_df: DataFrame, max_chars: int = MAX_TRAINING_CHARS
) -> SkipChainCRF:
    """Fit a CRF on sampled ``text`` and ``spans`` rows totalling about ``max_chars`` characters."""
    training_df = labelled_df["text", "spans"].dropna()
    total_chars = training_df.agg(F.sum(F.length("text"))).first()[0] or 1
    sample = training_df.sample(min(1.0, max_chars / total_chars), seed=0).collect()
    return fit_crf(
        sorted((row.text, [tuple(span) for span in row.spans]) for row in sample)
    )


def scan_pii(
    documents: DataFrame,
    crf: SkipChainCRF | None = None,
    confidence: float = CONFIDENCE_THRESHOLD,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return ``doc_id``, ``text``, ``carry`` columns, PII ``spans`` and ``masked`` text per row.

    Each span has a ``kind`` and code point offsets, end exclusive. Spans from ``PATTERNS`` are the
    leftmost non-overlapping matches of each kind that pass validation: IP octets up to 255, 14 to
    19 digits passing the Luhn check for a card, and 10 to 15 digits for a phone. CRF spans are
    added only if they overlap none of these. Spans are sorted by start offset, with ties in
    ``PATTERNS`` order.

    Null or empty text has no spans and is returned unchanged; long text is not truncated. Ids are
    not used, so they may be null or duplicated; duplicate rows get the same spans. Other columns
    are ignored, and empty input produces empty output.
    """
    model = crf or starter_field()

    def tag_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, _CHUNK_BYTES):
            yield chunk.append_column(
                "spans", _detect_pii_spans(chunk["text"], model, confidence)
            )

    text_df = select_text_columns(documents, *carry)
    schema = StructType(
        [*text_df.schema, StructField("spans", from_arrow_type(_SPANS_TYPE))]
    )
    tagged_df = text_df.mapInArrow(tag_batches, schema)
    return tagged_df.withColumn(
        "masked", mask_spans(F.col("text"), F.col("spans"), MASK)
    )
