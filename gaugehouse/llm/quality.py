"""Reject low-quality documents with a rule cascade that short-circuits at the first failure.

Each rule is profiled on a sample to measure its cost and which documents it rejects. Rules then run
in order of rejections per cost, each on the documents that passed the earlier ones. The order
affects the total work and which rule is reported, never whether a document is kept.
"""

import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugehouse.llm.corpus import select_text_columns
from gaugehouse.llm.words import Words, iter_chunks, find_duplicates

SAMPLE_ROWS = 2_000
REPEAT_WINDOW = 5
SYMBOLS = "[#*$%&|<>]"
# Common English insults and obscenities.
ABUSIVE_WORDS = """
    asshole bastard bitch clown cretin dimwit disgusting dumb dumbass fuck fucking halfwit idiot
    idiotic idiots imbecile jerk loser losers moron morons pathetic scum scumbag shit stupid trash
    worthless
""".split()


class Measures:
    """Per-text quality metrics for a batch of texts, computed lazily on first access."""

    def __init__(self, texts: pa.Array, words: Words | None = None):
        self._texts = texts
        self._words = Words.of(texts) if words is None else words
        self.n_words = self._words.counts

    def only(self, mask: np.ndarray) -> "Measures":
        """Return the metrics for the texts selected by ``mask``, reusing cached counts."""
        if mask.all():
            return self
        subset = Measures(self._texts.filter(mask), self._words.only(mask))
        vars(subset).update(
            {name: arr[mask] for name, arr in vars(self).items() if name[0] != "_"}
        )
        return subset

    def _summed(self, metric_fn: Callable[..., pa.Array], *args) -> np.ndarray:
        """Sum a word-level metric per text, evaluating it once per distinct word."""
        vocab, codes = self._words.vocabulary
        return self._words.totals(
            metric_fn(vocab, *args).to_numpy(zero_copy_only=False)[codes]
        )

    @cached_property
    def word_chars(self) -> np.ndarray:
        """Total length of all words, in code points."""
        return self._summed(pc.utf8_length)

    @cached_property
    def n_symbols(self) -> np.ndarray:
        """Number of characters matching ``SYMBOLS``."""
        return self._summed(pc.count_substring_regex, SYMBOLS)

    @cached_property
    def n_letter_words(self) -> np.ndarray:
        """Number of words containing a letter."""
        return self._summed(pc.match_substring_regex, r"\pL")

    @cached_property
    def n_capital_words(self) -> np.ndarray:
        """Number of words whose letters are all uppercase."""
        return self._summed(pc.utf8_is_upper)

    @cached_property
    def n_abusive_words(self) -> np.ndarray:
        """Number of words matching ``ABUSIVE_WORDS``, ignoring case and surrounding punctuation."""
        pattern = rf"(?i)^[[:punct:]]*({'|'.join(ABUSIVE_WORDS)})[[:punct:]]*$"
        return self._summed(pc.match_substring_regex, pattern)

    def uses_of(self, lexicon: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's total and distinct match counts against a lowercase lexicon."""
        vocab, codes = self._words.vocabulary
        normalized = pc.utf8_lower(pc.ascii_trim(vocab, punctuation))
        term_ids = pc.index_in(normalized, lexicon).fill_null(-1).to_numpy()[codes]
        is_match = term_ids >= 0
        pairs = np.unique(self._words.owners[is_match] << 32 | term_ids[is_match])
        return self._words.totals(is_match), np.bincount(
            pairs >> 32, minlength=len(self.n_words)
        )

    @cached_property
    def n_echo_words(self) -> np.ndarray:
        """Number of words identical to the preceding word."""
        text_indices, starts, _ = self._words.windows(2)
        _, codes = self._words.vocabulary
        is_repeat = codes[starts] == codes[starts + 1]
        return np.bincount(text_indices[is_repeat], minlength=len(self.n_words))

    @cached_property
    def n_repeat_words(self) -> np.ndarray:
        """Number of words covered by a ``REPEAT_WINDOW``-word n-gram repeated within the text."""
        text_indices, starts, ends = self._words.windows(REPEAT_WINDOW)
        repeated, _ = find_duplicates(
            self._words.hashes(starts, ends) + text_indices.astype(np.uint64)
        )
        covered = np.zeros(len(self._words), bool)
        for offset in range(REPEAT_WINDOW):
            covered[starts[repeated] + offset] = True
        return self._words.totals(covered)

    @cached_property
    def _lines(self) -> tuple[np.ndarray, np.ndarray]:
        """Text index and dictionary code of each non-blank line."""
        line_lists = pc.split_pattern(self._texts.fill_null(""), "\n")
        lines = line_lists.flatten()
        non_blank = pc.and_not(pc.not_equal(lines, ""), pc.ascii_is_space(lines))
        codes = lines.filter(non_blank).dictionary_encode().indices
        return (
            pc.list_parent_indices(line_lists).filter(non_blank).to_numpy(),
            codes.to_numpy(),
        )

    @cached_property
    def n_lines(self) -> np.ndarray:
        """Number of non-blank lines."""
        return np.bincount(self._lines[0], minlength=len(self.n_words))

    @cached_property
    def n_dup_lines(self) -> np.ndarray:
        """Number of non-blank lines that duplicate an earlier line."""
        text_indices, codes = self._lines
        _, duplicates = find_duplicates(text_indices << 32 | codes)
        return np.bincount(text_indices[duplicates], minlength=len(self.n_words))


@dataclass(frozen=True)
class QualityRule:
    """A named quality rule whose ``rejects`` returns a boolean mask of the failing texts."""

    name: str
    rejects: Callable[[Measures], np.ndarray]


TOO_SHORT = QualityRule("too_short", lambda m: m.n_words < 10)
REPETITIVE = QualityRule(
    "repetitive", lambda m: 100 * m.n_repeat_words > 20 * m.n_words
)
RULES = (
    TOO_SHORT,
    REPETITIVE,
    QualityRule("symbols", lambda m: 100 * m.n_symbols > 10 * m.n_words),
    QualityRule("short_words", lambda m: m.word_chars < 2.5 * m.n_words),
    QualityRule("long_words", lambda m: m.word_chars > 15 * m.n_words),
    QualityRule("few_letters", lambda m: 100 * m.n_letter_words < 60 * m.n_words),
    QualityRule("shouting", lambda m: 100 * m.n_capital_words > 40 * m.n_words),
    QualityRule("stutter", lambda m: 100 * m.n_echo_words > 25 * m.n_words),
    QualityRule(
        "duplicate_lines",
        lambda m: (m.n_dup_lines > 1) & (100 * m.n_dup_lines > 30 * m.n_lines),
    ),
    QualityRule(
        "abusive",
        lambda m: (m.n_abusive_words > 1) & (200 * m.n_abusive_words > m.n_words),
    ),
)


def lexicon_rule(name: str, words: Sequence[str]) -> QualityRule:
    """Build a rule rejecting texts with over 0.5% lexicon words, at least two of them distinct."""
    lexicon = pa.array(sorted({word.lower() for word in words}), pa.large_string())

    def rejects(metrics: Measures) -> np.ndarray:
        n_matches, n_distinct = metrics.uses_of(lexicon)
        return (n_distinct > 1) & (200 * n_matches > metrics.n_words)

    return QualityRule(name, rejects)


def order_by_rejections_per_cost(
    costs: Sequence[float], outcomes: Mapping[tuple[bool, ...], int]
) -> list[int]:
    """Order rules by rejections per cost, counting only documents that no earlier rule rejects.

    ``outcomes`` maps each tuple of per-rule failure flags to its document count. Ties are broken by
    lower cost, then by original order.
    """
    pending = sorted(range(len(costs)), key=costs.__getitem__)
    order = []
    while pending:
        remaining = [
            (fails, n)
            for fails, n in outcomes.items()
            if not any(fails[i] for i in order)
        ]
        scores = [
            sum(n * fails[i] for fails, n in remaining) / max(costs[i], 1e-9)
            for i in pending
        ]
        order.append(pending.pop(scores.index(max(scores))))
    return order


def plan_cascade(
    documents: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    sample_rows: int = SAMPLE_ROWS,
) -> list[QualityRule]:
    """Order the rules to minimize work on a random sample of about ``sample_rows`` documents."""

    def profile_rules(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            failure_masks, costs = [], []
            for rule in rules:
                metrics = Measures(chunk["text"])
                start_time = time.thread_time()
                failure_masks.append(rule.rejects(metrics))
                costs.append((time.thread_time() - start_time) / chunk.num_rows)
            outcomes = np.column_stack(failure_masks).tolist()
            yield pa.record_batch(
                {"fails": outcomes, "costs": [costs] * chunk.num_rows}
            )

    if len(rules) < 2:
        return list(rules)
    text_df = select_text_columns(documents).select("text")
    sample_df = text_df.sample(min(1.0, sample_rows / max(text_df.count(), 1)), seed=0)
    profile_df = sample_df.mapInArrow(
        profile_rules, "fails array<boolean>, costs array<double>"
    )
    seconds = F.array(*(F.sum(F.col("costs")[i]) for i in range(len(rules))))
    stats = (
        profile_df.groupBy("fails")
        .agg(F.count("*").alias("n"), seconds.alias("costs"))
        .collect()
    )
    costs = [sum(row.costs[i] for row in stats) for i in range(len(rules))]
    return [
        rules[i]
        for i in order_by_rejections_per_cost(
            costs, {tuple(row.fails): row.n for row in stats}
        )
    ]


def _find_first_failed_rules(
    metrics: Measures, cascade: Sequence[QualityRule]
) -> pa.Array:
    """Return the name of the first rule that rejects each text, or null if none does."""
    first_failed = np.full(len(metrics.n_words), len(cascade))
    remaining = np.arange(len(first_failed))
    for i, rule in enumerate(cascade):
        rejected = rule.rejects(metrics)
        first_failed[remaining[rejected]] = i
        if rejected.all():
            break
        remaining = remaining[~rejected]
        metrics = metrics.only(~rejected)
    return pa.array([*(rule.name for rule in cascade), None], pa.string()).take(
        first_failed
    )


def evaluate_quality(
    documents: DataFrame,
    cascade: Sequence[QualityRule] | None = None,
    report: Sequence[str] = (),
    carry: Sequence[str] = (),
) -> DataFrame:
    """Apply a cascade to every document, by default the standard rules in ``plan_cascade`` order.

    Returns one row per input row: ``doc_id``, the input columns named in ``carry``, the
    ``Measures`` named in ``report``, ``kept`` and ``rejected_by``. Reported metrics are computed
    for every document; the others only for documents that reach a rule that needs them.

    Null or blank text has all-zero metrics and is rejected as too short; long text is not
    truncated. A ratio exactly at a threshold passes. Rows are evaluated independently, so null or
    duplicate ids and duplicate rows have no effect. Other columns are ignored, and empty input
    produces empty output.
    """
    rules = plan_cascade(documents) if cascade is None else cascade
    text_df = select_text_columns(
        documents, *(name for name in carry if name != "text")
    )

    def apply_rules(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            metrics = Measures(chunk["text"])
            columns = {name: chunk[name] for name in ("doc_id", *carry)}
            columns |= {name: getattr(metrics, name) for name in report}
            failures = _find_first_failed_rules(metrics, rules)
            yield pa.record_batch(
                columns | {"kept": failures.is_null(), "rejected_by": failures}
            )

    schema = text_df.select("doc_id", *carry).schema
    for name in report:
        schema = schema.add(name, "long")
    return text_df.mapInArrow(
        apply_rules, schema.add("kept", "boolean").add("rejected_by", "string")
    )
