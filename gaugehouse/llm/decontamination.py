"""Detect benchmark items in a corpus, including copies with changed numbers, names and units.

Items and documents are converted to templates, and their token windows are joined on hash. Matches
with the same offset between item and document form an alignment. An alignment is a
re-parameterisation if its placeholder bindings are consistent: values that are equal in the item
are equal in the document, and distinct names stay distinct. Only built-in Spark functions are used;
unless the benchmark is too large to broadcast, only the matches are shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugehouse.llm.corpus import select_text_columns, with_row_key, workspace
from gaugehouse.llm.templates import (
    NAME,
    is_placeholder,
    build_template,
    tokenize_text,
    lowercase_tokens,
)
from gaugehouse.operators.joins import fits_in_memory, join_lookup, salted_join
from gaugehouse.sources.scratch import materialize

_SEGMENT_TOKENS = 256


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for matching a benchmark item.

    Windows span ``window`` tokens, or the whole item if it is shorter. An alignment whose windows
    cover fewer than ``min_fixed`` non-placeholder tokens would match any numeric table, so only its
    verbatim windows count. An item is reported once at least ``min_tokens`` of its tokens, or a
    ``min_share`` fraction of them, are matched. Items shorter than ``min_fixed`` tokens are too
    generic and are never reported.
    """

    window: int = 8
    min_fixed: int = 4
    min_tokens: int = 13
    min_share: float = 0.6

    def __post_init__(self):
        if not 1 <= self.min_fixed <= self.window:
            raise ValueError("min_fixed must lie between 1 and the window's length")


def _build_templates(tokenized: DataFrame, key: str) -> DataFrame:
    normalized = tokenized.select(
        key, "tokens", lowercase_tokens(F.col("tokens")).alias("values")
    )
    template = build_template(F.col("tokens"), F.col("values")).alias("template")
    return normalized.select(key, "values", template)


def _hash_windows(
    templated: DataFrame, key: str, widths: Column, max_width: int
) -> DataFrame:
    """Return one row per sliding template window, with its ``place``, ``width`` and ``hash``.

    Each row still references its text's arrays. Splitting them into overlapping segments first
    keeps rows small regardless of text length.
    """

    def slice_segment(origin: Column) -> Column:
        slices = (
            F.slice(column, origin + 1, _SEGMENT_TOKENS + max_width - 1).alias(column)
            for column in ("values", "template")
        )
        return F.struct(origin.alias("origin"), *slices)

    origins = F.sequence(F.lit(0), F.size("template"), F.lit(_SEGMENT_TOKENS))
    segments = templated.select(
        key, F.inline_outer(F.transform(origins, slice_segment))
    )
    exploded = segments.select(
        "*", F.posexplode_outer("template").alias("step", "first")
    )
    offset, width = F.col("step"), F.col("width")
    tokens = (
        F.when(width > i, F.get("template", offset + i)) for i in range(max_width)
    )
    return (
        exploded.withColumn("width", widths)
        .filter((offset < _SEGMENT_TOKENS) & (offset + width <= F.size("template")))
        .withColumns(
            {"place": F.col("origin") + offset, "hash": F.xxhash64(width, *tokens)}
        )
    )


def _slice_window(column: str) -> Column:
    return F.slice(column, F.col("step") + 1, F.col("width"))


def _build_benchmark_index(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    """Index each item's windows, adding a lowercase variant for copies whose case hides names."""
    items = benchmark.select("item_id", F.col("text").cast("string")).distinct()
    item = F.struct("item_id", F.xxhash64("text").alias("wording")).alias("item")
    tokens = tokenize_text(F.col("text"))
    variants = items.select(
        item, F.explode(F.array(tokens, lowercase_tokens(tokens))).alias("tokens")
    )
    templated = _build_templates(
        variants.filter(F.size("tokens") >= config.min_fixed), "item"
    )
    width = F.least(F.size("template"), F.lit(config.window))
    return (
        _hash_windows(templated, "item", width, config.window)
        .select(
            "hash",
            "item",
            F.size("template").alias("item_tokens"),
            F.col("place").alias("item_place"),
            _slice_window("template").alias("parts"),
            _slice_window("values").alias("asked"),
        )
        .distinct()
    )


def _match_windows(
    keyed_docs: DataFrame, index: DataFrame, config: MatchConfig
) -> DataFrame:
    widths = sorted(index.agg(F.collect_set(F.size("parts"))).first()[0]) or [
        config.window
    ]
    width = F.lit(widths[0]) if len(widths) == 1 else F.explode(F.lit(widths))
    tokenized = keyed_docs.select(
        "row_key", tokenize_text(F.col("text")).alias("tokens")
    )
    windows = _hash_windows(
        _build_templates(tokenized, "row_key"), "row_key", width, widths[-1]
    )
    doc_columns = ("row_key", "place", _slice_window("values").alias("found"))
    if fits_in_memory(index, max_rows=1_000_000):
        return windows.join(F.broadcast(index), "hash").select(
            *doc_columns, *index.columns
        )
    hashes = index.select("hash").distinct()
    if fits_in_memory(hashes, max_rows=8_000_000):
        windows = windows.join(F.broadcast(hashes), "hash", "left_semi")
    return salted_join(
        materialize(windows.select(*doc_columns, "hash"), "windows"), index, ["hash"]
    )


def _bindings_are_consistent(bindings: Column) -> Column:
    """Check that distinct (parts, asked, found) triples map values once and names one-to-one."""
    names = F.filter(bindings, lambda binding: binding["parts"] == NAME)
    return (F.size(F.array_distinct(bindings["asked"])) == F.size(bindings)) & (
        F.size(F.array_distinct(names["found"])) == F.size(names)
    )


def _collect_array_union(arrays: Column) -> Column:
    return F.array_distinct(F.flatten(F.collect_set(arrays)))


def _detect_leaks(
    keyed_docs: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return one row per matching (document, benchmark item) pair.

    Verbatim windows always count. Other windows count only in a consistent alignment with enough
    non-placeholder tokens.
    """
    with workspace(keyed_docs.sparkSession, "leaks") as persist_result:
        index = materialize(_build_benchmark_index(benchmark, config), "items")
        is_verbatim = F.col("asked") == F.col("found")
        positions = F.sequence("item_place", F.col("item_place") + F.size("parts") - 1)
        fixed_positions = F.filter(
            positions, lambda _, i: ~is_placeholder(F.get("parts", i))
        )
        bindings = F.filter(
            F.arrays_zip("parts", "asked", "found"),
            lambda x: is_placeholder(x["parts"]),
        )
        pair_keys = ("row_key", "item", "item_tokens")
        alignments = (
            _match_windows(keyed_docs, index, config)
            .groupBy(*pair_keys, F.col("place") - F.col("item_place"))
            .agg(
                _collect_array_union(positions).alias("aligned"),
                _collect_array_union(F.when(is_verbatim, positions)).alias("verbatim"),
                _collect_array_union(fixed_positions).alias("fixed"),
                _collect_array_union(bindings).alias("bindings"),
            )
        )
        has_min_fixed = F.size("fixed") >= config.min_fixed
        valid_positions = F.when(
            has_min_fixed & _bindings_are_consistent(F.col("bindings")),
            F.col("aligned"),
        )
        pairs = alignments.groupBy(*pair_keys).agg(
            F.size(_collect_array_union(F.coalesce(valid_positions, "verbatim"))).alias(
                "matched_tokens"
            ),
            F.size(_collect_array_union(F.col("verbatim"))).alias("verbatim_tokens"),
        )
        threshold = F.least(
            F.col("item_tokens") * config.min_share, F.lit(config.min_tokens)
        )
        return persist_result(pairs.filter(F.col("matched_tokens") >= threshold))


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the matches behind ``flag_contamination``, one row per (document, item) pair.

    The columns are ``doc_id``, ``item_id`` and the item's token counts: ``item_tokens`` (total),
    ``matched_tokens`` and ``verbatim_tokens``.
    """
    keyed_docs = with_row_key(select_text_columns(documents))
    leaks = _detect_leaks(keyed_docs, benchmark, config).join(
        keyed_docs["row_key", "doc_id"], "row_key"
    )
    return leaks.select(
        "doc_id", "item.item_id", "item_tokens", "matched_tokens", "verbatim_tokens"
    )


def flag_contamination(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Flag documents that contain benchmark items (``item_id``, ``text``).

    Return one row per input row with ``doc_id``, ``contaminated`` and ``n_items`` matched, plus the
    ``item_id``, ``coverage`` (0 to 1) and ``reparameterised`` flag of the item with the highest
    coverage. Ties go to the smallest id. Matching ignores case, punctuation and whitespace.

    Null or empty text on either side matches nothing, and long text is not truncated. Rows with a
    null or duplicate ``doc_id`` are evaluated independently. Duplicate items count once, and items
    with a null id still match. Other columns are ignored. An empty corpus returns no rows, and an
    empty benchmark flags no documents.
    """
    keyed_docs = with_row_key(select_text_columns(documents))
    match_rank = F.struct(
        (1 - F.col("matched_tokens") / F.col("item_tokens")).alias("missed"),
        F.col("item.item_id"),
        (F.col("verbatim_tokens") < F.col("matched_tokens")).alias("changed"),
    )
    leaks_by_doc = _detect_leaks(keyed_docs, benchmark, config).groupBy("row_key")
    summary = leaks_by_doc.agg(
        F.count("*").alias("n_items"), F.min(match_rank).alias("best")
    )
    return keyed_docs.join(summary, "row_key", "left").select(
        "doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        "best.item_id",
        F.coalesce(1 - F.col("best.missed"), F.lit(0.0)).alias("coverage"),
        F.coalesce("best.changed", F.lit(False)).alias("reparameterised"),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    carry: Sequence[str] = (),
) -> DataFrame:
    """Drop rows flagged by ``flag_contamination``, returning ``doc_id``, ``text`` and ``carry``."""
    keyed_docs = with_row_key(select_text_columns(documents, *carry))
    contaminated_keys = _detect_leaks(keyed_docs, benchmark, config).select("row_key")
    return join_lookup(keyed_docs, contaminated_keys, ["row_key"], "left_anti").drop(
        "row_key"
    )
