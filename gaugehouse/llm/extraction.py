"""Extract the main text of web pages using per-host wrapper induction.

Each host's most common DOM outline is its reference (``model``). Simple tree matching aligns every
other outline with it, assigning each text block a slot that is consistent across the host's pages.
Text that is constant within a slot is template boilerplate, as is any slot with high link density;
the varying text in the remaining slots is content. Elements whose markup identifies them as
boilerplate are removed first, because adverts and comments also vary between pages.

Each page is parsed once and each distinct outline is aligned once. Statistics are computed as
aggregations over all pages, so there is no limit on the number of pages per host.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from gaugehouse.llm.corpus import workspace
from gaugehouse.llm.dom import parse_page, slots_of
from gaugehouse.llm.urls import extract_host
from gaugehouse.llm.words import as_bytes, iter_chunks
from gaugehouse.operators.joins import join_lookup
from gaugehouse.sources.scratch import materialize

_BLOCKS_TYPE = pa.list_(
    pa.struct(
        {
            "node": pa.int32(),
            "text": pa.string(),
            "link_chars": pa.int32(),
            "marked": pa.bool_(),
        }
    )
)
_LAYOUT_KEY = ["host", "layout"]


@dataclass(frozen=True)
class TemplateThresholds:
    """Thresholds for classifying text and slots as template boilerplate.

    Template text must appear in its slot on at least ``constant_share`` of the pages that populate
    the slot, and on at least ``min_pages`` distinct pages (``min_article_pages`` inside a marked
    article). A slot outside any marked article is a menu if more than ``link_share`` of its
    characters are link text.
    """

    constant_share: float = 0.8
    min_pages: int = 2
    min_article_pages: int = 5
    link_share: float = 0.6


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        pages = [
            parse_page((html or b"").decode(errors="replace"))
            for html in as_bytes(chunk["text"])
        ]
        outlines, blocks = zip(*pages, strict=True)
        parsed = chunk.drop_columns("text").append_column("outline", pa.array(outlines))
        yield parsed.append_column("blocks", pa.array(blocks, _BLOCKS_TYPE))


def _align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        slots = list(
            map(slots_of, batch["outline"].to_pylist(), batch["model"].to_pylist())
        )
        yield batch.select(_LAYOUT_KEY).append_column(
            "slots", pa.array(slots, pa.list_(pa.string()))
        )


def _parse_pages(pages: DataFrame) -> DataFrame:
    url = F.col("url").cast("string")
    html = F.col("html").cast("string").alias("text")
    df = pages.select(
        F.col("page_id").cast("long"), url, extract_host(url).alias("host"), html
    )
    schema = df.drop("text").schema.add("outline", "string")
    schema = schema.add("blocks", from_arrow_type(_BLOCKS_TYPE))
    return df.mapInArrow(_parse_batches, schema).withColumn(
        "layout", F.xxhash64("outline")
    )


def _align_slots(parsed: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``slot`` for every host and layout."""
    outlines = parsed.groupBy(*_LAYOUT_KEY, "outline").count()
    most_common = F.max(F.struct("count", "outline"))["outline"].alias("model")
    with_model = join_lookup(
        outlines, outlines.groupBy("host").agg(most_common), ["host"]
    )
    aligned = with_model.mapInArrow(
        _align_batches, "host string, layout long, slots array<string>"
    )
    nodes = aligned.select(*_LAYOUT_KEY, F.posexplode("slots").alias("node", "name"))
    return nodes.select(*_LAYOUT_KEY, "node", F.xxhash64("host", "name").alias("slot"))


def _detect_template_slots(
    parsed: DataFrame, slots: DataFrame, thresholds: TemplateThresholds
) -> DataFrame:
    """Return template slots with their ``is_menu`` flag and ``constants`` (text hashes).

    Pages with identical text count once, so duplicated articles are not mistaken for template text.
    """
    blocks = parsed.select(
        *_LAYOUT_KEY, F.xxhash64("blocks.text").alias("page"), F.inline("blocks")
    )
    hashed_blocks = blocks.withColumns(
        {"chars": F.length("text"), "text": F.xxhash64("text")}
    )
    per_page = (
        join_lookup(hashed_blocks, slots, [*_LAYOUT_KEY, "node"])
        .groupBy("slot", "page")
        .agg(
            F.collect_set("text").alias("texts"),
            F.max("marked").alias("marked"),
            F.sum("chars").alias("chars"),
            F.sum("link_chars").alias("link_chars"),
        )
    )
    page_slots = materialize(per_page, "slots")
    is_menu = ~F.max("marked") & (
        F.sum("link_chars") > thresholds.link_share * F.sum("chars")
    )
    min_pages = F.when(F.max("marked"), thresholds.min_article_pages).otherwise(
        thresholds.min_pages
    )
    required_pages = F.greatest(min_pages, thresholds.constant_share * F.count("*"))
    slot_stats = page_slots.groupBy("slot").agg(
        is_menu.alias("is_menu"), required_pages.alias("needed")
    )
    text_counts = (
        page_slots.select("slot", F.explode("texts").alias("text"))
        .groupBy("slot", "text")
        .count()
    )
    recurring_texts = text_counts.where(
        F.col("count") >= min(thresholds.min_pages, thresholds.min_article_pages)
    )
    constant_texts = join_lookup(recurring_texts, slot_stats, ["slot"]).where(
        "count >= needed"
    )
    constants = constant_texts.groupBy("slot").agg(
        F.collect_list("text").alias("constants")
    )
    return constants.join(slot_stats.where("is_menu"), "slot", "full")


def _induce_wrappers(parsed: DataFrame, thresholds: TemplateThresholds) -> DataFrame:
    """Return ``menus`` (node ids) and ``constants`` (hashes) per layout with template slots."""
    slots = materialize(_align_slots(parsed), "alignments")
    templates = materialize(
        _detect_template_slots(parsed, slots, thresholds), "templates"
    )
    node_text_hashes = F.transform(
        "constants", lambda text_hash: F.xxhash64("node", text_hash)
    )
    return (
        join_lookup(slots, templates, ["slot"])
        .groupBy(_LAYOUT_KEY)
        .agg(
            F.collect_list(F.when(F.col("is_menu"), F.col("node"))).alias("menus"),
            F.flatten(F.collect_list(node_text_hashes)).alias("constants"),
        )
    )


def extract_main_text(
    pages: DataFrame, thresholds: TemplateThresholds = TemplateThresholds()
) -> DataFrame:
    """Extract the main text from each (``page_id``, ``url``, ``html``) row.

    Returns ``page_id``, ``url`` and ``text``. Character references are decoded, whitespace within a
    block is collapsed to a single space, and blocks are joined in page order with a blank line.

    Null or empty HTML yields empty text; long HTML is not truncated. A page with no host, or the
    only page on its host, has no wrapper, so only boilerplate identified by its markup is removed.
    If outlines tie for most common, the last in sort order is the reference. Ids are not used and
    may be null or duplicated. Duplicate rows count once in template detection, and each gets an
    output row. Other columns are ignored, and empty input yields empty output.
    """
    spark = pages.sparkSession
    with workspace(spark, "pages") as save_result:
        parsed = save_result(_parse_pages(pages))
    with workspace(spark, "wrappers") as save_result:
        wrappers = save_result(
            _induce_wrappers(parsed.where(F.col("host") != ""), thresholds)
        )
    content = F.filter(
        "blocks",
        lambda block: F.col("menus").isNull()
        | ~F.array_contains("menus", block["node"])
        & ~F.array_contains(
            "constants", F.xxhash64(block["node"], F.xxhash64(block["text"]))
        ),
    )
    text = F.array_join(content["text"], "\n\n").alias("text")
    return join_lookup(parsed, wrappers, _LAYOUT_KEY, "left").select(
        "page_id", "url", text
    )
