"""Predefined corpus jobs with the signature ``(spark, data_dir)``.

Each job applies one operator to a whole table and returns a result compact enough to store and
compare between runs: texts, token ids and spans are summarized as counts and digests.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugehouse.llm.decontamination import flag_contamination
from gaugehouse.llm.extraction import extract_main_text
from gaugehouse.llm.jaccard import group_near_duplicates
from gaugehouse.llm.lexicon import learn_abusive_words
from gaugehouse.llm.licenses import scan_licenses
from gaugehouse.llm.packing import pack_documents
from gaugehouse.llm.personal import scan_pii
from gaugehouse.llm.quality import (
    REPETITIVE,
    RULES,
    TOO_SHORT,
    QualityRule,
    evaluate_quality,
    lexicon_rule,
    plan_cascade,
)
from gaugehouse.llm.secrets import scan_secrets
from gaugehouse.llm.substrings import remove_repeated_passages
from gaugehouse.llm.urls import classify_urls
from gaugehouse.sources.files import Location

URL_RULES = {
    "net/": "block",
    "example.net/en/": "allow",
    "example.com/de/": "block",
    "org/fr/": "allow",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def build_quality_rules(spark: SparkSession, data_dir: str) -> tuple[QualityRule, ...]:
    """Return the standard quality rules, plus a learned one if labelled documents are available."""
    tables = ("documents", "labels")
    if not all(
        Location(spark, f"{data_dir}/{name}.parquet").exists() for name in tables
    ):
        return RULES
    abusive_words = learn_abusive_words(
        *(read_table(spark, data_dir, name) for name in tables)
    )
    return (*RULES, lexicon_rule("learned_abuse", abusive_words))


def _listed(spans: Column) -> Column:
    formatted = F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(formatted, ",")


def _build_span_report(scanned_df: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Report per-kind counts and a digest of the pattern-matched spans, and list all spans."""

    def filter_spans(*selected_kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*selected_kinds))

    return scanned_df.select(
        "doc_id",
        *(F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        F.sha2(_listed(filter_spans(*kinds)), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 35-word windows and report word counts and a digest of each remaining text."""
    deduplicated_df = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and report the position of each segment."""
    return build_packing_report(
        pack_documents(read_table(spark, data_dir, "documents"))
    )


def build_packing_report(packed_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Report the boundaries of each packed segment with a checksum of its token ids."""
    checksum = F.crc32("ids").alias("ids_crc32")
    position_cols = ("doc_tokens", "sequence_id", "offset")
    return packed_df.select(
        "doc_id", "start", "length", checksum, *position_cols, *extra_cols
    )


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose word trigrams have a Jaccard similarity of at least 0.9."""
    return group_near_duplicates(
        read_table(spark, data_dir, "documents"), width=3, similarity=0.9
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page and add its length in code points."""
    extracted_df = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted_df.withColumn("n_chars", F.length("text").cast("long"))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's password assignments, access keys, hex strings and random strings."""
    scanned_df = scan_secrets(read_table(spark, data_dir, "documents"))
    return _build_span_report(scanned_df, ("assign", "access", "hex"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's basic metrics, whether it fails a base rule and the cascade result."""
    metric_names = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    documents = read_table(spark, data_dir, "documents")
    cascade = plan_cascade(documents, build_quality_rules(spark, data_dir))
    quality_df = evaluate_quality(documents, cascade, report=metric_names)
    # Rules access metrics by attribute name, so they also work on the reported DataFrame columns.
    base_failed = TOO_SHORT.rejects(quality_df) | REPETITIVE.rejects(quality_df)
    return quality_df.select(
        "doc_id", *metric_names, base_failed.alias("base_failed"), "kept"
    )


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to the default classifier."""
    classified_df = classify_urls(read_table(spark, data_dir, "pages"), rules=URL_RULES)
    score = F.round("score", 4).alias("score")
    return classified_df.select("page_id", "host", "path", "rule", "verdict", score)


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing a benchmark item, even with altered numbers, names or units."""
    documents = read_table(spark, data_dir, "documents")
    return flag_contamination(documents, read_table(spark, data_dir, "benchmark"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's emails, IP addresses, card and phone numbers, and CRF-detected PII."""
    scanned_df = scan_pii(read_table(spark, data_dir, "documents"))
    return _build_span_report(scanned_df, ("email", "ip", "card", "phone"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licences, their strictest category and the matching sentences."""
    scanned_df = scan_licenses(read_table(spark, data_dir, "documents"))
    formatted_cols = (
        F.array_join(name, ",").alias(name) for name in ("licenses", "sentences")
    )
    return scanned_df.select("doc_id", "category", *formatted_cols)
