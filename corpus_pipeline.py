"""Turn raw documents into packed training sequences in five stages.

Each stage takes ``(spark, docs, sf_dir)`` and processes the previous stage's output. All but the
last return the columns of ``documents`` and ignore any others. ``lang``, ``source`` and ``doc_id``
pass through unchanged and may be null; empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugehouse.llm.corpus import workspace
from gaugehouse.llm.decontamination import drop_contaminated
from gaugehouse.llm.jaccard import drop_near_duplicates
from gaugehouse.llm.packing import assemble_sequences, pack_documents
from gaugehouse.llm.quality import evaluate_quality, plan_cascade
from gaugehouse.llm.queries import build_packing_report, read_table, build_quality_rules
from gaugehouse.llm.secrets import scan_secrets
from gaugehouse.session import build_session
from gaugehouse.sources.exports import export_table
from gaugehouse.sources.files import Location
from gaugehouse.sources.scratch import materialize, short_lived
from gaugehouse.sources.store import table_like

METADATA_COLUMNS = ("lang", "source", "n_chars")
COLUMNS = ("doc_id", "text", *METADATA_COLUMNS)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass every quality rule, including one trained on labels in ``sf_dir``.

    Null and empty texts are dropped as too short. Duplicate rows are all kept or all dropped.
    """
    cascade = plan_cascade(docs, build_quality_rules(spark, sf_dir))
    return (
        evaluate_quality(docs, cascade, carry=("text", *METADATA_COLUMNS))
        .filter("kept")
        .select(*COLUMNS)
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ``doc_id`` per near-duplicate cluster (5-word shingles, Jaccard >= 0.8).

    Duplicate rows are reduced to one. Texts without words never match, so all of them are kept.
    """
    return drop_near_duplicates(docs, carry=METADATA_COLUMNS)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``.

    Null and empty texts are kept. Duplicate rows are all kept or all dropped.
    """
    return drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark"), carry=METADATA_COLUMNS
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask each secret and update ``n_chars``.

    No rows are dropped. Rows without secrets, including null and empty texts, are unchanged.
    """
    n_chars = F.when(F.size("spans") > 0, F.length("masked")).otherwise(
        F.col("n_chars")
    )
    scanned = scan_secrets(docs, carry=METADATA_COLUMNS)
    return scanned.withColumns({"text": F.col("masked"), "n_chars": n_chars}).select(
        *COLUMNS
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return one row per chunk, with its ``ids``.

    Every row is packed, including duplicates. A null or empty text yields only the end token.
    """
    return build_packing_report(pack_documents(docs), "ids")


STAGES = [
    ("quality_rules", filter_quality),
    ("ngram_jaccard_join", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ``STAGES`` on ``documents`` in ``sf_dir``, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with workspace(spark, "corpus") as persist_result:
        for name, stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir), name)
        return persist_result(final_stage(spark, docs, sf_dir))


def write_training_sequences(
    spark: SparkSession, sf_dir: str, output: str
) -> dict[str, int]:
    """Write each stage's result to ``<output>/<name>.parquet`` and return the row counts.

    The last table, ``sequences``, holds the padded training rows. Tables are written atomically
    and existing ones are not recomputed, so an interrupted run resumes at its first missing
    table. Use a different ``output`` for different input documents.
    """
    steps = [
        *STAGES,
        ("sequences", lambda spark, chunks, sf_dir: assemble_sequences(chunks)),
    ]
    docs = read_table(spark, sf_dir, "documents")
    counts = {"documents": docs.count()}
    for name, step in steps:
        if not Location(spark, f"{output}/{name}.parquet").exists():
            with short_lived():
                result = step(spark, docs, sf_dir)
                export_table(table_like(name, result), result, output)
        docs = read_table(spark, output, name)
        counts[name] = docs.count()
    return counts


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="the folder for each stage's table; a rerun resumes there"
    )
    args = parser.parse_args()
    for table, count in write_training_sequences(
        build_session(), args.data, args.output
    ).items():
        print(f"{table:<20}{count:>16,} rows")
