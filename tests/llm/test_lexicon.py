"""Tests for learning the abusive-word lexicon. The insults in these texts are synthetic."""

import pyarrow as pa

import corpus_pipeline
from gaugehouse.llm.lexicon import learn_abusive_words
from gaugehouse.llm.quality import Measures, evaluate_quality, lexicon_rule
from gaugehouse.llm.queries import read_table
from gaugehouse.session import literal_frame
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    build_corpus,
    enumerate_texts,
    generate_text,
    with_conflicting_columns,
)

TOXIC_TEXTS = [
    f"{generate_text(n, 20)} Zorp! {generate_text(50 + n, 9)} gnäx, {generate_text(90 + n, 9)}"
    for n in range(8)
]


def build_labels(spark, rows: list[tuple[int | None, int | None]]):
    return with_conflicting_columns(
        literal_frame(spark, rows, "doc_id long, toxic int")
    )


def test_learns_only_words_shared_by_independent_toxic_texts(spark):
    near_duplicates = [f"{generate_text(200, 60)} copy{n % 30}" for n in range(60)]
    toxic = [
        *(f"the {text}" for text in TOXIC_TEXTS),
        *near_duplicates,
        *EDGE_CASE_TEXTS,
    ]
    clean = [f"the {generate_text(300 + n, 20)}" for n in range(8)] + [
        generate_text(400, 50_000)
    ]
    labels = [
        (doc_id, int(doc_id < len(toxic))) for doc_id in range(len(toxic + clean))
    ]
    labels += [(0, 0), (1, 1), (2, None), (None, 1), (-1, 1)]
    documents = build_corpus(spark, enumerate_texts(*toxic, *clean))
    assert sorted(learn_abusive_words(documents, build_labels(spark, labels))) == [
        "gnäx",
        "zorp",
    ]
    assert learn_abusive_words(documents, build_labels(spark, [])) == []


def test_odds_are_exact_for_frequent_words(spark):
    toxic = [
        f"zorp {generate_text(n, 30)} {'gnäx' * (n > 0)} {generate_text(1000 + n, 30)}"
        for n in range(180)
    ]
    clean = [
        f"zorp {generate_text(2000 + n, 30)} gnäx {generate_text(3000 + n, 30)}"
        for n in range(30)
    ]
    labels = build_labels(
        spark,
        [(doc_id, int(doc_id < len(toxic))) for doc_id in range(len(toxic + clean))],
    )
    assert learn_abusive_words(
        build_corpus(spark, enumerate_texts(*toxic, *clean)), labels
    ) == ["zorp"]


def test_rule_requires_two_distinct_words_and_density_above_half_percent():
    boundary_texts = (
        f"zorp gnäx {generate_text(0, n_words - 2)}" for n_words in (399, 400)
    )
    measures = Measures(
        pa.array([None, "", "zorp zorp", "(ZORP) Gnäx!", *boundary_texts])
    )
    rejected = lexicon_rule("rude", ["Zorp", "gnäx"]).rejects(measures)
    assert rejected.tolist() == [False, False, False, True, True, False]
    assert not lexicon_rule("rude", []).rejects(measures).any()


def test_quality_stage_learns_from_labels_in_data_dir(spark, tmp_path):
    build_corpus(spark, enumerate_texts(*TOXIC_TEXTS)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    build_labels(spark, [(doc_id, 1) for doc_id in range(8)]).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    unseen_df = build_corpus(
        spark,
        enumerate_texts(f"gnäx {generate_text(500, 40)} zorp", generate_text(501, 40)),
    )
    filtered_df = corpus_pipeline.filter_quality(spark, unseen_df, str(tmp_path))
    assert collect_by_doc_id(filtered_df, "text") == [generate_text(501, 40)]


def test_rejects_only_toxic_documents_in_held_out_set(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    documents, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    rule = lexicon_rule(
        "rude", learn_abusive_words(documents, labels.filter("doc_id % 4 != 0"))
    )
    held_out_df = documents.join(labels.filter("doc_id % 4 = 0"), "doc_id")
    results = evaluate_quality(held_out_df, [rule], carry=["toxic"]).collect()
    toxic_kept_flags = [row.kept for row in results if row.toxic]
    assert sum(toxic_kept_flags) < 0.15 * len(toxic_kept_flags)
    assert all(row.kept for row in results if not row.toxic)
