"""Tests for the pipeline on synthetic cases and for the built-in jobs. The secret here is fake."""

import os
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from gaugehouse.llm import queries, statements
from gaugehouse.llm.packing import TOKENIZER_FILE
from gaugehouse.llm.secrets import MASK
from gaugehouse.llm.tokens import TOKEN_ID_DTYPE
from gaugehouse.session import literal_frame
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    build_corpus,
    enumerate_texts,
    generate_text,
)
from tests.support import assert_tables_equal, run_sql

BENCHMARK_ITEM = generate_text(90, 30)


@pytest.fixture
def folder(spark, tmp_path) -> str:
    benchmark_df = literal_frame(
        spark, [(0, BENCHMARK_ITEM)], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_applies_all_stages_and_preserves_clean_documents(spark, folder):
    rows = enumerate_texts(
        generate_text(0, 600),
        generate_text(1, 200).upper(),
        generate_text(1, 200),
        generate_text(1, 200),
        f"{generate_text(1, 200)} and a little more",
        f"{generate_text(2, 100)} {BENCHMARK_ITEM}",
        f"{generate_text(3, 50)} password: hunter22 {generate_text(4, 50)}",
        None,
    )
    build_corpus(spark, rows).write.parquet(f"{folder}/documents.parquet")
    tokens_by_doc = {}
    for chunk in corpus_pipeline.run(spark, folder).orderBy("start").collect():
        assert chunk.ids_crc32 == zlib.crc32(chunk.ids)
        tokens_by_doc.setdefault(chunk.doc_id, []).extend(
            np.frombuffer(chunk.ids, TOKEN_ID_DTYPE).tolist()
        )
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}")
    assert {
        doc_id: tokenizer.decode(ids[:-1]) for doc_id, ids in tokens_by_doc.items()
    } == {
        0: generate_text(0, 600),
        2: generate_text(1, 200),
        6: f"{generate_text(3, 50)} {MASK} {generate_text(4, 50)}",
    }


def test_interrupted_run_resumes_from_first_missing_table(spark, folder, monkeypatch):
    def failing_stage(spark, docs, sf_dir):
        return docs.withColumn("text", F.raise_error(F.lit("cut off")).cast("string"))

    def run_with_stages(quality_stage, packing_stage):
        stages = [("quality_rules", quality_stage), ("packing", packing_stage)]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        return corpus_pipeline.write_training_sequences(spark, folder, f"{folder}/out")

    rows = enumerate_texts(generate_text(0, 20), "too short", generate_text(1, 20))
    build_corpus(spark, rows).write.parquet(f"{folder}/documents.parquet")
    with pytest.raises(Exception, match="cut off"):
        run_with_stages(corpus_pipeline.filter_quality, failing_stage)
    counts = run_with_stages(failing_stage, corpus_pipeline.pack)
    assert counts == {"documents": 3, "quality_rules": 2, "packing": 2, "sequences": 1}
    sequence = spark.read.parquet(f"{folder}/out/sequences.parquet").first()
    assert [chunk.doc_id for chunk in sequence.boundaries] in ([0, 2], [2, 0])
    assert len(sequence.input_ids) == 1024


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows(spark, folder, name, stage):
    clean_rows = [
        (None, generate_text(1, 20)),
        (7, generate_text(2, 20)),
        (7, generate_text(2, 20)),
        (7, generate_text(3, 50_000)),
    ]
    rows = enumerate_texts(*EDGE_CASE_TEXTS) + clean_rows
    result = stage(spark, build_corpus(spark, rows), folder)
    if name == "packing":
        assert result.filter("start = 0").count() == len(rows)
        return
    expected = {"quality_rules": clean_rows, "ngram_jaccard_join": set(rows)}.get(
        name, rows
    )
    assert (
        result.dtypes == build_corpus(spark, []).select(*corpus_pipeline.COLUMNS).dtypes
    )
    assert Counter(map(tuple, result.select("doc_id", "text").collect())) == Counter(
        expected
    )


@pytest.mark.parametrize(
    "job",
    [
        queries.substring_dedup,
        queries.packing,
        queries.ngram_jaccard_join,
        queries.html_extraction,
        queries.secret_scan,
        queries.quality_rules,
        queries.url_filter,
        queries.decontamination,
        queries.personal_data,
        queries.license_scan,
        corpus_pipeline.run,
    ],
)
def test_job_returns_no_rows_for_empty_tables(spark, small_data, tmp_path, job):
    for name in ("documents.parquet", "pages.parquet", "benchmark.parquet"):
        pq.write_table(
            pq.read_schema(f"{small_data}/{name}").empty_table(), tmp_path / name
        )
    assert job(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (queries.substring_dedup, statements.WORDS_OUTSIDE_REPEATS),
        (queries.ngram_jaccard_join, statements.TRIGRAM_GROUPS),
    ],
    ids=["substrings", "jaccard"],
)
def test_job_matches_sql_reference(spark, medium_data, job, statement):
    assert_tables_equal(
        job(spark, medium_data).toArrow(), run_sql(statement, medium_data)
    )
