"""Test the pipeline end to end on a small corpus with injected test cases. The email address is synthetic."""

from __future__ import annotations

import pytest

import corpus_pipeline
from markbook.llm import bpe, queries
from markbook.scratch import materialize
from tests.llm.corpus import (
    create_df,
    preserves_conflicting_columns,
    random_text,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LETTERS = "aeinrst"
BENCHMARK_TEXT = random_text(25, 1000, LETTERS)
CLEAN_TEXTS = {n: random_text(3_000 if n == 0 else 60, n, LETTERS) for n in range(6)}
PII_BASE_TEXT = random_text(60, 11, LETTERS)


@pytest.fixture
def folder(spark, tmp_path):
    create_df(spark, [(1, BENCHMARK_TEXT)], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    return str(tmp_path)


def test_each_stage_handles_its_target_rows_and_preserves_clean_documents(
    spark, folder
):
    dirty_docs = [
        (10, f"{CLEAN_TEXTS[1][:90]} {BENCHMARK_TEXT}"),
        (11, f"{PII_BASE_TEXT} ada@example.org"),
        (12, CLEAN_TEXTS[0] + " sat"),
    ]
    dirty_docs += [
        (13, CLEAN_TEXTS[2]),
        (3, CLEAN_TEXTS[3]),
        (14, None),
        (15, ""),
        (16, "Совсем другой язык"),
    ]
    input_rows = [
        (n, text, "xx" if n < 5 else None, None, len(text or ""))
        for n, text in [*CLEAN_TEXTS.items(), *dirty_docs]
    ]
    docs_df = with_conflicting_columns(create_df(spark, input_rows, DOCUMENTS_SCHEMA))
    input_dtypes = docs_df.dtypes
    doc_ids_by_stage = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, folder), name)
        doc_ids_by_stage.append(sorted(row.doc_id for row in docs_df.collect()))
    assert doc_ids_by_stage == [
        sorted([*CLEAN_TEXTS, 3, 10, 11, 12, 13]),
        [*CLEAN_TEXTS, 10, 11],
        *[[*CLEAN_TEXTS, 11]] * 3,
    ]
    decoded_rows = bpe.decode(docs_df, queries.standard_vocabulary()).collect()
    assert {row.doc_id: row.decoded.decode() for row in decoded_rows} == {
        **CLEAN_TEXTS,
        11: f"{PII_BASE_TEXT} <EMAIL>",
    }
    assert all(
        (row.n_chars, row.n_tokens) == (len(row.decoded), len(row.token_ids))
        for row in decoded_rows
    )
    assert all(row.round_trips for row in decoded_rows)
    assert preserves_conflicting_columns(decoded_rows)


def test_empty_input_returns_no_rows(spark, folder):
    create_df(spark, [], DOCUMENTS_SCHEMA).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []
