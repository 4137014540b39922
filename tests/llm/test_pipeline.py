"""Tests that each corpus pipeline stage takes effect and preserves clean documents and unrelated columns."""

from __future__ import annotations

import numpy as np
import pytest

import corpus_pipeline
from skyledger.session import checkpoint_as_table
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    collect_by_id,
    generate_text,
    with_edge_case_rows,
)

pytestmark = pytest.mark.usefixtures("tokenizer")

LARGE_INT = 1 << 62


@pytest.fixture
def folder(frame, tmp_path) -> str:
    frame("item_id bigint, text string", [(1, generate_text(50, 12))]).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    return str(tmp_path)


def test_each_stage_removes_only_the_content_it_targets(spark, folder):
    passage = generate_text(60, 70)
    texts = [
        generate_text(1, 80),
        "too short",
        generate_text(3, 900),
        generate_text(3, 900),
        f"{generate_text(3, 900)} more",
    ]
    texts += [
        f"{generate_text(6, 99)}[{passage}]",
        f"{generate_text(7, 99)}({passage})",
        f"{generate_text(8, 80)} {generate_text(50, 12)}",
    ]
    docs_df, ids_by_stage = documents(spark, with_edge_case_rows(texts)), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = checkpoint_as_table(stage(spark, docs_df, folder))
        assert result_df.dtypes == docs_df.dtypes
        docs_df, rows_by_id = result_df, collect_by_id(result_df)
        ids_by_stage.append(set(rows_by_id) - {-4, LARGE_INT})
    assert ids_by_stage == [
        {1, 3, 4, 5, 6, 7, 8},
        {1, 3, 6, 7, 8},
        {1, 3, 6, 7, 8},
        {1, 3, 6, 7},
    ]
    assert (rows_by_id[1].text, rows_by_id[3].text, rows_by_id[6].text) == (
        texts[0],
        texts[2],
        f"{generate_text(6, 99)}[]",
    )
    assert all(
        row.n_chars == len(row.text)
        and [row[name] for name in CONFLICTING_COLUMN_NAMES] == CONFLICTING_COLUMN_NAMES
        for row in rows_by_id.values()
    )
    assert {
        row.doc_id for row in corpus_pipeline.packing(spark, docs_df, folder).collect()
    } == {1, 3, 6, 7, -4, LARGE_INT}


@pytest.mark.parametrize(
    ("stage", "dropped"),
    [
        (corpus_pipeline.near_duplicates, {-1, -2}),
        (corpus_pipeline.repeated_strings, set()),
        (corpus_pipeline.decontamination, set()),
        (corpus_pipeline.packing, set()),
    ],
)
def test_downstream_stages_handle_edge_case_rows(spark, folder, stage, dropped):
    result_df = stage(spark, documents(spark, with_edge_case_rows([])), folder)
    assert {row.doc_id for row in result_df.select("doc_id").collect()} == {
        *range(-6, 0),
        LARGE_INT,
    } - dropped


def test_exported_sequences_contain_token_ids_of_cleaned_texts(
    spark, folder, tokenizer
):
    passage = generate_text(60, 70)
    texts = [
        generate_text(1, 3000),
        f"{generate_text(2, 50)}[{passage}]",
        f"{generate_text(3, 49)}({passage})",
        "too short",
        generate_text(5, 60),
    ]
    documents(spark, list(enumerate(texts, 1))).select("doc_id", "text").write.parquet(
        f"{folder}/documents.parquet"
    )
    corpus_pipeline.export(spark, folder, f"{folder}/out")
    cleaned = dict(
        spark.read.parquet(f"{folder}/out/benchmark_decontamination").collect()
    )
    assert cleaned == {1: texts[0], 2: f"{generate_text(2, 50)}[]", 5: texts[4]}
    sequences = {
        row.sequence_id: row.ids
        for row in spark.read.parquet(f"{folder}/out/sequences").collect()
    }
    actual = {doc_id: [] for doc_id in cleaned}
    for chunk in sorted(spark.read.parquet(f"{folder}/out/best_fit_packing").collect()):
        ids = np.frombuffer(sequences[chunk.sequence_id], "<u4")
        actual[chunk.doc_id] += ids[chunk.offset : chunk.offset + chunk.length].tolist()
    encoded = {
        doc_id: tokenizer.encode(text, add_special_tokens=False)
        for doc_id, text in cleaned.items()
    }
    assert actual == {
        doc_id: [*encoding.ids, 1] for doc_id, encoding in encoded.items()
    }


def test_pipeline_handles_empty_corpus(spark, folder):
    documents(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).isEmpty()
