"""Tests that encoded ids match the reference tokenizer and that token files yield per-document token counts."""

from __future__ import annotations

import os
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from tokenizers import Tokenizer, pre_tokenizers

from skyledger.llm.files import list_files
from skyledger.llm.token_files import TokenFormat, count_tokens, write_token_files
from skyledger.llm.tokens import TextEncoder, broadcast_tokenizer
from tests.llm.corpora import by_id, documents, generate_text, with_edge_case_rows
from tests.support import assert_rows

pytestmark = pytest.mark.usefixtures("tokenizer")

FRAGMENTS = [
    *"aZ9.,'s \n\t\r\0\x1f\x85\xa0é́ΣİΩ 　中😀",
    " the",
    " été",
    "ß",
    "\n\n",
    "'ll",
    "<|endoftext|>",
]


@cache
def both_encoders(name: str, prefix_space: bool) -> tuple[Tokenizer, TextEncoder]:
    tokenizer = Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], name)))
    if prefix_space:
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    return tokenizer, TextEncoder(tokenizer.to_str(), end_id=1)


@pytest.mark.parametrize(
    ("name", "prefix_space"),
    [
        ("word_bpe_49k.json", False),
        ("byte_bpe_50k.json", False),
        ("byte_bpe_50k.json", True),
    ],
)
@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), max_size=4)
)
def test_per_word_encoding_matches_reference_tokenizer(name, prefix_space, texts):
    tokenizer, encoder = both_encoders(name, prefix_space)
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    actual = [text_ids.tolist() for text_ids in np.split(ids, offsets[1:])[:-1]]
    assert actual == [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 1] for text in texts
    ]


def test_documents_round_trip_through_token_files(spark, tokenizer, tmp_path):
    rows = with_edge_case_rows([generate_text(1, 300), "spelled <|endoftext|> out"])
    token_format = TokenFormat(49407)
    tokenizer_bc = broadcast_tokenizer(spark, "word_bpe_49k.json")
    files_df = write_token_files(
        documents(spark, rows),
        str(tmp_path),
        tokenizer_bc,
        token_format,
        file_bytes=100,
    )
    doc_ids_by_path = {row.path: row.doc_ids for row in files_df.collect()}
    tokenizer.encode_special_tokens = True
    actual = {
        doc_ids_by_path[row.path][row.ordinal]: np.fromfile(row.path, "<u2")[
            row.start :
        ][: row.n_tokens].tolist()
        for row in count_tokens(files_df, token_format, block_tokens=1000)
        .filter("terminated")
        .collect()
    }
    assert actual == {
        doc_id: tokenizer.encode(text, add_special_tokens=False).ids
        for doc_id, text in by_id(rows).items()
    }


@pytest.mark.parametrize(("width", "block_tokens"), [(2, 1), (2, 3), (4, 100)])
def test_counts_documents_spanning_block_boundaries(
    spark, frame, tmp_path, width, block_tokens
):
    token_format = TokenFormat(7, width)
    # A misaligned read would mistake the adjacent ids 7 << 8 and 0 for a separator.
    contents = {
        "closed": [7, 7, 7 << 8, 0, 3, 4, 5, 6, 8, 7, 1, 7],
        "open": [1, 7, 2, 3],
        "none": [1, 2],
        "empty": [],
    }
    for name, ids in contents.items():
        np.array(ids, token_format.dtype).tofile(tmp_path / name)
    (tmp_path / "cut").write_bytes(
        np.array([1, 2, 7], token_format.dtype).tobytes() + b"\x01"
    )
    files_df = list_files(spark, str(tmp_path))
    files_df = files_df.union(files_df).union(
        frame("path string, size bigint", [(None, 4), ("absent", None)])
    )
    counts_df = count_tokens(
        files_df.withColumn("first", files_df["size"]), token_format, block_tokens
    )
    assert_rows(
        counts_df.selectExpr("substring_index(path, '/', -1)", *counts_df.columns[1:]),
        [
            *(
                ("closed", *row, True)
                for row in [(0, 0, 0), (1, 1, 0), (2, 2, 7), (3, 10, 1)]
            ),
            ("open", 0, 0, 1, True),
            ("open", 1, 2, 2, False),
            ("none", 0, 0, 2, False),
            ("cut", 0, 0, 2, True),
            ("cut", 1, 3, 0, False),
        ],
    )


def test_empty_input_returns_no_token_counts(spark, tmp_path):
    tokenizer_bc = broadcast_tokenizer(spark, "word_bpe_49k.json")
    token_format = TokenFormat(49407)
    assert count_tokens(
        write_token_files(
            documents(spark, []), str(tmp_path), tokenizer_bc, token_format
        ),
        token_format,
    ).isEmpty()


def test_rejects_text_that_encodes_to_separator_id(spark, tokenizer, tmp_path):
    tokenizer_bc = broadcast_tokenizer(spark, "word_bpe_49k.json")
    token_format = TokenFormat(tokenizer.encode("the").ids[0])
    with pytest.raises(PySparkException, match="cannot hold"):
        write_token_files(
            documents(spark, [(1, "the end")]),
            str(tmp_path),
            tokenizer_bc,
            token_format,
        )
