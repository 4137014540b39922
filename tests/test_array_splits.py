"""Tests for parsing one JSON tree across many tasks. All documents, including malformed ones, are synthetic."""

from __future__ import annotations

import json
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.functions.array_splits import (
    AFTER_BACKSLASH,
    IN_STRING,
    OUTSIDE,
    split_into_blocks,
    split_arrays,
    summarise_block,
)
from skyledger.functions.trees import parse_tree_nodes
from skyledger.sources.files import read_saved_files, read_tree_blocks
from tests.inputs import node
from tests.support import assert_rows

FILE_SCHEMA = "file_id bigint, body string"
NAMES = ["甲省", 'quote " , ] [', "back\\", '\\\\"},{', "𠮷\n", ""]


def tree(num_roots: int, **json_options) -> str:
    rng = random.Random(num_roots)

    def build_subtree(depth: int) -> dict:
        children = [
            build_subtree(depth + 1) for _ in range(rng.randint(0, 3) * (depth < 3))
        ]
        return node(str(rng.randrange(1000)), rng.choice(NAMES), depth, *children)

    return json.dumps(
        [
            build_subtree(1) if i % 7 else rng.choice([None, ",", [1, 2]])
            for i in range(num_roots)
        ],
        **json_options,
    )


@settings(deadline=None)
@given(
    st.recursive(st.text('",\\[]{a', max_size=5), st.lists, max_leaves=12), st.data()
)
def test_block_summary_matches_bytewise_scan(value, data):
    text = json.dumps([value]).encode()
    state = OUTSIDE
    depth = 0
    trace = []
    for byte in text + b" ":
        trace.append((state, depth))
        if state == OUTSIDE:
            state = IN_STRING * (byte in b'"')
            depth = depth + (byte in b"[{") - (byte in b"]}")
        elif state == IN_STRING:
            state = {'"': OUTSIDE, "\\": AFTER_BACKSLASH}.get(chr(byte), IN_STRING)
        else:
            state = IN_STRING
    start, end = sorted(data.draw(st.tuples(*[st.integers(0, len(text))] * 2)))
    (start_state, start_depth), (end_state, end_depth) = trace[start], trace[end]
    unquoted_offsets = [
        offset for offset in range(start, end) if trace[offset][0] == OUTSIDE
    ]
    commas = [
        (trace[offset][1] - start_depth, offset - start)
        for offset in unquoted_offsets
        if text[offset] == ord(",")
    ]
    assert summarise_block(text[start:end], start_state) == (
        end_state,
        end_depth - start_depth,
        *min(commas, default=(None, None)),
    )


@pytest.mark.parametrize("block_bytes", [1, 150])
def test_split_and_unsplit_parsing_yield_same_nodes_and_failures(frame, block_bytes):
    valid = tree(12, ensure_ascii=False)
    deeply_nested = (
        "[{}," + '{"children":[' * 50 * block_bytes + "]}" * 50 * block_bytes + ",{}]"
    )
    malformed = [valid[:-1], valid[:-1] + ",]", "[," + valid[1:], valid + ",{}]"]
    malformed += ["[{},,{}]", '{"a":{},"b":{}}', "[{},NaN]"]
    files_df = frame(
        FILE_SCHEMA,
        enumerate(
            [
                valid,
                f" {tree(9, indent=1)}\n",
                deeply_nested,
                "[]",
                "",
                None,
                "[{},{]},{}]",
                *malformed,
            ]
        ),
    )
    unsplit_rows = parse_tree_nodes(files_df).drop("failed_body").collect()
    assert {row.file_id for row in unsplit_rows if not row.depth} == set(range(4, 14))
    assert_rows(
        parse_tree_nodes(files_df, block_bytes).drop("failed_body"),
        map(tuple, unsplit_rows),
    )


def test_large_file_is_partitioned_evenly_across_cores(spark, frame):
    segments_df = split_arrays(
        split_into_blocks(frame(FILE_SCHEMA, [(1, tree(3000))]), 2000)
    )
    sizes = [
        sum(len(row.body) for row in partition)
        for partition in segments_df.rdd.glom().collect()
    ]
    assert len(sizes) >= spark.sparkContext.defaultParallelism and max(sizes) < 2 * sum(
        sizes
    ) / len(sizes)


def test_reads_raw_file_in_blocks(spark, tmp_path):
    (tmp_path / "a.json").write_text(tree(40, ensure_ascii=False), "utf-8-sig")
    (tmp_path / "b.json").write_text(tree(40)[:-1] + ", oops" + ", {}" * 50 + "]")
    actual_df = parse_tree_nodes(read_tree_blocks(spark, str(tmp_path), block_bytes=64))
    expected_df = parse_tree_nodes(read_saved_files(spark, str(tmp_path), "area_tree"))
    assert_rows(
        actual_df.drop("failed_body"),
        map(tuple, expected_df.drop("failed_body").collect()),
    )
    assert "oops" in actual_df.filter("depth = 0").first().failed_body
