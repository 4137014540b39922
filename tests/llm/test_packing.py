"""Tests that sequence packing preserves every document and uses a near-minimal number of sequences."""

from __future__ import annotations

import math
import random
from bisect import bisect_left, insort
from collections import Counter
from itertools import combinations, permutations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm.bin_search import improve_packing, plan_best_fit
from skyledger.llm.packing import assemble_sequences, tokenize_into_chunks, pack_chunks
from skyledger.llm.tokens import broadcast_tokenizer
from tests.llm.corpora import by_id, documents, generate_text, with_edge_case_rows


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[list[int]]:
    """Return bins of item indices, placing each item, longest first, where it leaves the least free space."""
    bins, free_space = [], []
    for item in sorted(range(len(lengths)), key=lambda item: -lengths[item]):
        position = bisect_left(free_space, (lengths[item], 0))
        remaining, bin_index = (
            free_space.pop(position)
            if position < len(free_space)
            else (capacity, len(bins))
        )
        if bin_index == len(bins):
            bins.append([])
        bins[bin_index].append(item)
        insort(free_space, (remaining - lengths[item], bin_index))
    return bins


def optimal_bin_count(lengths: list[int], capacity: int) -> int:
    """Return the minimum number of bins, found by exhaustive search."""
    packings = {()}
    for length in lengths:
        packings = {
            tuple(sorted([*loads[:bin_index], load + length, *loads[bin_index + 1 :]]))
            for loads in packings
            for bin_index, load in enumerate([*loads, 0])
            if load + length <= capacity
        }
    return min(map(len, packings))


def sequence_lengths(packed_rows: list, capacity: int) -> dict[int, int]:
    """Return the length of each sequence, asserting that its chunks are contiguous and within capacity."""
    lengths: dict[int, int] = {}
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == lengths.get(row.sequence_id, 0)
        lengths[row.sequence_id] = row.offset + row.length
    assert all(
        lengths[row.sequence_id] == row.sequence_length <= capacity
        for row in packed_rows
    )
    return lengths


def test_documents_round_trip_through_packed_sequences(spark, tokenizer):
    rows = with_edge_case_rows(
        [
            "a " * 254,
            "a " * 255,
            "a " * 256,
            *(generate_text(seed, 3 * seed) for seed in range(1, 40)),
        ]
    )
    chunks_df = tokenize_into_chunks(
        documents(spark, rows),
        broadcast_tokenizer(spark, "word_bpe_49k.json"),
        end_id=1,
        capacity=256,
    )
    packed_df = pack_chunks(chunks_df, capacity=256, group_pieces=200)
    packed_rows = sorted(packed_df.collect(), key=lambda row: (row.doc_id, row.piece))
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    assert sequence_lengths(packed_rows, 256) == {
        sequence_id: len(ids) for sequence_id, ids in sequences.items()
    }
    actual: dict[int, list[int]] = {}
    for row in packed_rows:
        assert row.start == 256 * row.piece == len(actual.setdefault(row.doc_id, []))
        actual[row.doc_id] += sequences[row.sequence_id][row.offset :][
            : row.length
        ].tolist()
    encoded = {
        doc_id: tokenizer.encode(text, add_special_tokens=False)
        for doc_id, text in by_id(rows).items()
    }
    assert actual == {
        doc_id: [*encoding.ids, 1] for doc_id, encoding in encoded.items()
    }
    assert [row.length for row in packed_rows if row.doc_id in (1, 2, 3)] == [
        255,
        256,
        256,
        1,
    ]


def test_packs_leftovers_across_groups_regardless_of_row_order(frame):
    rng = random.Random(1)
    rows = [
        (doc_id, 0, min(1000, math.ceil(rng.lognormvariate(5, 1))), "clash")
        for doc_id in range(3000)
    ]
    schema = "doc_id bigint, piece int, length bigint, offset string"
    packed_rows = pack_chunks(frame(schema, rows), 1000, group_pieces=150).collect()
    assert (
        len(sequence_lengths(packed_rows, 1000))
        <= math.ceil(sum(row[2] for row in rows) / 1000) + 1
    )
    assert sorted(
        pack_chunks(frame(schema, rows[::-1]).repartition(5), 1000, 150).collect()
    ) == sorted(packed_rows)


@pytest.mark.parametrize(
    ("shortest", "longest", "least_gain"), [(1, 4096, 0), (700, 1700, 100)]
)
def test_large_input_uses_no_more_sequences_than_best_fit_decreasing(
    frame, shortest, longest, least_gain
):
    rng = random.Random(2)
    lengths = [rng.randint(shortest, longest) for _ in range(20_000)]
    chunks_df = frame(
        "doc_id bigint, piece int, length bigint",
        [(doc_id, 0, length) for doc_id, length in enumerate(lengths)],
    )
    packed_rows = pack_chunks(chunks_df, group_pieces=1000).collect()
    assert [row.length for row in sorted(packed_rows)] == lengths
    assert (
        len(sequence_lengths(packed_rows, 4096))
        <= len(best_fit_decreasing(lengths, 4096)) - least_gain
    )


def test_small_inputs_are_almost_always_packed_optimally():
    rng = random.Random(3)
    cases = [[rng.randint(4, 16) for _ in range(rng.randint(5, 9))] for _ in range(150)]
    gap_counts = Counter(
        len(improve_packing(best_fit_decreasing(case, 30), case, 30))
        - optimal_bin_count(case, 30)
        for case in cases
    )
    assert gap_counts[0] >= 148 and gap_counts.keys() <= {0, 1}


@settings(deadline=None)
@given(st.lists(st.integers(1, 12), max_size=80))
def test_histogram_plan_matches_best_fit_decreasing_loads(lengths):
    _, bin_groups = plan_best_fit(Counter(lengths), 12)
    expected_loads = [
        sum(lengths[item] for item in items)
        for items in best_fit_decreasing(lengths, 12)
    ]
    assert [
        12 - group.room for group in bin_groups for _ in range(group.count)
    ] == expected_loads


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_chunk_length(frame, length):
    with pytest.raises(ValueError, match="from 1 to 10"):
        pack_chunks(
            frame("doc_id bigint, piece int, length bigint", [(1, 0, length)]), 10
        )


def test_packs_chunks_with_duplicate_or_null_ids(frame):
    chunks_df = frame(
        "doc_id bigint, piece int, length bigint",
        [(1, 0, 3), (1, 0, 3), (None, None, 4)],
    )
    assert list(
        sequence_lengths(pack_chunks(chunks_df, 10).collect(), 10).values()
    ) == [10]


def test_search_terminates_when_no_chunks_fit_together(frame):
    chunks_df = frame(
        "doc_id bigint, piece int, length bigint",
        [(doc_id, 0, 6) for doc_id in range(50)],
    )
    assert (
        len(sequence_lengths(pack_chunks(chunks_df, 10, group_pieces=5).collect(), 10))
        == 50
    )


def test_empty_input_returns_no_sequences(spark, tokenizer):
    assert pack_chunks(
        tokenize_into_chunks(
            documents(spark, []), broadcast_tokenizer(spark, "word_bpe_49k.json"), 1
        )
    ).isEmpty()


def test_local_search_saves_a_bin_over_best_fit_decreasing():
    lengths = [4, 4, 3, 3, 3, 3]
    initial_bins = best_fit_decreasing(lengths, 10)
    assert (len(initial_bins), len(improve_packing(initial_bins, lengths, 10))) == (
        3,
        2,
    )


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(1, 30), max_size=25), st.booleans())
def test_local_search_ends_when_no_swap_increases_sum_of_squared_loads(
    lengths, one_item_per_bin
):
    initial_bins = (
        [[item] for item in range(len(lengths))]
        if one_item_per_bin
        else best_fit_decreasing(lengths, 30)
    )
    bins = improve_packing(initial_bins, lengths, 30)
    assert sorted(item for items in bins for item in items) == list(
        range(len(lengths))
    ) and len(bins) <= len(initial_bins)
    lengths_by_bin = [[lengths[item] for item in items] for items in bins]
    assert all(sum(item_lengths) <= 30 for item_lengths in lengths_by_bin)
    for target, source in permutations(lengths_by_bin, 2):
        for outgoing_count, incoming_count in ((0, 1), (1, 1), (2, 1), (1, 2)):
            outgoing_sums, incoming_subsets = set(
                map(sum, combinations(target, outgoing_count))
            ), combinations(source, incoming_count)
            gains = {
                sum(incoming) - outgoing_sum
                for incoming in incoming_subsets
                for outgoing_sum in outgoing_sums
            }
            assert sum(target) < sum(source) or not any(
                0 < gain <= 30 - sum(target) for gain in gains
            )
