"""Tests that SimHash fingerprints and near-duplicate groups match a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from collections.abc import Iterable
from itertools import combinations

import pytest
import xxhash

from skyledger.llm.simhash import build_hamming_edges, find_near_duplicate_groups
from tests.llm.corpora import (
    by_id,
    documents,
    collect_by_id,
    generate_text,
    split_on_whitespace,
    with_edge_case_rows,
)
from tests.support import shuffled_joins


def fingerprint(text: str) -> int:
    words = split_on_whitespace(text, lower=True)
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(1, len(words) - 2))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: min(component) for node, component in components.items()}


def brute_force(rows) -> dict[int, tuple[int, int]]:
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in by_id(rows).items()}
    edges = [
        (src, dst)
        for src, dst in combinations(fingerprints, 2)
        if (fingerprints[src] ^ fingerprints[dst]).bit_count() <= 3
    ]
    return {
        doc_id: (fingerprints[doc_id], component_id)
        for doc_id, component_id in connected_components(fingerprints, edges).items()
    }


@pytest.mark.parametrize("broadcast_limit", [1 << 20, -1])
def test_groups_duplicates_near_duplicates_and_edge_case_rows(spark, broadcast_limit):
    base = generate_text(1, 900)
    rows = with_edge_case_rows(
        [
            base,
            base,
            f"{base} tail",
            f"Head {base}",
            generate_text(2, 900),
            "One  TWO",
            "one\ttwo",
            "a b c d",
        ]
    )
    with shuffled_joins(spark, broadcast_limit):
        actual = collect_by_id(find_near_duplicate_groups(documents(spark, rows)))
    assert {
        doc_id: (row.fingerprint % 2**64, row.component_id)
        for doc_id, row in actual.items()
    } == brute_force(rows)
    assert [actual[doc_id].component_id for doc_id in (2, 3, 5, 7, -1, -2)] == [
        1,
        1,
        5,
        6,
        -3,
        -3,
    ]


@pytest.mark.parametrize(
    ("max_distance", "bucket_rows"), [(3, 1024), (3, 8), (4, 200), (0, 8)]
)
def test_hamming_edge_components_match_all_pairs_with_skewed_buckets(
    frame, max_distance, bucket_rows
):
    rng, fingerprints = random.Random(3), set()
    for bit_range in (range(64), range(12), range(24, 40), range(40, 64)):
        center = rng.getrandbits(64)
        fingerprints |= {
            center ^ sum(1 << bit for bit in rng.sample(bit_range, rng.randint(0, 7)))
            for _ in range(90)
        }
    signed_df = frame(
        "fingerprint bigint", [(value - (value >> 63 << 64),) for value in fingerprints]
    )
    actual_edges = [
        (src % 2**64, dst % 2**64)
        for src, dst in build_hamming_edges(
            signed_df, max_distance, bucket_rows
        ).collect()
    ]
    reference_edges = [
        (src, dst)
        for src, dst in combinations(fingerprints, 2)
        if (src ^ dst).bit_count() <= max_distance
    ]
    assert connected_components(fingerprints, actual_edges) == connected_components(
        fingerprints, reference_edges
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()
