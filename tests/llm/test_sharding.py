"""Tests that shards are balanced by byte size and that rebalancing moves few records."""

from __future__ import annotations

import zlib
from collections import Counter

import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm.sharding import (
    SlotMapStore,
    assign_shards,
    get_moved_slots,
    rebalance,
)
from tests.llm.corpora import by_id, documents, collect_by_id, with_edge_case_rows


@pytest.fixture
def maps(spark, tmp_path) -> SlotMapStore:
    return SlotMapStore(spark, str(tmp_path))


def shard_bytes(assignments: dict) -> list[int]:
    """Return the size of each shard in bytes, asserting that its positions are contiguous."""
    shards = sorted({row.shard for row in assignments.values()})
    rows_by_shard = [
        [row for row in assignments.values() if row.shard == shard] for shard in shards
    ]
    assert all(
        sorted(row.position for row in rows) == list(range(len(rows)))
        for rows in rows_by_shard
    )
    return [sum(row.size for row in rows) for rows in rows_by_shard]


def test_assigns_size_checksum_and_shard_to_edge_case_rows(spark, maps):
    rows = with_edge_case_rows(["é"])
    assignments = collect_by_id(assign_shards(documents(spark, rows), maps, 3))
    expected = {
        doc_id: (len(text.encode()) + 16, zlib.crc32(text.encode()))
        for doc_id, text in by_id(rows).items()
    }
    assert {
        doc_id: (row.size, row.checksum) for doc_id, row in assignments.items()
    } == expected
    assert max(shard_bytes(assignments)) == assignments[1 << 62].size


def test_slot_map_is_reused_then_rebalanced_when_a_shard_is_added(
    spark, maps, tmp_path
):
    docs_df = documents(
        spark,
        [
            (doc_id, "copy" * 50 if doc_id % 3 else "x" * (doc_id % 700))
            for doc_id in range(6000)
        ],
    )
    initial, rerun = (
        collect_by_id(assign_shards(docs_df, maps, 8, slots=2048)) for _ in range(2)
    )
    (tmp_path / "version-2").mkdir()
    rebalanced = collect_by_id(assign_shards(docs_df, maps, 9, slots=2048))
    assert rerun == initial and maps.versions() == [1, 3]
    assert all(
        max(sizes) <= 1.011 * min(sizes)
        for sizes in (shard_bytes(initial), shard_bytes(rebalanced))
    )
    moved_rows = [
        row for doc_id, row in rebalanced.items() if row.shard != initial[doc_id].shard
    ]
    assert {row.shard for row in moved_rows} == {8}
    assert {row.virtual_slot for row in moved_rows} == {
        row.virtual_slot for row in get_moved_slots(maps, 1, 3).collect()
    }
    with pytest.raises(ValueError, match="cannot change"):
        assign_shards(docs_df, maps, 9, slots=1024)


def test_slots_shards_and_positions_match_greedy_reference(spark, maps):
    sizes = {doc_id: 16 + doc_id**2 % 311 for doc_id in range(-200, 200)}
    ids_by_slot = [[] for _ in range(32)]
    for doc_id in sizes:
        ids_by_slot[
            xxhash.xxh64_intdigest(doc_id.to_bytes(8, "little", signed=True), 42) % 32
        ].append(doc_id)
    loads = [sum(map(sizes.get, doc_ids)) for doc_ids in ids_by_slot]
    slots_by_shard = [[] for _ in range(5)]
    for slot in sorted(range(32), key=lambda slot: -loads[slot]):
        min(
            slots_by_shard,
            key=lambda shard_slots: sum(
                loads[assigned_slot] for assigned_slot in shard_slots
            ),
        ).append(slot)
    expected = {}
    for shard, shard_slots in enumerate(slots_by_shard):
        ordered_docs = [
            (slot, doc_id)
            for slot in sorted(shard_slots)
            for doc_id in ids_by_slot[slot]
        ]
        expected |= {
            doc_id: (slot, shard, position)
            for position, (slot, doc_id) in enumerate(ordered_docs)
        }
    docs_df = documents(
        spark, [(doc_id, "x" * (size - 16)) for doc_id, size in sizes.items()]
    )
    assignments = collect_by_id(assign_shards(docs_df, maps, 5, slots=32, tolerance=1))
    assert {
        doc_id: (row.virtual_slot, row.shard, row.position)
        for doc_id, row in assignments.items()
    } == expected


def test_empty_input_creates_uniform_slot_map(spark, maps):
    assert assign_shards(documents(spark, []), maps, 4, slots=16).isEmpty()
    assert Counter(maps.owners(1)) == dict.fromkeys(range(4), 4)


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.tuples(st.none() | st.integers(0, 7), st.integers(0, 50)), min_size=1),
    st.integers(1, 6),
)
def test_rebalance_limits_skew_to_one_slot_and_is_idempotent(slots, n_shards):
    owners, loads = zip(*slots, strict=True)
    new_owners = rebalance(owners, loads, n_shards, tolerance=0)
    shard_loads = [
        sum(load for slot, load in enumerate(loads) if new_owners[slot] == shard)
        for shard in range(n_shards)
    ]
    assert sum(shard_loads) == sum(loads) and max(shard_loads) - min(
        shard_loads
    ) <= max(loads)
    assert rebalance(new_owners, loads, n_shards, tolerance=0) == new_owners
