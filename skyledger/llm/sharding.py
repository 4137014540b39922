"""Assign documents to size-balanced shards through fixed virtual slots, using only DataFrame functions.

Each document ID always hashes to the same one of a few thousand slots. A small persisted map assigns slots to
shards. Rebalancing or changing the shard count only updates that map, so only the reassigned slots change shard.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    crc32,
    from_json,
    lit,
    octet_length,
    pmod,
    posexplode,
    row_number,
    xxhash64,
)

from skyledger.llm.corpus import select_texts
from skyledger.session import checkpoint_as_table
from skyledger.sources.filesystem import find, literal

# Bytes per record in addition to its text.
RECORD_OVERHEAD = 16
# The map is updated on the driver and then broadcast, so its size must be bounded.
MAX_SLOTS = 1 << 20


@dataclass(frozen=True)
class SlotMapStore:
    """Versioned storage for a slot-to-shard map in ``folder``. Stored versions are immutable."""

    spark: SparkSession
    folder: str

    def versions(self) -> list[int]:
        """Return the committed versions, oldest first."""
        return self._numbers("version-*/_SUCCESS")

    def read(self, version: int) -> DataFrame:
        """Read the ``virtual_slot`` to ``shard`` mapping of the given version."""
        return self.spark.read.schema("virtual_slot int, shard int").parquet(
            literal(self._path(version))
        )

    def owners(self, version: int) -> list[int]:
        """Return the shard assignments of the given version as a list indexed by slot."""
        return [shard for _, shard in sorted(self.read(version).collect())]

    def add(self, assignments: Sequence[int]) -> int:
        """Write a new version and return its number, skipping numbers left uncommitted by interrupted jobs."""
        version = max(self._numbers("version-*"), default=0) + 1
        exploded = posexplode(
            from_json(lit(json.dumps(assignments)), "array<int>")
        ).alias("virtual_slot", "shard")
        self.spark.range(1, numPartitions=1).select(exploded).write.parquet(
            self._path(version)
        )
        return version

    def _path(self, version: int) -> str:
        return f"{self.folder}/version-{version}"

    def _numbers(self, pattern: str) -> list[int]:
        return sorted(
            int(re.findall(r"version-(\d+)", path)[-1])
            for path in find(self.spark, self.folder, pattern)
        )


def assign_shards(
    documents: DataFrame,
    map_store: SlotMapStore,
    shards: int,
    slots: int = 4096,
    tolerance: float = 0.01,
) -> DataFrame:
    """Return each document's ``size``, ``checksum``, ``virtual_slot``, ``shard``, ``position`` and ``map_version``.

    The latest map in ``map_store`` is reused if it keeps shard sizes within ``tolerance`` of each other.
    Otherwise, or if no map exists, a rebalanced version is written first. Positions are zero-based within each
    shard, ordered by slot and then ID. The checksum is the CRC-32 of the text, so readers can verify a shard.

    Null text is treated as empty. Duplicate texts are distributed like any others, and a very long text only skews
    its own slot. Documents are deduplicated with ``deduplicate_by_key`` and other columns are ignored. Empty input
    returns no rows.
    """
    if not 1 <= shards <= slots <= MAX_SLOTS:
        raise ValueError(f"expected 1 <= shards <= slots <= {MAX_SLOTS}")
    doc_stats = select_texts(documents).select(
        "doc_id",
        (octet_length("text").cast("long") + RECORD_OVERHEAD).alias("size"),
        crc32("text").alias("checksum"),
        pmod(xxhash64("doc_id"), lit(slots)).cast("int").alias("virtual_slot"),
    )
    records = checkpoint_as_table(doc_stats)
    slot_totals = records.groupBy("virtual_slot").agg(
        F.sum("size").alias("bytes"), count("*").alias("records")
    )
    slot_totals = checkpoint_as_table(slot_totals)
    bytes_by_slot = dict(slot_totals.select("virtual_slot", "bytes").collect())
    version = _ensure_balanced_version(
        map_store,
        [bytes_by_slot.get(slot, 0) for slot in range(slots)],
        shards,
        tolerance,
    )

    offset = F.sum("records").over(
        Window.partitionBy("shard").orderBy("virtual_slot")
    ) - col("records")
    slot_offsets = slot_totals.join(map_store.read(version), "virtual_slot").select(
        "virtual_slot", "shard", offset.alias("earlier")
    )
    rank = row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id"))
    return records.join(broadcast(slot_offsets), "virtual_slot").select(
        *records.columns,
        "shard",
        (col("earlier") + rank - 1).alias("position"),
        lit(version).alias("map_version"),
    )


def get_moved_slots(
    map_store: SlotMapStore, old_version: int, new_version: int
) -> DataFrame:
    """Return the slots whose records must be copied from ``source`` to ``target`` shard to migrate between versions."""
    old_map = map_store.read(old_version).toDF("virtual_slot", "source")
    new_map = map_store.read(new_version).toDF("virtual_slot", "target")
    return old_map.join(new_map, "virtual_slot").filter("source != target")


def rebalance(
    assignments: Sequence[int | None],
    slot_loads: Sequence[int],
    shards: int,
    tolerance: float,
) -> list[int]:
    """Return slot assignments that nearly equalize shard loads while moving few slots.

    Slots without a valid shard are assigned to the least-loaded shard, largest first. Slots are then moved from
    overloaded shards to the least-loaded one while that reduces a gap above ``tolerance`` times the mean load.
    """
    shard_slots: list[set[int]] = [set() for _ in range(shards)]
    unassigned_slots = []
    for slot, assigned_shard in enumerate(assignments):
        if assigned_shard is not None and assigned_shard < shards:
            shard_slots[assigned_shard].add(slot)
        elif slot_loads[slot]:
            unassigned_slots.append(slot)
        else:
            shard_slots[slot % shards].add(slot)
    shard_loads = [sum(slot_loads[slot] for slot in slots) for slots in shard_slots]
    load_heap = sorted((load, shard) for shard, load in enumerate(shard_loads))
    for slot in sorted(unassigned_slots, key=lambda slot: -slot_loads[slot]):
        shard = load_heap[0][1]
        shard_slots[shard].add(slot)
        shard_loads[shard] += slot_loads[slot]
        heapq.heapreplace(load_heap, (shard_loads[shard], shard))
    while move := _find_next_move(
        shard_slots, shard_loads, slot_loads, tolerance * sum(shard_loads) / shards
    ):
        slot, source, target = move
        shard_slots[source].remove(slot)
        shard_slots[target].add(slot)
        shard_loads[source] -= slot_loads[slot]
        shard_loads[target] += slot_loads[slot]
    return [
        shard
        for _, shard in sorted(
            (slot, shard) for shard, slots in enumerate(shard_slots) for slot in slots
        )
    ]


def _find_next_move(
    shard_slots: list[set[int]],
    shard_loads: list[int],
    slot_loads: Sequence[int],
    allowed_gap: float,
) -> tuple[int, int, int] | None:
    """Return the next ``(slot, source, target)`` move, or None if no move qualifies.

    The target is the least-loaded shard and the source is the most-loaded shard with a movable slot. The chosen
    slot brings one of the two closest to the mean load.
    """
    target, *sources = sorted(range(len(shard_loads)), key=shard_loads.__getitem__)
    mean = sum(shard_loads) / len(shard_loads)
    for source in reversed(sources):
        gap, ideal_load = shard_loads[source] - shard_loads[target], min(
            shard_loads[source] - mean, mean - shard_loads[target]
        )
        candidates = [
            (abs(slot_loads[slot] - ideal_load), slot)
            for slot in shard_slots[source]
            if 0 < slot_loads[slot] < gap
        ]
        if gap > allowed_gap and candidates:
            return min(candidates)[1], source, target
    return None


def _ensure_balanced_version(
    map_store: SlotMapStore, slot_loads: list[int], shards: int, tolerance: float
) -> int:
    latest_version = max(map_store.versions(), default=None)
    assignments = (
        map_store.owners(latest_version) if latest_version else [None] * len(slot_loads)
    )
    if len(assignments) != len(slot_loads):
        raise ValueError(
            f"the stored map has {len(assignments)} slots, and their number cannot change"
        )
    rebalanced = rebalance(assignments, slot_loads, shards, tolerance)
    return latest_version if rebalanced == assignments else map_store.add(rebalanced)
