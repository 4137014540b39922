"""Minimal perfect hashing for strings, with vectorized construction and lookup.

Each level is a bit array. A key is assigned to the first level where it collides with no other unassigned key, and its
slot is the number of set bits before its own (Limasset, Rizk, Chikhi and Peterlongo, "Fast and scalable minimal
perfect hashing for massive key sets", 2017). An unknown key can also hit a set bit, so every hit is verified.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from skyledger.llm.batches import lengths_to_offsets

# Matches the seed of Spark's ``xxhash64``, so the same hash can select a key's shard and probe it.
SPARK_SEED = 42
# Bits allocated per unassigned key at each level. About 72% of those keys end up collision-free.
BITS_PER_KEY = 3
# The increment and the two multipliers of the SplitMix64 generator.
SPLITMIX = (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def key_hashes(keys: pa.Array, seed: int = SPARK_SEED) -> np.ndarray:
    """Return the XXH64 hash of each string."""
    key_bytes = keys.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.array([xxhash.xxh64_intdigest(key, seed) for key in key_bytes], np.uint64)


@dataclass(frozen=True)
class PerfectHash:
    """Maps ``n`` distinct strings to slots 0 to ``n - 1``, using about four bits per key plus the keys themselves.

    Attributes:
        seed: the first seed that produces no 64-bit hash collisions among the keys.
        levels: the starting bit offset of each level, followed by the end offset of the last.
        words: the bit arrays of all levels, packed into 64-bit words.
        keys: the stored keys, in slot order.
    """

    seed: int
    levels: np.ndarray
    words: np.ndarray
    keys: pa.Array

    @classmethod
    def of(cls, keys: pa.Array) -> PerfectHash:
        """Build a perfect hash over ``keys``. The result is independent of their order."""
        if pc.count_distinct(keys).as_py() != len(keys):
            raise ValueError("the keys of a perfect hash must be distinct and not null")
        for seed in count(SPARK_SEED):
            hashes = key_hashes(keys, seed)
            if len(np.unique(hashes)) == len(keys):
                break
        unassigned, levels = hashes, []
        while len(unassigned):
            size = 64 * -(-BITS_PER_KEY * len(unassigned) // 64)
            positions = _places(unassigned, len(levels), size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            unassigned = unassigned[~levels[-1][positions]]
        words = np.packbits(
            np.concatenate([np.zeros(0, bool), *levels]), bitorder="little"
        ).view("<u8")
        unordered = cls(
            seed,
            lengths_to_offsets(np.array([len(level) for level in levels], np.int64)),
            words,
            keys,
        )
        return replace(unordered, keys=keys.take(np.argsort(unordered._probe(hashes))))

    def find(self, keys: pa.Array, hashes: np.ndarray | None = None) -> np.ndarray:
        """Return the slot of each key, or -1 if it is absent. Pass precomputed ``key_hashes`` if available."""
        if hashes is None or self.seed != SPARK_SEED:
            hashes = key_hashes(keys, self.seed)
        slots = self._probe(hashes)
        hits = np.flatnonzero(slots >= 0)
        slots[
            hits[np.asarray(pc.not_equal(self.keys.take(slots[hits]), keys.take(hits)))]
        ] = -1
        return slots

    def _probe(self, hashes: np.ndarray) -> np.ndarray:
        slots = np.full(len(hashes), -1)
        pending = np.arange(len(hashes))
        for level, (start, end) in enumerate(pairwise(self.levels.tolist())):
            if not len(pending):
                break
            positions = start + _places(hashes[pending], level, end - start)
            # Shift the target bit into the sign bit, discarding the higher bits so that the popcount excludes them.
            shifted = self.words[positions >> 6] << (~positions & 63).astype(np.uint64)
            is_set = shifted.view(np.int64) < 0
            slots[pending[is_set]] = (
                self._set_before[positions >> 6] + np.bitwise_count(shifted) - 1
            )[is_set]
            pending = pending[~is_set]
        return slots

    @cached_property
    def _set_before(self) -> np.ndarray:
        return lengths_to_offsets(np.bitwise_count(self.words))


def _places(hashes: np.ndarray, level: int, size: int) -> np.ndarray:
    increment, first_multiplier, second_multiplier = SPLITMIX
    mixed = hashes + np.uint64((level + 1) * increment % 2**64)
    mixed = (mixed ^ mixed >> 30) * first_multiplier
    mixed = (mixed ^ mixed >> 27) * second_multiplier
    return ((mixed >> 32) * size >> 32).view(np.int64)
