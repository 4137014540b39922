"""Bin packing: best-fit decreasing on a length histogram, and a swap-based local search within a group of bins.

Moving load from an emptier bin to a fuller one increases the sum of squared loads. Each such step shifts free space
towards the emptiest bins, until they are empty and can be dropped (Loh, Golden and Wasil, "Solving the
one-dimensional bin packing problem with a weight annealing heuristic", 2008).
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Mapping, Sequence
from typing import NamedTuple


class Placement(NamedTuple):
    """Assigns items from rank ``first`` to consecutive bins from ``bin``, ``per_bin`` each, starting at ``offset``."""

    first: int
    bin: int
    per_bin: int
    offset: int


class BinGroup(NamedTuple):
    """``count`` identically packed consecutive bins starting at ``bin``, each with ``room`` remaining capacity."""

    room: int
    bin: int
    count: int


def plan_best_fit(
    histogram: Mapping[int, int], capacity: int
) -> tuple[list[Placement], list[BinGroup]]:
    """Return the best-fit placements and resulting bins for a length histogram, with items ranked longest first.

    Each item goes to the bin where it leaves the least free space. That bin is then also the best fit for the next item
    of the same length, so whole bin groups are filled at once and the cost depends on the capacity, not the item count.
    """
    placements: list[Placement] = []
    groups: list[BinGroup] = []
    n_placed = n_bins = 0
    for length in sorted(histogram, reverse=True):
        remaining = histogram[length]
        while remaining:
            index = bisect_left(groups, (length,))
            group = (
                groups.pop(index)
                if index < len(groups)
                else BinGroup(capacity, n_bins, -(-remaining // (capacity // length)))
            )
            n_bins = max(n_bins, group.bin + group.count)
            per_bin = min(group.room // length, remaining)
            n_filled = min(group.count, remaining // per_bin)
            placements.append(
                Placement(n_placed, group.bin, per_bin, capacity - group.room)
            )
            insort(groups, BinGroup(group.room - per_bin * length, group.bin, n_filled))
            if n_filled < group.count:
                insort(
                    groups,
                    BinGroup(group.room, group.bin + n_filled, group.count - n_filled),
                )
            n_placed = n_placed + n_filled * per_bin
            remaining = remaining - n_filled * per_bin
    return placements, sorted(groups, key=lambda group: group.bin)


def improve_packing(
    bins: Sequence[Sequence[int]], lengths: Sequence[int], capacity: int
) -> list[list[int]]:
    """Apply moves and 1-for-1 or 2-for-1 swaps until no underfull bin can gain load from an emptier one."""
    all_bins = [_Bin(items, lengths, capacity) for items in bins]
    changed = True
    while changed:
        changed = False
        underfull = sorted(
            (bin_ for bin_ in all_bins if 0 < bin_.fill < capacity),
            key=lambda bin_: bin_.fill,
        )
        for target in reversed(underfull):
            for source in underfull:
                if target.fill == capacity or source.fill > target.fill:
                    break
                while source is not target and target.can_gain_from(source):
                    target.gain_from(source)
                    changed = True
    return [bin_.items for bin_ in all_bins if bin_.items]


class _Bin:
    """A bin that stores the subset sums it can offer and accept as bitsets, so a swap check is a bitwise AND."""

    def __init__(self, items: Sequence[int], lengths: Sequence[int], capacity: int):
        self._lengths, self._capacity = lengths, capacity
        self._hold(list(items))

    def can_gain_from(self, other: _Bin) -> bool:
        return bool(self._takes_one & other._ones or self._takes_two & other._twos)

    def gain_from(self, other: _Bin) -> None:
        """Apply the move or swap with ``other`` that increases this bin's load the most."""
        for gain in range(min(self._capacity - self.fill, other.fill), 0, -1):
            single_item_sums = (1 | self._ones | self._twos) << gain & other._ones
            if candidate_sums := single_item_sums or self._ones << gain & other._twos:
                total = candidate_sums.bit_length() - 1
                incoming, outgoing = other._adding_up_to(total), self._adding_up_to(
                    total - gain
                )
                self._hold(
                    [item for item in self.items if item not in outgoing] + incoming
                )
                other._hold(
                    [item for item in other.items if item not in incoming] + outgoing
                )
                return

    def _hold(self, items: list[int]) -> None:
        self.items, self.fill, self._ones, self._twos = items, 0, 0, 0
        for item in items:
            self.fill += self._lengths[item]
            self._twos |= self._ones << self._lengths[item]
            self._ones |= 1 << self._lengths[item]
        free_space = self._capacity - self.fill
        self._takes_one, self._takes_two = _expand_bitset(
            1 | self._ones | self._twos, free_space
        ), _expand_bitset(self._ones, free_space)

    def _adding_up_to(self, total: int) -> list[int]:
        """Return the fewest items whose lengths sum to ``total``, which must be reachable with at most two."""
        by_length = {self._lengths[item]: item for item in self.items}
        if total == 0 or total in by_length:
            return [by_length[total]] if total else []
        pairs = (
            (item, by_length.get(total - self._lengths[item], item))
            for item in self.items
        )
        return next(
            [item, complement] for item, complement in pairs if complement != item
        )


def _expand_bitset(bitset: int, max_increment: int) -> int:
    """Return the bitset of all values that exceed a member of ``bitset`` by 1 to ``max_increment``."""
    expanded = bitset << 1 if max_increment else 0
    covered = 1
    while covered < max_increment:
        shift = min(covered, max_increment - covered)
        expanded = expanded | expanded << shift
        covered = covered + shift
    return expanded
