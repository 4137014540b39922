"""An incremental index of sparse suffix arrays that finds the repeats introduced by each new batch of texts.

Each batch gets its own suffix array, which is merged in suffix order with the matching parts of the existing levels
and scanned for long common prefixes. Levels with equal batch counts are then compacted, like carries in a binary
counter, so ``n`` batches leave at most ``log2(n) + 1`` levels and each suffix is rewritten at most that many times
(Bentley and Saxe, "Decomposable searching problems", 1980). Levels store the bytes they compare, so the original
text is not needed.

The scan does not shuffle existing levels. The new array is range-partitioned evenly, and each task merges its range
with only the row groups that contain one of its heads (fixed-length suffix prefixes). A head that crosses a range
boundary is completed from the adjacent range. Entries of a hot head, one with too many entries for a single task,
are split into entries covering fewer windows. These have longer heads, form their own array, and are scanned in
the same way.
"""

from __future__ import annotations

import math
import re
import uuid
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from skyledger.llm.batches import (
    Batches,
    to_byte_buffer,
    map_batches,
    lengths_to_offsets,
)
from skyledger.llm.sorted_tables import SortedTableReader, SortedTable, scan_by_prefix
from skyledger.llm.suffix_sampling import head_length
from skyledger.operators.frames import empty_dataframe, union_all
from skyledger.session import (
    checkpoint_and_measure,
    checkpoint_as_table,
    new_scratch_path,
)
from skyledger.sources.filesystem import find, literal, touch

# Duplicate entries are stored once with a null location, since all their occurrences are already reported as repeats.
LEVEL = "suffix binary, before binary, doc_id long, start int"
_ORDER = ("suffix", "before")
SPANS = "doc_id long, start int, end int"
_SCANNED = f"{SPANS}, crowded binary"
# A task handles at most HEAD_ROWS entries per head. Above that, each entry is split into up to BANDS narrower ones.
HEAD_ROWS = 512
BANDS = 12


@dataclass(frozen=True)
class SuffixIndex:
    """An index of repeats of ``min_length`` bytes, stored under ``folder``. Concurrent writers are not supported.

    Each batch is written to its own folder and committed with a marker file, so an interrupted ``add`` is safe to
    retry. Nothing is deleted: compacted levels stay on disk but are no longer read. ``head_rows`` affects only the
    execution plan.
    """

    spark: SparkSession
    folder: str
    min_length: int = 200
    head_rows: int = HEAD_ROWS

    def add(self, suffixes: DataFrame) -> DataFrame:
        """Index the ``sample_suffixes`` of new documents and return the spans, old and new, that now repeat."""
        committed_batches = self._batches()
        batch_number = len(committed_batches) + 1
        folder = f"{self.folder}/length-{self.min_length}/batch-{batch_number}-{uuid.uuid4().hex}"
        levels = self._levels()
        new_level = self._array(f"{folder}/level-1").write(
            _sort_distinct_entries(suffixes.filter(col("suffix").isNotNull()))
        )

        repeats = _duplicate_entry_spans(suffixes, new_level.read()).union(
            self._merge_scan([new_level, *levels.values()])
        )
        repeats.hint("rebalance").write.parquet(f"{folder}/repeats")

        merged_size = batch_number & -batch_number
        if merged_size > 1:
            # Entries are unique within a level, so there are no hot keys and one shuffle both sorts and deduplicates.
            entries = union_all(
                [
                    new_level.read(),
                    *(
                        level.read()
                        for size, level in levels.items()
                        if size < merged_size
                    ),
                ]
            )
            merged = _deduplicate_entries(entries.repartitionByRange(*_ORDER))
            self._array(f"{folder}/level-{merged_size}").write(
                merged.sortWithinPartitions(*_ORDER)
            )
        touch(self.spark, f"{folder}/_ADDED")
        return self._read(SPANS, f"{folder}/repeats")

    def levels(self) -> dict[int, DataFrame]:
        """Return the active suffix arrays, keyed by the number of batches in each."""
        return {size: level.read() for size, level in self._levels().items()}

    def repeats(self) -> DataFrame:
        """Return byte spans ``[start, end)`` that cover every repeated window found so far. Spans may overlap."""
        paths = [f"{folder}/repeats" for folder in self._batches().values()]
        return (
            self._read(SPANS, *paths)
            if paths
            else empty_dataframe(self.spark, dict(map(str.split, SPANS.split(", "))))
        )

    def _batches(self) -> dict[int, str]:
        markers = find(
            self.spark, self.folder, f"length-{self.min_length}/batch-*/_ADDED"
        )
        return {
            int(re.findall(r"batch-(\d+)-", marker)[-1]): marker.removesuffix("/_ADDED")
            for marker in markers
        }

    def _read(self, schema: str, *paths: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*map(literal, paths))

    def _array(self, folder: str) -> SortedTable:
        return SortedTable(self.spark, folder, LEVEL)

    def _levels(self) -> dict[int, SortedTable]:
        batch_folders, levels = self._batches(), {}
        batch_number = len(batch_folders)
        while batch_number:
            size = batch_number & -batch_number
            levels[size] = self._array(f"{batch_folders[batch_number]}/level-{size}")
            batch_number -= size
        return levels

    def _merge_scan(self, arrays: list[SortedTable]) -> DataFrame:
        """Find repeats among the first array's entries and the entries of other arrays that share a head with them."""
        head, span_dfs = head_length(self.min_length), []
        while True:
            scan_kwargs = {
                "folders": [array.task_path for array in arrays],
                "head": head,
                "head_rows": self.head_rows,
            }
            scanned = map_batches(
                arrays[0].stretches(),
                _scan,
                _SCANNED,
                min_length=self.min_length,
                **scan_kwargs,
            )
            scanned, metrics = checkpoint_and_measure(
                scanned, checkpoint_as_table, crowded=count("crowded")
            )
            span_dfs.append(scanned.filter("crowded is null").drop("crowded"))
            if not metrics["crowded"]:
                return union_all(span_dfs)
            band = math.ceil((self.min_length - head + 1) / BANDS)
            hot_entries = scan_by_prefix(arrays, scanned.select("crowded").dropna())
            split_entries = checkpoint_as_table(
                _narrow(hot_entries, self.min_length, band)
            )
            split_array = self._array(new_scratch_path(self.spark, "suffixes")).write(
                _sort_distinct_entries(split_entries)
            )
            span_dfs.append(
                _duplicate_entry_spans(
                    split_entries.filter("doc_id is not null"), split_array.read()
                )
            )
            head, arrays = self.min_length - band + 1, [split_array]


def _deduplicate_entries(entries: DataFrame) -> DataFrame:
    """Deduplicate entries, keeping ``doc_id`` and ``start`` only for those that occur exactly once."""
    location_cols = (
        when(count("*") == 1, F.min(name)).alias(name) for name in ("doc_id", "start")
    )
    return entries.groupBy(*_ORDER).agg(*location_cols)


def _sort_distinct_entries(entries: DataFrame) -> DataFrame:
    return _deduplicate_entries(entries).orderBy(*_ORDER)


def _duplicate_entry_spans(
    entries: DataFrame, distinct_entries: DataFrame
) -> DataFrame:
    """Return the spans of the entries that ``_deduplicate_entries`` identified as duplicates."""
    return entries.join(distinct_entries, ["doc_id", "start"], "left_anti").select(
        "doc_id", "start", "end"
    )


def _narrow(entries: DataFrame, min_length: int, band: int) -> DataFrame:
    """Split each entry into one per ``band`` of *leads*, where a lead is the offset from window start to anchor.

    The anchor moves back by the band's minimum lead. All windows in a band then share all but ``band - 1`` of their
    bytes, and identical windows still have the same lead and head.
    """
    bands = entries.selectExpr(
        "doc_id",
        "start",
        "concat(before, suffix) as bytes",
        "length(before) as anchor",
        f"explode(sequence(int(({min_length} - length(suffix)) div {band} * {band}), length(before), {band})) as lead",
    )
    start_sql = f"greatest(anchor - lead - {band - 1}, 0)"
    anchor_sql = "(anchor - lead)"
    end_sql = f"least({anchor_sql} + {min_length}, length(bytes))"
    return bands.selectExpr(
        f"substring(bytes, {anchor_sql} + 1, {end_sql} - {anchor_sql}) as suffix",
        f"substring(bytes, {start_sql} + 1, {anchor_sql} - {start_sql}) as before",
        "doc_id",
        f"start + {start_sql} as start",
        f"start + {end_sql} as end",
    )


def _scan(
    stretches: Batches, folders: list[str], min_length: int, head: int, head_rows: int
) -> Batches:
    """Merge and scan each row group of the first array. An output row is a repeated span or a hot head (``crowded``)."""
    reader = SortedTableReader(folders)
    for row_group in chain.from_iterable(batch.to_pylist() for batch in stretches):
        heads, counts = pc.value_counts(
            pc.binary_slice(reader.row_group(**row_group)["suffix"], 0, head)
        ).flatten()
        is_hot = counts.to_numpy() > head_rows
        if not is_hot.all():
            merged, is_hot[~is_hot] = reader.merge(heads.filter(~is_hot), head_rows)
            for entries in filter(len, merged.combine_chunks().to_batches()):
                spans = _find_repeated_windows(entries, min_length, head)
                yield spans.append_column("crowded", pa.nulls(len(spans), pa.binary()))
        null_span_cols = (
            pa.nulls(is_hot.sum(), dtype)
            for dtype in (pa.int64(), pa.int32(), pa.int32())
        )
        yield pa.record_batch(
            [*null_span_cols, heads.filter(is_hot)],
            ["doc_id", "start", "end", "crowded"],
        )


def _find_repeated_windows(
    entries: pa.RecordBatch, min_length: int, head: int
) -> pa.RecordBatch:
    """Find the repeated windows of entries that are sorted by suffix and have their head's index in ``prefix``.

    Two entries share the window starting ``lead`` bytes before their anchors if they match on that many bytes
    backward and on the rest forward. Matching entries form contiguous runs in each direction's sort order.
    """
    forward_lcp = _common_prefix_lengths(entries["suffix"], min_length)
    reversed_before = pa.record_batch(
        {"head": entries["prefix"], "bytes": pc.binary_reverse(entries["before"])}
    )
    order = pc.sort_indices(
        reversed_before, [("head", "ascending"), ("bytes", "ascending")]
    ).to_numpy()
    backward_lcp = _common_prefix_lengths(
        reversed_before["bytes"].take(order), min_length - head
    )
    rank = np.argsort(order)

    min_lead = np.full(len(entries), min_length)
    max_lead = np.full(len(entries), -1)
    for lead in range(min_length - head + 1):
        matches_next = forward_lcp >= min_length - lead
        candidates = np.flatnonzero(
            np.append(matches_next, False) | np.append(False, matches_next)
        )
        window_keys = (
            lengths_to_offsets(~matches_next)[candidates] * len(entries)
            + lengths_to_offsets(backward_lcp < lead)[rank[candidates]]
        )
        _, inverse, counts = np.unique(
            window_keys, return_inverse=True, return_counts=True
        )
        repeated = candidates[counts[inverse] > 1]
        min_lead[repeated], max_lead[repeated] = (
            np.minimum(min_lead[repeated], lead),
            lead,
        )

    # All windows of an entry overlap in its head, so the repeated ones form a single contiguous span.
    should_emit = (max_lead >= 0) & entries["doc_id"].is_valid().to_numpy(
        zero_copy_only=False
    )
    repeated_entries = entries.filter(should_emit)
    anchor = (
        repeated_entries["start"].to_numpy()
        + pc.binary_length(repeated_entries["before"]).to_numpy()
    )
    span = (anchor - max_lead[should_emit], anchor - min_lead[should_emit] + min_length)
    return pa.record_batch(
        [repeated_entries["doc_id"], *(bound.astype(np.int32) for bound in span)],
        ["doc_id", "start", "end"],
    )


def _common_prefix_lengths(values: pa.Array, max_length: int) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each value and the next, capped at ``max_length`` bytes."""
    data, offsets = to_byte_buffer(values)
    padded = np.append(data, np.zeros(max_length + 1, np.uint8))
    rows = np.lib.stride_tricks.sliding_window_view(padded, max_length + 1)[
        offsets[:-1]
    ]
    mismatches = rows[1:] != rows[:-1]
    lengths = np.diff(offsets)
    mismatches[:, max_length] = True
    return np.minimum(mismatches.argmax(axis=1), np.minimum(lengths[1:], lengths[:-1]))
