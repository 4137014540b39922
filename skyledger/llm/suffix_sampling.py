"""Sample the suffixes that a sparse suffix array needs to find every repeat of a given length.

A *window* is a substring of ``min_length`` bytes. Its *anchor* (minimizer) is the position whose n-gram has the
lowest hash, among those that leave room for a *head* of one third of the window. The anchor depends only on the
window's content, so identical windows have identical heads at the same offset, and adjacent windows usually share
an anchor (Schleimer, Wilkerson and Aiken, "Winnowing", 2003). Each sampled suffix therefore represents a run of
windows: about 68 for 200-byte windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, collect_list, count, inline, sort_array, struct

from skyledger.llm.batches import (
    Batches,
    to_byte_buffer,
    map_batches,
    lengths_to_offsets,
)
from skyledger.operators.sieves import BloomFilter
from skyledger.session import checkpoint_as_table

ANCHOR_SCHEMA = (
    "doc_id long, start int, anchor int, end int, head_hash long, repeated boolean"
)
# Windows are processed in chunks that fit in the CPU cache, and their anchors are emitted in larger batches.
WINDOW_BATCH_SIZE = 1 << 16
ANCHOR_BATCH_SIZE = 1 << 19
# Text with a period up to this length would need one anchor per period, so it is marked as repeated directly.
MAX_SHORT_PERIOD = 32
# 2**64 divided by the golden ratio, the Fibonacci hashing multiplier.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
# Sentinel anchors for windows that cross a document boundary and windows that repeat with a short period.
NO_WINDOW, PERIODIC = -2, -1


def head_length(min_length: int) -> int:
    """Return the number of bytes, starting at the anchor, that all windows of a sampled suffix include."""
    return max(1, min_length // 3)


def sample_suffixes(
    documents: DataFrame, min_length: int, whole_corpus: bool = False
) -> DataFrame:
    """Sample suffixes from ``(doc_id, text)`` rows, truncating each to the windows it represents.

    These windows cover the bytes ``[start, end)``, split at the anchor into ``before`` and ``suffix``. Both are
    null if the windows are already known to repeat. Set ``whole_corpus`` if no later batch will be matched against
    these documents; suffixes whose head occurs only once are then dropped.
    """
    # The output depends on row order, so sort to keep task retries deterministic.
    anchors = map_batches(
        documents.sortWithinPartitions("doc_id"),
        _find_anchors,
        ANCHOR_SCHEMA,
        min_length=min_length,
    )
    if whole_corpus:
        head_count = count("*").over(Window.partitionBy("head_hash"))
        anchors = anchors.withColumn("sharing", head_count).filter(
            "anchor is null or repeated or sharing > 1"
        )
    anchors_by_doc = anchors.groupBy("doc_id").agg(
        collect_list(struct("start", "anchor", "end")).alias("places")
    )
    anchors_by_doc = checkpoint_as_table(anchors_by_doc)
    bloom_filter = BloomFilter.of(
        anchors_by_doc.select("doc_id"), anchors_by_doc.count()
    )
    candidate_docs = bloom_filter.sift(documents) if bloom_filter else documents
    docs_with_anchors = candidate_docs.select(
        "doc_id", col("text").cast("binary").alias("bytes")
    ).join(anchors_by_doc, "doc_id")
    return docs_with_anchors.select(
        "doc_id", "bytes", inline(sort_array("places"))
    ).selectExpr(
        "doc_id",
        "start",
        "end",
        "substring(bytes, start + 1, anchor - start) as before",
        "substring(bytes, anchor + 1, end - anchor) as suffix",
    )


def _find_anchors(batches: Batches, min_length: int) -> Batches:
    buffer, buffered_rows = [], 0
    for batch in batches:
        for anchors in _find_batch_anchors(batch, min_length):
            buffer.append(anchors)
            buffered_rows += len(anchors)
            if buffered_rows >= ANCHOR_BATCH_SIZE:
                yield _mark_repeated(pa.concat_batches(buffer))
                buffer, buffered_rows = [], 0
    if buffer:
        yield _mark_repeated(pa.concat_batches(buffer))


def _mark_repeated(anchors: pa.RecordBatch) -> pa.RecordBatch:
    """Flag heads that repeat within the batch. Only the first occurrence keeps its hash, to avoid hot keys."""
    hashes = anchors["head_hash"].to_numpy()
    _, first_indices, inverse, counts = np.unique(
        hashes, return_index=True, return_inverse=True, return_counts=True
    )
    salted_keys = (anchors["doc_id"].to_numpy().view(np.uint64) * GOLDEN_RATIO_64).view(
        np.int64
    ) + anchors["start"].to_numpy()
    salted_keys[first_indices] = hashes[first_indices]
    salted_anchors = anchors.drop_columns("head_hash").append_column(
        "head_hash", pa.array(salted_keys)
    )
    return salted_anchors.append_column("repeated", pa.array(counts[inverse] > 1))


def _find_batch_anchors(
    batch: pa.RecordBatch, min_length: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per run of windows with the same anchor. A run that spans two chunks produces two rows."""
    data, offsets = to_byte_buffer(batch["text"])
    doc_ids = batch["doc_id"].to_numpy()
    head = head_length(min_length)
    for chunk_start in range(0, len(data) - min_length + 1, WINDOW_BATCH_SIZE):
        chunk = data[chunk_start : chunk_start + WINDOW_BATCH_SIZE + min_length - 1]
        window_starts = np.arange(len(chunk) - min_length + 1)
        doc_indices = np.repeat(
            np.arange(len(batch)),
            np.diff(np.clip(offsets - chunk_start, 0, len(window_starts))),
        )
        doc_starts = offsets[doc_indices] - chunk_start

        ngrams = _byte_ngrams(chunk, min(head, 8))
        anchors = _sliding_argmin(
            ngrams[: len(chunk) - head + 1] * GOLDEN_RATIO_64, min_length - head + 1
        )
        anchors[
            _periodic_repeat_mask(
                chunk, anchors, ngrams, window_starts - doc_starts, min_length
            )
        ] = PERIODIC
        anchors[window_starts + min_length > offsets[doc_indices + 1] - chunk_start] = (
            NO_WINDOW
        )

        run_boundaries = np.flatnonzero(
            (anchors[1:] != anchors[:-1]) | (doc_indices[1:] != doc_indices[:-1])
        )
        run_starts = np.append(0, run_boundaries + 1)
        run_ends = np.append(run_boundaries, len(window_starts) - 1)
        run_starts = run_starts[anchors[run_starts] != NO_WINDOW]
        run_ends = run_ends[anchors[run_ends] != NO_WINDOW]
        run_anchors = anchors[run_starts]
        doc_starts = doc_starts[run_starts]
        yield pa.record_batch(
            {
                "doc_id": doc_ids[doc_indices[run_starts]],
                "start": pa.array(run_starts - doc_starts, pa.int32()),
                "anchor": pa.array(
                    run_anchors - doc_starts, pa.int32(), mask=run_anchors == PERIODIC
                ),
                "end": pa.array(run_ends + min_length - doc_starts, pa.int32()),
                "head_hash": _hash_heads(ngrams, np.maximum(run_anchors, 0), head).view(
                    np.int64
                ),
            }
        )


def _byte_ngrams(data: np.ndarray, width: int) -> np.ndarray:
    """Return the ``width``-byte n-gram at each position, packed into an integer."""
    padded = np.append(data, np.zeros(8, np.uint8))
    return np.ndarray(len(data), "<u8", padded, strides=1) & ((1 << 8 * width) - 1)


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum hash in each sliding window of ``width``, taking the leftmost on ties."""
    index_bits = len(hashes).bit_length()
    minima = (hashes >> 32 << index_bits) | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        shift = min(current_width, width - current_width)
        minima = np.minimum(minima[:-shift], minima[shift:])
        current_width = current_width + shift
    return (minima & ((1 << index_bits) - 1)).view(np.int64)


def _periodic_repeat_mask(
    data: np.ndarray,
    anchors: np.ndarray,
    ngrams: np.ndarray,
    offsets_in_doc: np.ndarray,
    min_length: int,
) -> np.ndarray:
    """Flag windows that equal those one and two short periods earlier in the same text.

    The first two occurrences are not flagged, so they are still sampled.
    """
    anchor_positions = anchors[np.append(True, anchors[1:] != anchors[:-1])]
    candidate_periods = np.diff(anchor_positions)[
        ngrams[anchor_positions[1:]] == ngrams[anchor_positions[:-1]]
    ]
    is_repeat = np.zeros(len(anchors), bool)
    for period in np.unique(candidate_periods[candidate_periods <= MAX_SHORT_PERIOD]):
        cumulative_mismatches = lengths_to_offsets(data[period:] != data[:-period])
        window_starts = np.arange(2 * period, len(anchors))
        is_periodic = (
            cumulative_mismatches[window_starts + min_length - period]
            == cumulative_mismatches[window_starts - 2 * period]
        )
        is_repeat[window_starts] |= is_periodic & (
            offsets_in_doc[window_starts] >= 2 * period
        )
    return is_repeat


def _hash_heads(ngrams: np.ndarray, anchors: np.ndarray, head: int) -> np.ndarray:
    hashes = np.zeros(len(anchors), np.uint64)
    for offset in range(0, head, 8):
        hashes = (
            hashes ^ ngrams[anchors + max(0, min(offset, head - 8))]
        ) * GOLDEN_RATIO_64
        hashes ^= hashes >> 29
    return hashes
