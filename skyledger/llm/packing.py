"""Pack tokenized documents into as few training sequences as possible, splitting only those that exceed the capacity.

A global best-fit plan is computed from the histogram of chunk lengths, and each chunk looks up its placement by rank.
Underfull sequences are then partitioned into groups of bounded size, where a local search swaps chunks between
sequences to empty some of them. Sequences that remain underfull are shuffled into new groups for the next pass.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    desc,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from skyledger.llm.batches import (
    Batches,
    map_batches,
    lengths_to_offsets,
    concat_ranges,
    slice_batches_by_bytes,
)
from skyledger.llm.bin_search import improve_packing, plan_best_fit
from skyledger.llm.corpus import select_texts
from skyledger.llm.tokens import ENCODE_BATCH_BYTES, TextEncoder
from skyledger.operators.frames import union_all
from skyledger.operators.lookup import Lookup
from skyledger.operators.numbering import with_row_numbers
from skyledger.session import checkpoint_as_table

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
PLACEMENT_COLUMNS = ("sequence_id", "offset", "sequence_length")
_PLACEMENT_SCHEMA = (
    "_number long, length long, sequence_id long, offset long, sequence_length long"
)


def tokenize_into_chunks(
    documents: DataFrame, tokenizer: Broadcast[str], end_id: int, capacity: int = 4096
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split the result into chunks of ``capacity`` tokens.

    Only a document's last chunk may be shorter. Each row has ``doc_id``, the chunk index ``piece``, its ``start``
    token offset in the document, its ``length``, and the token ``ids`` as little-endian 32-bit integers. A null or
    empty text yields one chunk containing only ``end_id``. Documents are deduplicated with ``deduplicate_by_key`` and
    extra columns are ignored. Empty input returns no rows.
    """
    return map_batches(
        select_texts(documents),
        _chunk_batches,
        PIECE_SCHEMA,
        tokenizer=tokenizer,
        end_id=end_id,
        capacity=capacity,
    )


def pack_chunks(
    chunks: DataFrame, capacity: int = 4096, group_pieces: int = 4096, passes: int = 3
) -> DataFrame:
    """Assign each chunk from ``tokenize_into_chunks`` a ``sequence_id``, ``offset`` and ``sequence_length``.

    The result never has more sequences than global best fit. Offsets are contiguous from 0. Only ``doc_id``, ``piece``
    and ``length`` are required; other columns pass through unless they share a name with an output column. Ties are
    broken by ID, so the packing is independent of row order and partitioning. Duplicate rows are packed as separate
    chunks. The local search runs up to ``passes`` times over the underfull sequences, in groups of about
    ``group_pieces`` chunks.
    """
    chunks = checkpoint_as_table(
        chunks.drop(*PLACEMENT_COLUMNS).withColumn(
            "_number", monotonically_increasing_id()
        )
    )
    packed = _pack_best_fit(
        chunks.selectExpr("_number", "bigint(length)", "doc_id", "piece"), capacity
    )
    full_sequences = []
    for pass_index in range(passes):
        packed = checkpoint_as_table(packed)
        underfull = packed.filter(col("sequence_length") < capacity)
        num_groups = max(1, math.ceil(underfull.count() / group_pieces))
        full_sequences.append(packed.filter(col("sequence_length") == capacity))
        # Best fit gives similar sequences consecutive IDs, so a round-robin first pass mixes free capacities in each group.
        partition_key = (
            xxhash64("sequence_id", lit(pass_index))
            if pass_index
            else col("sequence_id")
        )
        packed = underfull.groupBy(pmod(partition_key, lit(num_groups))).applyInArrow(
            _make_group_optimizer(capacity), _PLACEMENT_SCHEMA
        )
        if num_groups == 1:
            break
    placements = Lookup.of(
        union_all([*full_sequences, checkpoint_as_table(packed)]).drop("length"),
        "_number",
    )
    return placements.join(chunks, None).drop("_number")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with the concatenated ``ids`` and its chunks' ``doc_ids`` and ``offsets``."""
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def _chunk_batches(
    batches: Batches, tokenizer: Broadcast[str], end_id: int, capacity: int
) -> Batches:
    encoder = None
    for batch in slice_batches_by_bytes(batches, limit=ENCODE_BATCH_BYTES):
        encoder = encoder or TextEncoder(tokenizer.value, end_id)
        ids, doc_offsets = encoder.encode(batch["text"])
        chunk_counts = -(-np.diff(doc_offsets) // capacity)
        doc_indices = np.repeat(np.arange(len(batch)), chunk_counts)
        chunk_indices = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
        chunk_offsets = np.append(
            doc_offsets[doc_indices] + chunk_indices * capacity, len(ids)
        )
        buffers = [
            None,
            pa.py_buffer(4 * chunk_offsets),
            pa.py_buffer(ids.astype("<u4")),
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "piece": chunk_indices.astype(np.int32),
                "start": chunk_indices * capacity,
                "length": np.diff(chunk_offsets),
                "ids": pa.Array.from_buffers(
                    pa.large_binary(), len(chunk_indices), buffers
                ).cast(pa.binary()),
            }
        )


def _pack_best_fit(chunks: DataFrame, capacity: int) -> DataFrame:
    """Pack chunks with best fit, collecting only the length histogram to the driver."""
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(chunks.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(f"every piece must have a length from 1 to {capacity}")
    plan = tuple(
        np.array(part, np.int64).T for part in plan_best_fit(histogram, capacity)
    )
    ranked = with_row_numbers(chunks, "rank", desc("length"), "doc_id", "piece")
    broadcast_plan = chunks.sparkSession.sparkContext.broadcast(plan)
    return map_batches(
        ranked.drop("doc_id", "piece"),
        _place,
        _PLACEMENT_SCHEMA,
        plan=broadcast_plan,
        capacity=capacity,
    )


def _place(
    batches: Batches, plan: Broadcast[tuple[np.ndarray, np.ndarray]], capacity: int
) -> Batches:
    for batch in filter(len, batches):
        (runs, (free_capacities, first_bins, _)), ranks = (
            plan.value,
            batch["rank"].to_numpy(),
        )
        first_rank, first_bin, chunks_per_bin, offset = runs[
            :, np.searchsorted(runs[0], ranks, "right") - 1
        ]
        bin_delta, index_in_bin = np.divmod(ranks - first_rank, chunks_per_bin)
        free_capacity = free_capacities[
            np.searchsorted(first_bins, first_bin + bin_delta, "right") - 1
        ]
        placement = (
            first_bin + bin_delta,
            offset + index_in_bin * batch["length"].to_numpy(),
            capacity - free_capacity,
        )
        yield pa.record_batch(
            [batch["_number"], batch["length"], *placement],
            ["_number", "length", *PLACEMENT_COLUMNS],
        )


def _make_group_optimizer(capacity: int) -> Callable[[pa.Table], pa.Table]:
    return lambda table: _optimize_group(table, capacity)


def _optimize_group(table: pa.Table, capacity: int) -> pa.Table:
    """Repack one group with local search. The remaining sequences reuse the group's lowest sequence IDs."""
    table = table.sort_by([("sequence_id", "ascending"), ("offset", "ascending")])
    lengths, (sequence_ids, starts) = table["length"].to_numpy(), np.unique(
        table["sequence_id"], return_index=True
    )
    bins = [
        row_indices.tolist()
        for row_indices in np.split(np.arange(len(table)), starts[1:])
    ]
    bins = improve_packing(bins, lengths.tolist(), capacity)

    order = np.concatenate(bins)
    bin_sizes = np.array([len(row_indices) for row_indices in bins])
    bin_indices = np.repeat(np.arange(len(bins)), bin_sizes)
    chunk_offsets = lengths_to_offsets(lengths[order])
    bin_offsets = chunk_offsets[lengths_to_offsets(bin_sizes)]
    placement = (
        sequence_ids[bin_indices],
        chunk_offsets[:-1] - bin_offsets[bin_indices],
        np.diff(bin_offsets)[bin_indices],
    )
    return pa.table(
        [*table.drop_columns(PLACEMENT_COLUMNS).take(order).columns, *placement],
        table.column_names,
    )
