"""Split large JSON arrays at element boundaries so that one document can be parsed in parallel.

A block from the middle of a document has an unknown nesting depth and may start inside a string. Each block is
therefore summarised for all three possible initial lexer states. A prefix scan over these summaries, a few numbers
per block, resolves the actual states and depths, and with them each block's first top-level comma.

Each segment between two such commas becomes a standalone array. A placeholder 0 replaces the elements removed on
either side, so a document is well formed if and only if all its segments are.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    count,
    expr,
    greatest,
    length,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
)

from skyledger.operators.frames import with_column_evaluated_once
from skyledger.operators.lookup import Lookup
from skyledger.session import checkpoint_and_measure, limit_arrow_batches

BLOCK_BYTES = 1 << 20
BLOCKS_PER_TASK = 32
OUTSIDE, IN_STRING, AFTER_BACKSLASH = STATES = range(3)

_ESCAPE_PATTERN = re.compile(rb"\\.", re.DOTALL)
_DEPTH_DELTA = np.isin(np.arange(256), list(b"[{")).astype(np.int8) - np.isin(
    np.arange(256), list(b"]}")
)
# by_state holds, per initial state: the end state, the net depth change, and the shallowest comma's depth and offset.
_SUMMARY_SCHEMA = (
    "file_id bigint, block bigint, length bigint, by_state array<array<bigint>>"
)
_PIECE_SCHEMA = "file_id bigint, block bigint, segment bigint, skip bigint, length bigint, last_segment bigint"

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def split_into_blocks(files: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Split each ``(file_id, body)`` into ``(file_id, block, bytes)`` rows, repartitioned across all cores."""
    encoded = with_column_evaluated_once(files, "bytes", col("body").cast("binary"))
    starts = sequence(lit(1), greatest(length("bytes"), lit(1)), lit(block_bytes))
    chunks = transform(starts, lambda start: substring("bytes", start, block_bytes))
    blocks = encoded.select("file_id", posexplode(chunks).alias("block", "bytes"))
    return blocks.repartition(
        files.sparkSession.sparkContext.defaultParallelism, "file_id", "block"
    )


def split_arrays(blocks: DataFrame) -> DataFrame:
    """Regroup each file's blocks into JSON arrays, as ``(file_id, segment, body)`` rows that preserve element order.

    A segment is roughly the size of a block, unless it contains a single element larger than that.
    """
    limit_arrow_batches(blocks.sparkSession)
    blocks, metrics = checkpoint_and_measure(
        blocks.withColumn("block", col("block").cast("bigint")), n=count("*")
    )
    plan = (
        blocks.mapInArrow(_summarise_batches, _SUMMARY_SCHEMA)
        .groupBy("file_id")
        .applyInArrow(_plan_pieces, _PIECE_SCHEMA)
    )
    text = substring(
        "bytes", (col("skip") + 1).cast("int"), col("length").cast("int")
    ).cast("string")
    pieces = Lookup.of(plan, "file_id", "block").join(blocks, None)
    pieces = pieces.select(
        "file_id",
        "segment",
        "last_segment",
        struct("block", text.alias("text")).alias("piece"),
    )

    num_partitions = max(
        blocks.sparkSession.sparkContext.defaultParallelism,
        metrics["n"] // BLOCKS_PER_TASK,
    )
    segments = pieces.repartition(num_partitions, "file_id", "segment").groupBy(
        "file_id", "segment", "last_segment"
    )
    segment_text = array_join(sort_array(collect_list("piece"))["text"], "")
    body = concat(
        expr("if(segment > 0, '[0,', '')"),
        segment_text,
        expr("if(segment < last_segment, ',0]', '')"),
    )
    return segments.agg(body.alias("body")).drop("last_segment")


def summarise_block(data: bytes, state: int) -> tuple[int, int, int | None, int | None]:
    """Compute a block's ``by_state`` entry for one initial state: end state, depth change, comma depth and offset."""
    if state == AFTER_BACKSLASH:
        if not data:
            return state, 0, None, None
        data = b"_" + data[1:]
    masked = _ESCAPE_PATTERN.sub(b"__", data)
    byte_values = np.frombuffer(masked, np.uint8)
    outside_string = np.logical_xor.accumulate(byte_values == ord('"')) == (
        state != OUTSIDE
    )
    depths = np.cumsum(_DEPTH_DELTA[byte_values] * outside_string, dtype=np.int32)
    ends_outside_string = masked.count(b'"') % 2 == (state != OUTSIDE)
    end_state = (
        OUTSIDE
        if ends_outside_string
        else AFTER_BACKSLASH if masked.endswith(b"\\") else IN_STRING
    )
    depth_delta = int(depths[-1:].sum())
    comma_offsets = np.flatnonzero((byte_values == ord(",")) & outside_string)
    if not len(comma_offsets):
        return end_state, depth_delta, None, None
    shallowest_offset = int(comma_offsets[depths[comma_offsets].argmin()])
    return end_state, depth_delta, int(depths[shallowest_offset]), shallowest_offset


def _summarise_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        contents = batch["bytes"].to_pylist()
        by_state = [
            [summarise_block(data, state) for state in STATES] for data in contents
        ]
        summary_columns = {"length": list(map(len, contents)), "by_state": by_state}
        yield pa.record_batch(
            {"file_id": batch["file_id"], "block": batch["block"], **summary_columns}
        )


def _plan_pieces(summaries: pa.Table) -> pa.Table:
    """Run the prefix scan over one file. Each block yields one piece, or two if it is split at a top-level comma."""
    pieces, state, depth, segment = [], OUTSIDE, 0, 0
    for block in summaries.sort_by("block").to_pylist():
        state, depth_delta, comma_depth, comma_offset = block.pop("by_state")[state]
        start_offset = 0
        if comma_offset is not None and depth + comma_depth == 1:
            pieces.append(
                {**block, "segment": segment, "skip": 0, "length": comma_offset}
            )
            segment, start_offset = segment + 1, comma_offset + 1
        pieces.append(
            {
                **block,
                "segment": segment,
                "skip": start_offset,
                "length": block["length"] - start_offset,
            }
        )
        depth += depth_delta
    return pa.Table.from_pylist(
        [{**piece, "last_segment": segment} for piece in pieces]
    )
