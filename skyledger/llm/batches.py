"""Helpers for processing Arrow record batches with a small memory footprint."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from skyledger.session import limit_arrow_batches

# Bytes of text per vectorised step. The step's temporary arrays are tens of times larger.
SLICE_BYTES = 512 << 10

Batches = Iterator[pa.RecordBatch]

# Pickle this package's functions by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__package__])


def map_batches(
    rows: DataFrame, step: Callable[..., Batches], schema: str, **settings
) -> DataFrame:
    """Run ``step(batches, **settings)`` on each partition, in batches of bounded size."""
    limit_arrow_batches(rows.sparkSession)

    def process_partition(batches: Batches) -> Batches:
        yield from step(batches, **settings)
        # Python workers are reused across tasks and would otherwise retain the freed memory in both pools.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    return rows.mapInArrow(process_partition, schema)


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose sizes sum to at most ``limit``. An oversized element gets its own slice."""
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(ends, ends[start] - sizes[start] + limit, "right")),
        )
        yield slice(start, stop)
        start = stop


def slice_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES
) -> Batches:
    """Split batches so that each holds at most ``limit`` bytes of ``column``, or a single oversized value."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        yield from (batch[chunk] for chunk in chunk_by_size(sizes, limit))


def align_batches_to_groups(batches: Iterable[pa.RecordBatch], *keys: str) -> Batches:
    """Rebatch input sorted by ``keys`` so that no group spans batches. The caller must bound the group size."""
    pending = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        in_last_group = np.all(
            [
                pc.equal(rows[key], rows[key][-1]).to_numpy(zero_copy_only=False)
                for key in keys
            ],
            axis=0,
        )
        last_group_start = int(in_last_group.argmax())
        pending = [rows[last_group_start:]]
        if last_group_start:
            yield rows[:last_group_start]
    yield from pending


def iter_groups(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[tuple[tuple, Batches]]:
    """Stream ``(key, batches)`` for groups of any size. The input must be sorted by ``keys``, with no null keys."""

    def split_on_key_change() -> Batches:
        for batch in filter(len, batches):
            key_changed = np.any(
                [
                    np.asarray(pc.not_equal(batch[key][1:], batch[key][:-1]))
                    for key in keys
                ],
                axis=0,
            )
            boundaries = [0, *(np.flatnonzero(key_changed) + 1), len(batch)]
            yield from (batch[start:end] for start, end in pairwise(boundaries))

    return groupby(
        split_on_key_change(),
        lambda chunk: tuple(chunk[key][0].as_py() for key in keys),
    )


def build_word_alphabet(word_chars: str) -> bytes:
    """Build a translation table for ``split_words`` that keeps ``word_chars`` and all non-ASCII characters in words."""
    separators = bytes(value for value in range(0x80) if chr(value) not in word_chars)
    return bytes.maketrans(separators, b" " * len(separators)).lower()


def split_words(texts: pa.Array, alphabet: bytes) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all words, with ASCII letters lowercased, and the index of each word's source text."""
    data, offsets = to_byte_buffer(texts)
    tokens = pc.ascii_split_whitespace(
        strings_from_buffer(data.tobytes().translate(alphabet), offsets)
    )
    is_word = pc.not_equal(tokens.flatten(), "")
    return (
        tokens.flatten().filter(is_word),
        pc.list_parent_indices(tokens).filter(is_word).to_numpy(),
    )


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous bytes and value offsets of a column. The column must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def strings_from_buffer(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy string array from bytes and offsets. This is the inverse of ``to_byte_buffer``."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def lists_from_offsets(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments with these lengths, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each pair of start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def build_byte_mask(byte_values: bytes) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is true for each byte in ``byte_values``."""
    return np.isin(np.arange(256), list(byte_values))
