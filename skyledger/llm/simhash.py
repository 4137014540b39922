"""Group near-duplicate documents by SimHash fingerprint using multi-index hashing.

Two fingerprints within Hamming distance ``d`` differ in at most ``d // 2`` bits in one of their halves. Each half
keys a hash table; every fingerprint probes the small Hamming ball around its own half, and candidates are verified
on the full distance (Norouzi, Punjani and Fleet, "Fast search in Hamming space with multi-index hashing", 2012).
Oversized buckets are re-indexed recursively on the remaining bits, so no candidates are dropped.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    lit,
    when,
    xxhash64,
)

from skyledger.llm.batches import (
    Batches,
    map_batches,
    lengths_to_offsets,
    concat_ranges,
    chunk_by_size,
    align_batches_to_groups,
)
from skyledger.llm.corpus import (
    NON_WHITESPACE_PATTERN,
    deduplicate_by_key,
    select_texts,
    explode_window_starts,
    exclude_documents,
    words,
)
from skyledger.operators.frames import union_all
from skyledger.operators.graph import connected_components
from skyledger.operators.lookup import Lookup
from skyledger.session import checkpoint_as_table

# A bucket holds the fingerprints whose bits under ``mask`` equal ``key``. A row whose own fingerprint matches the
# key is an entry of the bucket; any other row only probes it.
PROBE_SCHEMA = "mask long, key long, fingerprint long"
# Keys grow from 32 to 48 to 56 bits. The remaining 8 bits limit a bucket to 256 entries.
MAX_INDEX_DEPTH = 3
COMPARISON_BATCH_SIZE = 1 << 20


def compute_fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Compute each document's 64-bit ``fingerprint`` as the bitwise majority of its shingles' XXH64 hashes.

    Every occurrence of a shingle counts, and ties resolve to 0. A text shorter than ``shingle_words`` is a single
    shingle. Null or empty text has fingerprint 0.
    """
    tokenized = select_texts(documents).select(
        "doc_id", words("text", NON_WHITESPACE_PATTERN).alias("words")
    )
    shingle_starts = tokenized.withColumn(
        "start", explode_window_starts(F.size("words"), shingle_words)
    )
    shingle = concat_ws(" ", F.slice("words", col("start") + 1, shingle_words))
    shingle_hashes = shingle_starts.select(
        "doc_id",
        when(F.size("words") > 0, xxhash64(shingle)).otherwise(0).alias("hash"),
    )
    # Each sum packs the counters for two bit positions into its lower and upper 32 bits.
    bit_sums = (
        expr(f"sum(shiftrightunsigned(hash, {bit}) & {1 << 32 | 1}) as votes{bit}")
        for bit in range(32)
    )
    bit_counts = shingle_hashes.groupBy("doc_id").agg(
        expr("count(*) div 2 as half"), *bit_sums
    )
    majority_sql = " | ".join(
        f"(shiftleft(bigint((votes{bit} & {(1 << 32) - 1}) > half), {bit})"
        f" | shiftleft(bigint(shiftright(votes{bit}, 32) > half), {bit + 32}))"
        for bit in range(32)
    )
    return bit_counts.select("doc_id", expr(majority_sql).alias("fingerprint"))


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    bucket_rows: int = 1024,
) -> DataFrame:
    """Return each document's ``fingerprint`` and ``component_id``, the smallest ID in its connected component.

    Documents are connected when their fingerprints differ in at most ``max_distance`` bits, so all texts without
    words form one group. Documents are deduplicated with ``deduplicate_by_key`` and other columns are ignored.
    Empty input returns no rows. Long texts are not truncated. ``bucket_rows`` affects only the execution plan.
    """
    fingerprints = checkpoint_as_table(compute_fingerprints(documents, shingle_words))
    fingerprint_counts = fingerprints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first_id"), count("*").alias("copies")
    )
    distinct_fingerprints = checkpoint_as_table(fingerprint_counts)
    components = connected_components(
        build_hamming_edges(distinct_fingerprints, max_distance, bucket_rows)
    ).toDF("fingerprint", "component")
    duplicates = distinct_fingerprints.join(components, "fingerprint", "left").filter(
        "copies > 1 or component is not null"
    )
    duplicates = checkpoint_as_table(
        duplicates.withColumn("component", coalesce("component", "fingerprint"))
    )
    min_id_lookup = Lookup.of(
        duplicates.groupBy("component").agg(F.min("first_id").alias("component_id")),
        "component",
    )
    group_lookup = Lookup.of(
        min_id_lookup.join(duplicates, "fingerprint").select(
            "fingerprint", "component_id"
        ),
        "fingerprint",
    )
    component_id = coalesce("component_id", "doc_id").alias("component_id")
    return group_lookup.join(fingerprints, "doc_id", "left").select(
        "doc_id", "fingerprint", component_id
    )


def drop_near_duplicates(documents: DataFrame, **kwargs) -> DataFrame:
    """Keep the document with the smallest ID in each ``find_near_duplicate_groups`` group, with all its columns."""
    documents = deduplicate_by_key(documents)
    return exclude_documents(
        documents,
        find_near_duplicate_groups(documents, **kwargs).filter(
            "doc_id != component_id"
        ),
    )


def build_hamming_edges(
    distinct_fingerprints: DataFrame, max_distance: int, bucket_rows: int
) -> DataFrame:
    """Build edges ``(a, b)`` with the same connected components as all fingerprint pairs within ``max_distance``."""
    zero = lit(0).cast("long")
    pending = distinct_fingerprints.select(
        zero.alias("mask"), zero.alias("key"), "fingerprint"
    )
    edge_dfs = []
    for depth in range(1, MAX_INDEX_DEPTH + 1):
        probes = map_batches(pending, _probe, PROBE_SCHEMA, max_distance=max_distance)
        bucket_sizes = probes.groupBy("mask", "key").count()
        is_oversized = (col("count") > bucket_rows) & lit(depth < MAX_INDEX_DEPTH)
        oversized_buckets = Lookup.of(
            bucket_sizes.filter(is_oversized).drop("count"), "mask", "key"
        )
        buckets = oversized_buckets.join(
            probes, "fingerprint", "left_anti"
        ).repartition("mask", "key")
        buckets = buckets.sortWithinPartitions("mask", "key", "fingerprint")
        edge_dfs.append(
            map_batches(
                buckets, _match_buckets, "a long, b long", max_distance=max_distance
            )
        )
        if oversized_buckets.rows.isEmpty():
            break
        pending = checkpoint_as_table(
            oversized_buckets.join(probes, "fingerprint", "left_semi")
        )
    return union_all(edge_dfs).distinct()


def _unpack_probe_columns(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    return (
        batch[name].to_numpy().view(np.uint64)
        for name in ("mask", "key", "fingerprint")
    )


def _probe(batches: Batches, max_distance: int) -> Batches:
    """Generate probes by extending each key with either half of its unmasked bits and every allowed bit flip."""
    for batch in batches:
        masks, all_keys, all_fingerprints = _unpack_probe_columns(batch)
        for mask in np.unique(masks):
            keys = all_keys[masks == mask]
            fingerprints = all_fingerprints[masks == mask]
            key_distance = np.bitwise_count(keys ^ (fingerprints & mask))
            for segment, flip_mask in _segment_hamming_balls(
                int(mask), max_distance // 2
            ):
                new_mask = mask | segment
                new_keys = keys | ((fingerprints & segment) ^ flip_mask)
                # When two fingerprints first differ in this segment, only the larger one probes for the other.
                should_probe = (
                    key_distance + 2 * flip_mask.bit_count() <= max_distance
                ) & ((key_distance > 0) | (new_keys <= fingerprints & new_mask))
                columns = (
                    np.full(should_probe.sum(), new_mask),
                    new_keys[should_probe],
                    fingerprints[should_probe],
                )
                yield pa.record_batch(
                    [column.view(np.int64) for column in columns],
                    ["mask", "key", "fingerprint"],
                )


def _segment_hamming_balls(mask: int, radius: int) -> Iterator[tuple[int, int]]:
    """Yield ``(segment, flip_mask)`` for each half of the unmasked bits and each subset of up to ``radius`` of them."""
    unmasked_bits = [1 << bit for bit in range(64) if not mask >> bit & 1]
    for half in (
        unmasked_bits[: len(unmasked_bits) // 2],
        unmasked_bits[len(unmasked_bits) // 2 :],
    ):
        for size in range(radius + 1):
            yield from ((sum(half), sum(bits)) for bits in combinations(half, size))


def _match_buckets(batches: Batches, max_distance: int) -> Batches:
    """Compare each row with the entries of its bucket and emit a spanning forest of the matching pairs."""
    for batch in align_batches_to_groups(batches, "mask", "key"):
        masks, keys, fingerprints = _unpack_probe_columns(batch)
        bucket_ids = lengths_to_offsets(
            (keys[1:] != keys[:-1]) | (masks[1:] != masks[:-1])
        )
        is_entry = keys == fingerprints & masks
        entries = fingerprints[is_entry]
        bucket_sizes = np.bincount(bucket_ids[is_entry], minlength=bucket_ids[-1] + 1)
        starts = lengths_to_offsets(bucket_sizes)[bucket_ids]
        counts = bucket_sizes[bucket_ids]
        for chunk in chunk_by_size(counts, COMPARISON_BATCH_SIZE):
            left, right = (
                np.repeat(fingerprints[chunk], counts[chunk]),
                entries[concat_ranges(starts[chunk], counts[chunk])],
            )
            is_match = (left != right) & (
                np.bitwise_count(left ^ right) <= max_distance
            )
            yield pa.record_batch(
                [
                    column.view(np.int64)
                    for column in _spanning_forest(left[is_match], right[is_match])
                ],
                ["a", "b"],
            )


def _spanning_forest(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce the edges to one from each non-root node to its root, the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    root = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
        endpoints = root[endpoints]
    is_non_root = root != np.arange(len(nodes))
    return nodes[is_non_root], nodes[root[is_non_root]]
