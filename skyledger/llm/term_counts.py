"""Count frequent terms per language and source in two passes over the texts.

The first pass finds the exact set of terms that meet the minimum document frequency in each language. These are
hash-partitioned into shards, and a task builds a minimal perfect hash for each shard. The second pass broadcasts the
hashes and accumulates counts in a dense array per group, so it shuffles slot indices instead of a row per term and group.

The broadcast size is checked first. If the vocabulary exceeds the limit, only the shards of the most frequent terms
are broadcast, and the partial counts of all other terms are mapped to their slots with a join.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    inline,
    length,
    lit,
    octet_length,
    pmod,
    posexplode,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from skyledger.llm.batches import (
    Batches,
    lists_from_offsets,
    map_batches,
    lengths_to_offsets,
    split_words,
    iter_groups,
    slice_batches_by_bytes,
    build_word_alphabet,
)
from skyledger.llm.corpus import select_texts
from skyledger.llm.perfect_hash import PerfectHash, key_hashes
from skyledger.operators.lookup import Lookup, fits_broadcast
from skyledger.session import checkpoint_as_table

GROUP = ("lang", "source")
LETTERS = build_word_alphabet(string.ascii_letters)
SHARD_TERMS = 16_384
# Counts are pre-aggregated over MERGED_TASKS tasks at a time; large groups are split into stripes of STRIPE_SLOTS slots.
MERGED_TASKS, STRIPE_SLOTS = 256, 2048
# Larger slices mean fewer terms are repeated across slices.
COUNTED_BYTES = 2 << 20

_SHARDS = (
    "lang string, shard int, is_common boolean, common_shards long,"
    " seed long, levels array<long>, words array<long>, terms array<string>, counts array<long>"
)
_COUNTS = "lang string, source string, shard int, slots array<int>, counts array<long>"
_FOUND = f"{_COUNTS}, stripe long, terms array<string>"


@dataclass(frozen=True)
class TermCounts:
    """The frequent terms and their counts, as checkpointed tables.

    Attributes:
        shards: per ``lang`` and ``shard``, the ``terms`` in slot order and their language-wide ``counts``.
        groups: per ``lang``, ``source`` and ``shard``, the non-zero ``slots`` and their ``counts``. Every group
            with at least one document has a row, even if its arrays are empty.
    """

    shards: DataFrame
    groups: DataFrame

    def rows(self) -> DataFrame:
        """Return a row of ``lang``, ``source``, ``term`` and ``count`` for each non-zero count."""
        slot_counts = self.groups.select(
            *GROUP,
            "shard",
            inline(arrays_zip("slots", "counts")).alias("slot", "count"),
        )
        return slot_counts.join(
            _explode_slots(self.shards), ["lang", "shard", "slot"]
        ).select(*GROUP, "term", "count")


def count_terms(
    documents: DataFrame, min_documents: int = 3, shard_terms: int = SHARD_TERMS
) -> TermCounts:
    """Count, per ``lang`` and ``source``, the terms found in at least ``min_documents`` documents of that language.

    A term is a run of ASCII letters and non-ASCII characters, with A to Z lowercased. A null text, language or source
    is treated as an empty string. Long texts are not truncated, and identical texts with different ids each count.
    Documents are deduplicated with ``deduplicate_by_key``; other columns are ignored; empty input returns no rows.
    ``shard_terms``, the average number of terms per shard, affects only the execution plan.
    """
    documents = select_texts(
        documents,
        *(coalesce(col(name).cast("string"), lit("")).alias(name) for name in GROUP),
    )
    vocabulary = checkpoint_as_table(_find_frequent_terms(documents, min_documents))
    is_common, has_rare = _select_broadcast_tier(vocabulary)
    shards = checkpoint_as_table(
        _build_shards(vocabulary.withColumn("is_common", is_common), shard_terms)
    )

    common = documents.sparkSession.sparkContext.broadcast(
        shards.filter("is_common").drop("counts").toArrow()
    )
    sorted_texts = documents.select(*GROUP, "text").sortWithinPartitions(*GROUP)
    partial_counts = map_batches(
        sorted_texts, _count_by_slot, _FOUND, common=common, keep_misses=has_rare
    )
    partial_counts = partial_counts.withColumn(
        "team", (spark_partition_id() / MERGED_TASKS).cast("int")
    )
    if not has_rare:
        return TermCounts(
            shards,
            checkpoint_as_table(
                _aggregate_counts(_aggregate_counts(partial_counts, "stripe", "team"))
            ),
        )
    partial_counts = checkpoint_as_table(partial_counts)
    hits = partial_counts.filter("shard is not null")
    misses = partial_counts.filter("shard is null")
    combined = _aggregate_counts(hits, "stripe", "team").union(
        _join_slots(misses, shards.filter("not is_common"))
    )
    return TermCounts(shards, checkpoint_as_table(_aggregate_counts(combined)))


def _find_frequent_terms(documents: DataFrame, min_documents: int) -> DataFrame:
    sorted_texts = documents.select("lang", "text").sortWithinPartitions("lang")
    partial_counts = map_batches(
        sorted_texts,
        _count_term_frequencies,
        "lang string, term string, documents long, count long",
    )
    totals = partial_counts.groupBy("lang", "term").agg(
        F.sum("documents").alias("documents"), F.sum("count").alias("count")
    )
    return totals.filter(col("documents") >= min_documents).drop("documents")


def _select_broadcast_tier(vocabulary: DataFrame) -> tuple[Column, bool]:
    """Return a predicate for the most frequent terms that fit in one broadcast, and whether it excludes any term."""
    magnitude = length(F.bin("count"))
    size = F.sum(octet_length("lang") + octet_length("term") + 8)
    buckets = sorted(vocabulary.groupBy(magnitude).agg(size).collect(), reverse=True)
    cumulative_sizes = accumulate(size for _, size in buckets)
    n_broadcast = sum(
        fits_broadcast(vocabulary.sparkSession, total) for total in cumulative_sizes
    )
    return magnitude.isin(
        [bits for bits, _ in buckets[:n_broadcast]]
    ), n_broadcast < len(buckets)


def _build_shards(vocabulary: DataFrame, shard_terms: int) -> DataFrame:
    """Build each language's shards, numbered from 0 with the common-term shards first. Empty shards have no row."""
    is_common = col("is_common")
    shard_counts = vocabulary.groupBy("lang").agg(
        ceil(count_if(is_common) / shard_terms).alias("common_shards"),
        ceil(count_if(~is_common) / shard_terms).alias("rare_shards"),
    )
    rare_shard = col("common_shards") + pmod(xxhash64("term"), "rare_shards")
    shard = when(is_common, pmod(xxhash64("term"), "common_shards")).otherwise(
        rare_shard
    )
    sharded = (
        Lookup.of(shard_counts, "lang")
        .join(vocabulary, "term")
        .withColumn("shard", shard.cast("int"))
    )
    return (
        sharded.drop("rare_shards")
        .groupBy("lang", "shard")
        .applyInArrow(_build_shard, _SHARDS)
    )


def _explode_slots(shards: DataFrame) -> DataFrame:
    return shards.select("lang", "shard", posexplode("terms").alias("slot", "term"))


def _join_slots(misses: DataFrame, shards: DataFrame) -> DataFrame:
    """Map the counts of terms missing from the broadcast to their slots. Out-of-vocabulary terms are dropped."""
    exploded = misses.select(
        *GROUP, inline(arrays_zip("terms", "counts")).alias("term", "count")
    )
    totals = exploded.groupBy(*GROUP, "term").agg(F.sum("count").alias("count"))
    with_slots = totals.join(_explode_slots(shards).hint("merge"), ["lang", "term"])
    per_shard = with_slots.groupBy(*GROUP, "shard").agg(
        collect_list(struct("slot", "count")).alias("pairs")
    )
    return per_shard.select(
        *GROUP,
        "shard",
        col("pairs.slot").alias("slots"),
        col("pairs.count").alias("counts"),
    )


def _aggregate_counts(partial_counts: DataFrame, *extra_keys: str) -> DataFrame:
    """Sum partial counts into one row per group, shard and combination of ``extra_keys``."""
    keys = (*GROUP, "shard", *extra_keys)
    partitioned = (
        partial_counts.select(*keys, "slots", "counts")
        .repartition(*keys)
        .sortWithinPartitions(*keys)
    )
    return map_batches(partitioned, _merge_counts, _COUNTS, keys=keys)


class _LanguageVocabulary:
    """The broadcast shards of one language, with their slots concatenated into a single index range."""

    def __init__(self, common: pa.Table, lang: str):
        rows = common.filter(pc.field("lang") == lang)
        self.shards = [PerfectHash.of(pa.array([], pa.string()))] * (
            pc.max(rows["common_shards"]).as_py() or 1
        )
        for row in rows.to_struct_array():
            levels, words = (
                row[name].values.to_numpy() for name in ("levels", "words")
            )
            perfect_hash = PerfectHash(
                row["seed"].as_py(), levels, words.view("<u8"), row["terms"].values
            )
            self.shards[row["shard"].as_py()] = perfect_hash
        self.borders = lengths_to_offsets(
            np.array([len(shard.keys) for shard in self.shards])
        )

    def find(self, terms: pa.Array) -> np.ndarray:
        """Return each term's slot across all shards, or -1 if it is not found."""
        slots = np.full(len(terms), -1)
        hashes = key_hashes(terms)
        shard_ids = hashes.view(np.int64) % len(self.shards)
        for shard_id in np.flatnonzero(np.bincount(shard_ids)):
            indices = np.flatnonzero(shard_ids == shard_id)
            local_slots = self.shards[shard_id].find(
                terms.take(indices), hashes[indices]
            )
            slots[indices] = np.where(
                local_slots < 0, -1, local_slots + self.borders[shard_id]
            )
        return slots


def _extract_distinct_terms(
    batches: Batches,
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield, per slice, the distinct terms and the term id and row index of each occurrence."""
    for batch in slice_batches_by_bytes(batches, limit=COUNTED_BYTES):
        words, row_indices = split_words(batch["text"], LETTERS)
        encoded = words.dictionary_encode()
        yield encoded.dictionary.cast(
            pa.string()
        ), encoded.indices.to_numpy(), row_indices


def _count_term_frequencies(batches: Batches) -> Batches:
    for (lang,), rows in iter_groups(batches, "lang"):
        for terms, term_ids, row_indices in _extract_distinct_terms(rows):
            unique_per_text = (
                pc.unique(row_indices << 32 | term_ids).to_numpy() & 0xFFFFFFFF
            )
            counts = {
                "documents": np.bincount(unique_per_text),
                "count": np.bincount(term_ids),
            }
            yield pa.record_batch(
                {"lang": pa.repeat(lang, len(terms)), "term": terms, **counts}
            )


def _build_shard(rows: pa.Table) -> pa.Table:
    terms = rows["term"].combine_chunks()
    perfect_hash = PerfectHash.of(terms)
    counts = rows["count"].to_numpy()[np.argsort(perfect_hash.find(terms))]
    list_columns = {
        "levels": perfect_hash.levels,
        "words": perfect_hash.words.view(np.int64),
        "terms": perfect_hash.keys,
        "counts": counts,
    }
    return pa.table(
        {
            name: rows[name][:1]
            for name in ("lang", "shard", "is_common", "common_shards")
        }
        | {"seed": [perfect_hash.seed]}
        | {
            name: lists_from_offsets(values, np.array([0, len(values)]))
            for name, values in list_columns.items()
        }
    )


def _count_by_slot(
    batches: Batches, common: Broadcast[pa.Table], keep_misses: bool
) -> Batches:
    """Count term occurrences by slot. Input is sorted by group, so a task holds one dense array at a time."""
    load_vocabulary = lru_cache(1)(lambda lang: _LanguageVocabulary(common.value, lang))
    for group, rows in iter_groups(batches, *GROUP):
        vocabulary = load_vocabulary(group[0])
        dense_counts = np.zeros(vocabulary.borders[-1], np.int64)
        for terms, term_ids, _ in _extract_distinct_terms(rows):
            slots = vocabulary.find(terms)
            counts = np.bincount(term_ids)
            dense_counts[slots[slots >= 0]] += counts[slots >= 0]
            if keep_misses:
                yield _build_misses_batch(
                    group, terms.filter(slots < 0), counts[slots < 0]
                )
        yield _build_striped_batch(group, dense_counts, vocabulary.borders)


def _merge_counts(batches: Batches, keys: tuple[str, ...]) -> Batches:
    for (lang, source, shard, *_), rows in iter_groups(batches, *keys):
        dense_counts = np.zeros(0, np.int64)
        for batch in rows:
            slots = batch["slots"].flatten().to_numpy()
            dense_counts = np.pad(
                dense_counts, (0, max(0, slots.max(initial=-1) + 1 - len(dense_counts)))
            )
            np.add.at(dense_counts, slots, batch["counts"].flatten().to_numpy())
        nonzero = np.flatnonzero(dense_counts)
        yield _build_count_batch(
            (lang, source),
            np.array([shard]),
            nonzero,
            dense_counts[nonzero],
            np.array([0, len(nonzero)]),
        )


def _build_striped_batch(
    group: tuple[str, str], dense_counts: np.ndarray, shard_offsets: np.ndarray
) -> pa.RecordBatch:
    """Return the non-zero slots as one row per shard, or one row per stripe if a shard has over ``STRIPE_SLOTS``."""
    nonzero = np.flatnonzero(dense_counts)
    shards = np.searchsorted(shard_offsets, nonzero, "right") - 1
    slots = nonzero - shard_offsets[shards]
    stripes = np.where(
        np.bincount(shards)[shards] > STRIPE_SLOTS, slots // STRIPE_SLOTS, -1
    )
    starts = np.append(0, np.flatnonzero(np.diff(shards) | np.diff(stripes)) + 1)
    shard, stripe = (np.append(values, 0)[starts] for values in (shards, stripes))
    rows = _build_count_batch(
        group, shard, slots, dense_counts[nonzero], np.append(starts, len(nonzero))
    )
    return rows.append_column("stripe", stripe).append_column(
        "terms", pa.nulls(len(rows), pa.list_(pa.string()))
    )


def _build_count_batch(
    group: tuple[str, str],
    shards: np.ndarray,
    slots: np.ndarray,
    counts: np.ndarray,
    offsets: np.ndarray,
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            **{
                name: pa.repeat(value, len(shards))
                for name, value in zip(GROUP, group, strict=True)
            },
            "shard": shards.astype(np.int32),
            "slots": lists_from_offsets(slots.astype(np.int32), offsets),
            "counts": lists_from_offsets(counts, offsets),
        }
    )


def _build_misses_batch(
    group: tuple[str, str], terms: pa.Array, counts: np.ndarray
) -> pa.RecordBatch:
    offsets = np.array([0, len(terms)])
    return pa.record_batch(
        {
            **{name: [value] for name, value in zip(GROUP, group, strict=True)},
            "shard": pa.nulls(1, pa.int32()),
            "slots": pa.nulls(1, pa.list_(pa.int32())),
            "counts": lists_from_offsets(counts, offsets),
            "stripe": [0],
            "terms": lists_from_offsets(terms, offsets),
        }
    )
