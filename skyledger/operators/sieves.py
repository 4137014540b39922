"""Bounded-size pre-filters that restrict a scan to rows that may match a set of keys.

They have no false negatives. False positives are removed by the exact join that follows.
"""

from __future__ import annotations

import math
import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    collect_list,
    expr,
    floor,
    get,
    lit,
    pmod,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
)

from skyledger.operators.lookup import broadcast_limit
from skyledger.session import checkpoint

# Predicates use an IN list for up to MOST_VALUES values, and at most MOST_RANGES ranges beyond that.
MOST_VALUES = 1000
MOST_RANGES = 64

# The false positive rate is about 0.5% at BITS_PER_KEY and over 40% below LEAST_BITS_PER_KEY.
BITS_PER_KEY, LEAST_BITS_PER_KEY = 16, 2
# Number of 64-bit words per row of the broadcast filter.
PAGE_WORDS = 1024


def build_bounds_predicate(keys_df: DataFrame, col_name: str) -> Column:
    """Build a pushdown predicate that matches every non-null ``col_name`` value in the materialized ``keys_df``.

    On sorted data, this lets Parquet skip row groups using their min/max statistics.
    """
    distinct_df = keys_df.select(col_name).dropna().distinct()
    if len(value_rows := distinct_df.take(MOST_VALUES + 1)) <= MOST_VALUES:
        return col(col_name).isin(sorted(value for (value,) in value_rows))
    return reduce(
        operator.or_,
        (
            col(col_name).between(*bounds)
            for bounds in compute_balanced_ranges(distinct_df, col_name, MOST_RANGES)
        ),
    )


def compute_balanced_ranges(rows: DataFrame, col_name: str, count: int) -> list[tuple]:
    """Return the sorted (min, max) bounds of up to ``count`` ranges with roughly equal row counts."""
    partitioned_df = (
        rows.select(col_name)
        .dropna()
        .repartitionByRange(count, col_name)
        .withColumn("_range", spark_partition_id())
    )
    return sorted(
        row[1:]
        for row in partitioned_df.groupBy("_range")
        .agg(F.min(col_name), F.max(col_name))
        .collect()
    )


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter, built by an aggregation and probed by a broadcast join, entirely in the JVM.

    It uses two bytes per key, about 1/30 the size of the keys themselves. All bits for a key are in one word, so a
    lookup is one memory access (Putze, Sanders and Singler, "Cache-, hash- and space-efficient Bloom filters", 2007).
    """

    pages: DataFrame
    key_types: dict[str, str]
    words: int
    probes: int

    @classmethod
    def of(cls, keys: DataFrame, count: int) -> BloomFilter | None:
        """Build a filter for ``count`` keys, or return None if the broadcast limit allows too few bits per key."""
        count = max(count, 1)
        words = min(
            math.ceil(count * BITS_PER_KEY / 64),
            broadcast_limit(keys.sparkSession) // 8,
        )
        if 64 * words < LEAST_BITS_PER_KEY * count:
            return None
        probes = min(math.ceil(64 * words / count / 3), 6)
        hashed_df = keys.select(xxhash64(*keys.columns).alias("_hash"))
        key_bits_df = hashed_df.select(
            _word_index(words).alias("word"), _probe_bitmask(probes).alias("bits")
        )
        zero_words_df = keys.sparkSession.range(words).selectExpr(
            "id as word", "0L as bits"
        )
        bitmap_df = (
            key_bits_df.union(zero_words_df)
            .groupBy("word")
            .agg(bit_or("bits").alias("bits"))
        )
        pages_df = bitmap_df.groupBy(expr(f"word div {PAGE_WORDS}").alias("_page")).agg(
            sort_array(collect_list(struct("word", "bits")))["bits"].alias("_words")
        )
        return cls(checkpoint(pages_df), dict(keys.dtypes), words, probes)

    def sift(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is in the filter, including false positives, without a shuffle."""
        key_cols = (col(name).cast(dtype) for name, dtype in self.key_types.items())
        word_index = _word_index(self.words)
        bitmask = _probe_bitmask(self.probes)
        bits_match = (
            get("_words", (word_index % PAGE_WORDS).cast("int")).bitwiseAND(bitmask)
            == bitmask
        )
        page_matches = floor(word_index / PAGE_WORDS) == col("_page")
        hashed_df = rows.withColumn("_hash", xxhash64(*key_cols))
        return hashed_df.join(
            broadcast(self.pages), page_matches & bits_match, "left_semi"
        ).drop("_hash")


def _word_index(words: int) -> Column:
    return pmod("_hash", lit(words))


def _probe_bitmask(probes: int) -> Column:
    """Build a key's bitmask from six high hash bits per probe, which are nearly independent of the word index."""
    bit_positions = (
        f"int(shiftrightunsigned(_hash, {58 - 6 * probe}) & 63)"
        for probe in range(probes)
    )
    return expr(" | ".join(f"shiftleft(1L, {position})" for position in bit_positions))
