"""Measure vocabulary divergence between the sources of each language and report each source's distinctive terms."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
    zeroifnull,
)

from skyledger.llm.term_counts import GROUP, SHARD_TERMS, TermCounts, count_terms
from skyledger.operators.frames import union_all
from skyledger.operators.lookup import Lookup
from skyledger.session import checkpoint_as_table

# Shares (relative frequencies) are fixed-point integers scaled by SHARE_BASE ** SHARE_DIGITS, i.e. parts per billion.
SHARE_BASE, SHARE_DIGITS = 1000, 3
SOURCES_PER_BLOCK = 32

_FINDINGS_SCHEMA = "lang string, source string, part string, item string, value long"


def audit_sources(
    documents: DataFrame,
    min_documents: int = 3,
    top_terms: int = 200,
    shard_terms: int = SHARD_TERMS,
    block_sources: int = SOURCES_PER_BLOCK,
) -> DataFrame:
    """Return two kinds of ranked findings per ``lang`` and ``source``, each with an ``item``, ``value`` and ``rank``.

    Each term retained by ``count_terms`` gets a ``smoothed_share`` per group and per language. For shares ``p`` and
    ``q``, the term contributes ``(p - q) ** 2 // q`` to the chi-square divergence.

    * ``part`` is ``pair``: the item is another source in the same language, and the value is the divergence from it.
    * ``part`` is ``term``: the item is a term that occurs in the group and is overrepresented relative to the
      language, and the value is its contribution to the divergence. Only the first ``top_terms`` are reported.

    Ranks start at 1 in descending order of value, with ties broken by the item's UTF-8 bytes. All arithmetic is
    exact. A group with no terms has a uniform distribution, and in a language with no terms every pair has value 0.
    See ``count_terms`` for the handling of nulls, long texts, duplicate ids, extra columns and empty input. Each task
    compares two blocks of about ``block_sources`` sources on one shard of terms; neither size affects the result.
    """
    tiles = _build_tiles(
        count_terms(documents, min_documents, shard_terms), block_sources
    )
    findings = tiles.groupBy("lang", "shard", "low", "high").applyInArrow(
        _make_tile_auditor(top_terms), _FINDINGS_SCHEMA
    )
    findings = checkpoint_as_table(findings)
    pairs = (
        findings.filter("part = 'pair'")
        .groupBy(*GROUP, "part", "item")
        .agg(F.sum("value").alias("value"))
    )
    rank = row_number().over(Window.partitionBy(*GROUP).orderBy(desc("value"), "item"))
    terms = (
        findings.filter("part = 'term'")
        .withColumn("rank", rank)
        .filter(col("rank") <= top_terms)
    )
    return pairs.withColumn("rank", rank).union(terms)


def smoothed_share(counts: np.ndarray, denominators: np.ndarray) -> np.ndarray:
    """Return the Laplace-smoothed share ``1 + 10**9 * (count + 1) // (N + V)`` for ``N`` tokens and ``V`` terms.

    Long division avoids 64-bit overflow for up to 9e15 tokens.
    """
    shares = np.zeros_like(counts)
    remainder = counts + 1
    for _ in range(SHARE_DIGITS):
        digit, remainder = np.divmod(remainder * SHARE_BASE, denominators)
        shares = shares * SHARE_BASE + digit
    return shares + 1


def _build_tiles(term_counts: TermCounts, block_sources: int) -> DataFrame:
    """Return the counts each tile ``(lang, shard, low, high)`` needs to compare source blocks ``low`` and ``high``.

    Diagonal tiles (``low == high``) also get a row with a null source, holding the language-wide terms and counts.
    """
    total = aggregate("counts", lit(0).cast("long"), lambda acc, count: acc + count)
    groups = checkpoint_as_table(
        term_counts.groups.groupBy(*GROUP).agg(F.sum(total).alias("group_total"))
    )
    vocabularies = term_counts.shards.groupBy("lang").agg(
        F.sum(size("counts")).alias("n_terms"),
        F.sum(total).alias("total"),
        F.max("shard").alias("last_shard"),
    )
    block_counts = groups.groupBy("lang").agg(
        ceil(F.count("*") / block_sources).alias("blocks")
    )
    language_stats = Lookup.of(
        block_counts.join(vocabularies, "lang", "left").fillna(0), "lang"
    )
    block_index = explode(sequence(lit(0), col("blocks") - 1))

    group_shards = language_stats.join(groups, "source").withColumn(
        "shard", explode(sequence(lit(0), "last_shard"))
    )
    shard_sizes = Lookup.of(
        term_counts.shards.select("lang", "shard", size("counts").alias("size")),
        "lang",
        "shard",
    )
    source_counts = shard_sizes.join(group_shards, "source", "left").join(
        term_counts.groups.hint("merge"), [*GROUP, "shard"], "left"
    )
    source_counts = source_counts.withColumn(
        "block", pmod(xxhash64("source"), "blocks")
    ).withColumn("other", block_index)
    language_counts = language_stats.join(term_counts.shards, "shard").withColumn(
        "block", block_index
    )
    return union_all(
        [
            source_counts.select(
                *GROUP,
                "shard",
                "block",
                least("block", "other").alias("low"),
                greatest("block", "other").alias("high"),
                zeroifnull("size").alias("size"),
                (col("group_total") + col("n_terms")).alias("denominator"),
                "slots",
                "counts",
            ),
            language_counts.selectExpr(
                "lang",
                "shard",
                "block",
                "block as low",
                "block as high",
                "size(counts) as size",
                "total + n_terms as denominator",
                "sequence(0, size(counts) - 1) as slots",
                "counts",
                "terms",
            ),
        ]
    )


def _make_tile_auditor(top_terms: int) -> Callable[[pa.Table], pa.Table]:
    return lambda tile: _audit_tile(tile, top_terms)


def _audit_tile(tile: pa.Table, top_terms: int) -> pa.Table:
    counts = np.zeros((len(tile), tile["size"][0].as_py()), np.int64)
    rows = pc.list_parent_indices(tile["slots"]).to_numpy()
    slots = pc.list_flatten(tile["slots"]).to_numpy()
    counts[rows, slots] = pc.list_flatten(tile["counts"]).to_numpy()
    shares = smoothed_share(counts, tile["denominator"].to_numpy()[:, None])
    is_source = tile["source"].is_valid().to_numpy()
    blocks = tile["block"].to_numpy()
    is_diagonal = tile["low"][0] == tile["high"][0]

    def build_findings(
        row: int, part: str, items: pa.Array | pa.ChunkedArray, values: np.ndarray
    ) -> pa.Table:
        labels = {
            "lang": tile["lang"][row],
            "source": tile["source"][row],
            "part": part,
        }
        label_columns = {
            name: pa.repeat(label, len(values)) for name, label in labels.items()
        }
        return pa.table({**label_columns, "item": items, "value": values})

    findings = []
    for row in np.flatnonzero(is_source):
        other_rows = np.flatnonzero(
            is_source
            & (np.arange(len(tile)) != row)
            & (is_diagonal | (blocks != blocks[row]))
        )
        contributions = (shares[row] - shares[other_rows]) ** 2 // shares[other_rows]
        findings.append(
            build_findings(
                row, "pair", tile["source"].take(other_rows), contributions.sum(axis=1)
            )
        )
        for lang_row in np.flatnonzero(~is_source):
            overrepresented = np.flatnonzero(
                (counts[row] > 0) & (shares[row] > shares[lang_row])
            )
            contributions = (
                shares[row, overrepresented] - shares[lang_row, overrepresented]
            ) ** 2 // shares[lang_row, overrepresented]
            terms = build_findings(
                row,
                "term",
                tile["terms"][lang_row].values.take(overrepresented),
                contributions,
            )
            findings.append(
                terms.sort_by([("value", "descending"), ("item", "ascending")])[
                    :top_terms
                ]
            )
    return pa.concat_tables(
        [build_findings(0, "pair", tile["source"][:0], counts[0, :0]), *findings]
    ).combine_chunks()
