"""Detect license statements with an exact set-similarity join between text blocks and templates.

Words are sorted by ascending corpus frequency. A block that overlaps a template enough must contain one of the
template's prefix words, so blocks are only generated around those words. Length and positional filters prune the
candidates further (Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate detection", 2008). The rest
are verified with a sliding window of the template's length, computing the exact overlap at every position.

For a template of ``n`` words, the *stride* is the smallest power of two that is at least ``n``. Blocks are two strides
long and start at multiples of the stride, so every window is fully contained in the block in whose first half it starts.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import astuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_max,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_if,
    explode,
    forall,
    lag,
    lit,
    min_by,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
)

from skyledger.llm.batches import (
    Batches,
    lists_from_offsets,
    map_batches,
    lengths_to_offsets,
    concat_ranges,
    split_words,
    slice_batches_by_bytes,
    build_word_alphabet,
)
from skyledger.llm.corpus import ALPHANUMERIC_WORD_PATTERN, select_texts, words
from skyledger.llm.license_templates import TEMPLATES, LicenseTemplate
from skyledger.session import checkpoint_as_table

# Templates and their words are broadcast, so their total size is capped. All SPDX license texts would fit.
MAX_TEMPLATE_CHARACTERS = 8 << 20

# Tokenizes text into the same words as ``ALPHANUMERIC_WORD_PATTERN``.
_ALPHABET = build_word_alphabet(string.ascii_letters + string.digits)
_BLOCK_SCHEMA = "doc_id long, n_words long, stride int, start int, block array<string>"


def scan_licenses(
    documents: DataFrame, templates: Sequence[LicenseTemplate] = TEMPLATES
) -> DataFrame:
    """Return each document's ``n_words``, ``matches``, sorted ``labels`` and highest containment as ``score``.

    Each template is compared with every word window of the same length, or with the whole text if that is shorter. A
    match holds the window's ``start`` and ``end`` as zero-based word offsets, the ``label``, the ``containment`` and
    the ``verbatim`` flag. Every occurrence of a verbatim template is a match. For other templates, each run of
    overlapping windows yields only its best window, with ties going to the earliest.

    Null and empty texts have no words, no matches and a score of 0. Long texts are not truncated. A template with no
    words matches nothing. Documents are deduplicated with ``deduplicate_by_key`` and extra columns are ignored. Empty
    input returns no rows.
    """
    documents, template_df = select_texts(documents), checkpoint_as_table(
        _build_template_table(documents.sparkSession, templates)
    )
    frequencies = broadcast(
        checkpoint_as_table(_compute_word_frequencies(documents, template_df))
    )
    template_tokens = _sort_tokens_by_frequency(
        template_df, "phrase", ["template"], frequencies
    )
    template_tokens = checkpoint_as_table(template_tokens.join(template_df, "template"))
    prefixes = template_tokens.select(
        "template",
        "stride",
        "needed",
        explode(F.slice("tokens", 1, size("tokens") - col("needed") + 1)).alias("word"),
    )
    probes = dict(prefixes.groupBy("stride").agg(collect_set("word")).collect())
    blocks = checkpoint_as_table(
        map_batches(documents, _blocks, _BLOCK_SCHEMA, probes=probes)
    )
    matches = _select_best_windows(
        _verify_candidates(
            _generate_candidates(blocks, frequencies, prefixes), template_tokens
        )
    )

    matches_by_doc = matches.groupBy("doc_id").agg(
        sort_array(collect_set("match")).alias("matches")
    )
    word_counts = blocks.filter("stride = 0").select("doc_id", "n_words")
    joined = word_counts.join(matches_by_doc, "doc_id", "left").withColumn(
        "matches", coalesce("matches", array())
    )
    return joined.withColumns(
        {
            "labels": sort_array(array_distinct("matches.label")),
            "score": coalesce(array_max("matches.containment"), lit(0.0)),
        }
    )


def _build_template_table(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            f"scan for at most {MAX_TEMPLATE_CHARACTERS} characters of templates at a time"
        )
    rows = [
        (template_id, *astuple(template))
        for template_id, template in enumerate(templates)
    ]
    schema = "template int, label string, text string, share double, verbatim boolean, required array<string>"
    df = spark.createDataFrame(rows, schema)
    df = df.withColumn(
        "required",
        transform("required", lambda text: words(text, ALPHANUMERIC_WORD_PATTERN)),
    )
    df = (
        df.coalesce(1)
        .withColumn("phrase", words("text", ALPHANUMERIC_WORD_PATTERN))
        .filter(size("phrase") > 0)
    )
    return df.selectExpr(
        "template",
        "label",
        "verbatim",
        "phrase",
        "required",
        "int(ceil(round(size(array_distinct(phrase)) * share, 9))) as needed",
        "int(pow(2, ceil(round(log2(size(phrase)), 9)))) as stride",
    )


def _compute_word_frequencies(documents: DataFrame, templates: DataFrame) -> DataFrame:
    """Count corpus occurrences of each template word. Other words cannot contribute to an overlap."""
    zero_counts = templates.select(
        explode("phrase").alias("word"), lit(0).alias("frequency")
    ).distinct()
    vocabulary = [row.word for row in zero_counts.collect()]
    counts = map_batches(
        documents, _count_words, "word string, frequency long", vocabulary=vocabulary
    )
    return (
        counts.union(zero_counts)
        .groupBy("word")
        .agg(F.sum("frequency").alias("frequency"))
    )


def _sort_tokens_by_frequency(
    df: DataFrame, column: str, keys: list[str], frequencies: DataFrame
) -> DataFrame:
    """Collect the distinct template words in an array column into ``tokens`` for each key, rarest first."""
    exploded = df.select(*keys, explode(column).alias("word")).join(frequencies, "word")
    return exploded.groupBy(keys).agg(
        sort_array(collect_set(struct("frequency", "word")))["word"].alias("tokens")
    )


def _generate_candidates(
    blocks: DataFrame, frequencies: DataFrame, prefixes: DataFrame
) -> DataFrame:
    """Return the (block, template) pairs that pass the prefix, length and positional filters."""
    token_sets = _sort_tokens_by_frequency(
        blocks, "block", ["doc_id", "stride", "start", "block"], frequencies
    )
    exploded = token_sets.select("*", posexplode("tokens").alias("place", "word"))
    prefix_matches = exploded.join(broadcast(prefixes), ["word", "stride"])
    length_filter = size("tokens") >= col("needed")
    positional_filter = size("tokens") - col("place") >= col("needed")
    return (
        prefix_matches.filter(length_filter & positional_filter)
        .select(*token_sets.columns, "template")
        .distinct()
    )


def _verify_candidates(candidates: DataFrame, templates: DataFrame) -> DataFrame:
    """Return the windows in the candidate blocks that match their template, with their ``overlap``."""
    template_df = templates.drop("stride").withColumnRenamed("tokens", "members")
    joined = candidates.join(broadcast(template_df), "template")
    matching_blocks = joined.filter(
        size(array_intersect("tokens", "members")) >= col("needed")
    )
    sliding_windows = matching_blocks.withColumn(
        "skip", explode(sequence(lit(0), col("stride") - 1))
    ).withColumns(
        {
            "start": col("start") + col("skip"),
            "window": F.slice("block", col("skip") + 1, size("phrase")),
        }
    )
    windows = sliding_windows.withColumn(
        "overlap", size(array_intersect("window", "members"))
    )

    def join_and_pad(tokens: Column | str) -> Column:
        return concat_ws(" ", lit(""), tokens, lit(""))

    return (
        windows.filter(
            "(skip + size(phrase) <= size(block) or start = 0) and overlap >= needed"
        )
        .filter("not verbatim or window = phrase")
        .filter(
            forall(
                "required",
                lambda phrase: join_and_pad("window").contains(join_and_pad(phrase)),
            )
        )
    )


def _select_best_windows(windows: DataFrame) -> DataFrame:
    start = col("start").cast("long")
    match_fields = (
        "label",
        (col("overlap") / size("members")).alias("containment"),
        "verbatim",
    )
    match = struct(
        start.alias("start"), (start + size("window")).alias("end"), *match_fields
    )
    window_spec = Window.partitionBy("doc_id", "template").orderBy("match.start")
    overlaps_previous = ~col("match.verbatim") & (
        col("match.start") < lag("match.end", 1, 0).over(window_spec)
    )
    flagged = windows.select("doc_id", "template", match.alias("match")).withColumn(
        "opens", ~overlaps_previous
    )
    overlap_groups = flagged.withColumn(
        "row", count_if("opens").over(window_spec)
    ).groupBy("doc_id", "template", "row")
    return overlap_groups.agg(
        min_by("match", struct(-col("match.containment"), "match.start")).alias("match")
    )


def _count_words(batches: Batches, vocabulary: list[str]) -> Batches:
    vocab_array = pa.array(vocabulary, pa.string())
    counts = np.zeros(len(vocabulary), np.int64)
    for batch in slice_batches_by_bytes(batches):
        tokens, _ = split_words(batch["text"], _ALPHABET)
        counts += np.bincount(
            pc.index_in(tokens, vocab_array).drop_null(), minlength=len(vocab_array)
        )
    yield pa.record_batch({"word": vocab_array, "frequency": counts})


def _blocks(batches: Batches, probes: dict[int, list[str]]) -> Batches:
    """Yield the blocks that contain a prefix word for their stride, plus one empty stride-0 block per document."""
    all_prefix_words = pa.array(set().union(*probes.values()), pa.string())
    for batch in slice_batches_by_bytes(batches):
        tokens, token_docs = split_words(batch["text"], _ALPHABET)
        doc_offsets = lengths_to_offsets(np.bincount(token_docs, minlength=len(batch)))
        hits = np.flatnonzero(pc.is_in(tokens, all_prefix_words))
        keys_by_stride = {0: np.arange(len(batch)) << 32}
        for stride, prefix_words in probes.items():
            stride_hits = hits[
                np.flatnonzero(pc.is_in(tokens.take(hits), pa.array(prefix_words)))
            ]
            start = (
                (stride_hits - doc_offsets[token_docs[stride_hits]]) // stride * stride
            )
            keys_by_stride[stride] = np.unique(
                token_docs[stride_hits] << 32
                | np.stack([start, np.maximum(start - stride, 0)])
            )
        for stride, packed_keys in keys_by_stride.items():
            doc_indices, start = np.divmod(packed_keys, 1 << 32)
            n_words = np.diff(doc_offsets)[doc_indices]
            lengths = np.minimum(2 * stride, n_words - start)
            block_tokens = tokens.take(
                concat_ranges(doc_offsets[doc_indices] + start, lengths)
            ).cast(pa.string())
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "n_words": n_words,
                    "stride": np.full(len(doc_indices), stride, np.int32),
                    "start": start.astype(np.int32),
                    "block": lists_from_offsets(
                        block_tokens, lengths_to_offsets(lengths)
                    ),
                }
            )
