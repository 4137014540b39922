"""Compute document quality metrics, remove per-host boilerplate lines, and drop documents with too little text left."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count_distinct,
    greatest,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from skyledger.llm.batches import (
    Batches,
    build_byte_mask,
    to_byte_buffer,
    lists_from_offsets,
    map_batches,
    lengths_to_offsets,
    slice_batches_by_bytes,
)
from skyledger.llm.corpus import apply_edits, deduplicate_by_key, select_texts
from skyledger.operators.lookup import Lookup
from skyledger.session import checkpoint_as_table

WHITESPACE = build_byte_mask(b" \t\n\v\f\r")
SYMBOLS = build_byte_mask(b"#*$%&|<>")
DIGITS_TO_ZERO = bytes.maketrans(b"123456789", b"000000000")

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_METRICS_SCHEMA = (
    f"doc_id long, host long, text_hash long, {' long, '.join(METRIC_COLUMNS)} long,"
    " line_hashes array<long>, line_words array<long>"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for document-level and line-level quality filtering."""

    # Minimum word count per document, and maximum percentage of its words that may be in repeated trigrams.
    min_words: int = 50
    max_repeat_percent: int = 50
    # A line is removed if both the number and the fraction of a host's documents containing it exceed these limits.
    max_line_documents: int = 5
    max_line_share: float = 0.001
    # A document is ``depleted`` if line removal leaves less than this fraction of its words, or fewer than ``min_words``.
    min_kept_share: float = 0.3


def assess_quality(
    documents: DataFrame, rules: QualityRules = QualityRules(), host: str = "source"
) -> DataFrame:
    """Return each document's quality metrics, the lines to remove, and whether it is ``kept``.

    Words are split on ASCII whitespace and lines on ``\\n``. ``word_chars`` counts the code points in words,
    ``n_symbols`` the characters ``#*$%&|<>``, ``n_dup_lines`` the non-blank lines that duplicate an earlier line,
    and ``n_repeat_words`` the words in trigrams that occur more than once in the text. ``base_failed`` is derived
    from these metrics.

    For comparison across documents, lines are normalized by lowercasing, collapsing whitespace and replacing digits
    with 0. ``removed_lines`` holds the zero-based indices of lines that exceed the frequency limits for their ``host``
    and determines ``n_removed_words`` and ``depleted``. Identical texts count as one document toward those limits, so
    exact duplicates do not cause each other's lines to be removed.

    Null and empty texts have no words and fail. Long texts are not truncated. A null host is treated as a regular
    host, and is used for all documents if the column is missing. Documents are deduplicated with
    ``deduplicate_by_key`` and extra columns are ignored. Empty input returns no rows.
    """
    host_col = col(host) if host in documents.columns else lit(None)
    texts = select_texts(documents, xxhash64(host_col.cast("string")).alias("host"))
    metrics = checkpoint_as_table(
        map_batches(
            texts.withColumn("text_hash", xxhash64("text")),
            _compute_metrics,
            _METRICS_SCHEMA,
        )
    )
    exploded_lines = posexplode(arrays_zip("line_hashes", "line_words")).alias(
        "number", "entry"
    )
    lines = (
        metrics.select("doc_id", "host", "text_hash", exploded_lines)
        .withColumns(
            {"line": col("entry.line_hashes"), "words": col("entry.line_words")}
        )
        .drop("entry")
        .filter("words > 0")
    )
    boilerplate = Lookup.of(_find_frequent_lines(metrics, lines, rules), "host", "line")
    removals = (
        boilerplate.join(lines, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(
            sort_array(collect_list("number")).alias("numbers"),
            F.sum("words").alias("lost"),
        )
    )
    n_words = col("n_words")
    n_removed_words = coalesce("lost", lit(0))
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    depleted = (n_removed_words > 0) & (
        n_words - n_removed_words
        < greatest(rules.min_kept_share * n_words, lit(rules.min_words))
    )
    return metrics.join(removals, "doc_id", "left").select(
        "doc_id",
        *METRIC_COLUMNS,
        base_failed.alias("base_failed"),
        (~base_failed & ~depleted).alias("kept"),
        depleted.alias("depleted"),
        n_removed_words.alias("n_removed_words"),
        coalesce("numbers", array()).alias("removed_lines"),
    )


def filter_quality(
    documents: DataFrame, rules: QualityRules = QualityRules(), host: str = "source"
) -> DataFrame:
    """Return the documents that pass ``assess_quality``, with boilerplate lines removed and all columns preserved."""
    documents = deduplicate_by_key(documents)
    assessments = checkpoint_as_table(
        assess_quality(documents, rules, host).select("doc_id", "kept", "removed_lines")
    )
    edits = assessments.filter("not kept or size(removed_lines) > 0").select(
        "doc_id", struct("kept", "removed_lines")
    )
    return apply_edits(
        documents,
        edits,
        lambda text, edit: when(edit.kept, _remove_lines(text, edit.removed_lines)),
    )


def _remove_lines(text: Column, line_indices: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), line_indices
        )
        return array_join(
            transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    # Bind the split result to a lambda argument so the text is split once rather than once per line.
    return transform(array(split(text, "\n")), join_remaining_lines)[0]


def _find_frequent_lines(
    metrics: DataFrame, lines: DataFrame, rules: QualityRules
) -> DataFrame:
    """Return the ``(host, line)`` pairs that exceed both frequency limits.

    The distinct count spreads a hot key across partitions by text hash before the final aggregation, limiting skew.
    """
    host_counts = Lookup.of(
        metrics.groupBy("host").agg(
            count_distinct("text_hash").alias("host_documents")
        ),
        "host",
    )
    line_counts = lines.groupBy("host", "line").agg(
        count_distinct("text_hash").alias("documents")
    )
    candidates = host_counts.join(
        line_counts.filter(col("documents") > rules.max_line_documents), "line"
    )
    return candidates.filter(
        col("documents") > rules.max_line_share * col("host_documents")
    ).select("host", "line")


def _compute_metrics(batches: Batches) -> Batches:
    for batch in slice_batches_by_bytes(batches):
        text = batch["text"]
        data, offsets = to_byte_buffer(text)
        cum_spaces, cum_symbols = (
            np.searchsorted(np.flatnonzero(mask[data]), offsets)
            for mask in (WHITESPACE, SYMBOLS)
        )

        lines_by_doc = pc.split_pattern(text, "\n")
        lines, line_docs = (
            lines_by_doc.flatten(),
            pc.list_parent_indices(lines_by_doc).to_numpy(),
        )
        tokens_by_line = pc.ascii_split_whitespace(lines)
        is_word = pc.not_equal(tokens_by_line.flatten(), "")
        word_lines = pc.list_parent_indices(tokens_by_line).filter(is_word).to_numpy()
        word_docs, line_word_counts = line_docs[word_lines], np.bincount(
            word_lines, minlength=len(lines)
        )
        is_repeated = _repeated_trigram_mask(
            _numbered(tokens_by_line.flatten().filter(is_word)), word_docs
        )

        is_nonblank = line_word_counts > 0
        distinct_line_docs = (
            np.unique(line_docs[is_nonblank] << 32 | _numbered(lines)[is_nonblank])
            >> 32
        )
        n_words, n_nonblank, n_distinct, n_repeated, n_lines = (
            np.bincount(doc_indices, minlength=len(batch))
            for doc_indices in (
                word_docs,
                line_docs[is_nonblank],
                distinct_line_docs,
                word_docs[is_repeated],
                line_docs,
            )
        )
        yield pa.record_batch(
            {
                **{name: batch[name] for name in ("doc_id", "host", "text_hash")},
                "n_words": n_words,
                "word_chars": pc.utf8_length(text).to_numpy() - np.diff(cum_spaces),
                "n_symbols": np.diff(cum_symbols),
                "n_dup_lines": n_nonblank - n_distinct,
                "n_repeat_words": n_repeated,
                "line_hashes": lists_from_offsets(
                    _hash_normalised_lines(lines), lengths_to_offsets(n_lines)
                ),
                "line_words": lists_from_offsets(
                    line_word_counts, lengths_to_offsets(n_lines)
                ),
            }
        )


def _numbered(values: pa.Array | np.ndarray) -> np.ndarray:
    """Dictionary-encode values as dense integer codes."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


def _repeated_trigram_mask(word_ids: np.ndarray, doc_indices: np.ndarray) -> np.ndarray:
    """Return a mask of the words in trigrams that occur more than once within the same document."""
    starts = np.flatnonzero(doc_indices[:-2] == doc_indices[2:])
    ngram_ids = doc_indices[starts]
    for offset in range(3):
        ngram_ids = _numbered(ngram_ids << 32 | word_ids[starts + offset])
    repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    mask = np.zeros(len(word_ids), bool)
    mask[repeated_starts[:, None] + np.arange(3)] = True
    return mask


def _hash_normalised_lines(lines: pa.Array) -> np.ndarray:
    lowercased = pc.utf8_lower(lines).cast(pa.large_binary()).to_pylist()
    hashes = (
        xxhash.xxh64_intdigest(b" ".join(line.translate(DIGITS_TO_ZERO).split()))
        for line in lowercased
    )
    return np.fromiter(hashes, np.uint64, len(lines)).view(np.int64)
