"""Remove long substrings that occur more than once in a corpus, using sparse suffix arrays."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from skyledger.llm.corpus import (
    apply_edits,
    merge_spans,
    deduplicate_by_key,
    select_texts,
)
from skyledger.llm.suffix_index import HEAD_ROWS, SuffixIndex
from skyledger.llm.suffix_sampling import sample_suffixes
from skyledger.operators.lookup import Lookup
from skyledger.session import new_scratch_path


def find_repeated_spans(
    documents: DataFrame,
    min_length: int = 200,
    batches: int = 3,
    head_rows: int = HEAD_ROWS,
) -> DataFrame:
    """Return the repeated byte ``spans`` and the number of bytes ``covered`` for each document with repeats.

    A byte of UTF-8 text is repeated if it lies in a substring of ``min_length`` bytes that also occurs elsewhere,
    in the same text or another. Occurrences may overlap but never cross document boundaries. Every occurrence
    counts, including the first, so identical texts are fully covered. Null, empty and shorter texts have no spans,
    and long texts are not truncated. Documents are deduplicated with ``deduplicate_by_key`` and other columns are
    ignored.

    The corpus is added to a new ``SuffixIndex`` in ``batches`` parts, which splits up the largest shuffle without
    changing the result. To match new documents against a corpus incrementally, maintain your own index instead.
    """
    if min_length < 1 or batches < 1:
        raise ValueError("min_length and batches must be positive")
    spark = documents.sparkSession
    scratch_path = new_scratch_path(spark, "suffixes")
    suffixes = sample_suffixes(select_texts(documents), min_length, whole_corpus=True)
    suffixes = suffixes.withColumn("batch", pmod(xxhash64("doc_id"), lit(batches)))
    suffixes.write.parquet(
        f"{scratch_path}/sampled", partitionBy="batch", compression="zstd"
    )
    staged_suffixes = spark.read.schema(suffixes.schema).parquet(
        f"{scratch_path}/sampled"
    )
    index = SuffixIndex(spark, f"{scratch_path}/index", min_length, head_rows)
    for batch_id in range(batches):
        index.add(staged_suffixes.filter(col("batch") == batch_id))
    return merge_spans(index.repeats())


def remove_repeated_bytes(documents: DataFrame, **kwargs) -> DataFrame:
    """Return each document's ``n_bytes``, ``n_removed``, repeated ``spans`` and remaining bytes (``kept``).

    The remaining bytes may contain partial UTF-8 characters. Empty input returns no rows.
    """
    texts_with_spans = Lookup.of(
        find_repeated_spans(documents, **kwargs), "doc_id"
    ).join(select_texts(documents), None, "left")
    remaining_bytes = arrow_udf(_join_remaining_bytes, "binary")(
        when(col("spans").isNotNull(), col("text")), "spans"
    )
    return texts_with_spans.select(
        "doc_id",
        octet_length("text").cast("long").alias("n_bytes"),
        coalesce("covered", lit(0)).alias("n_removed"),
        coalesce("spans", array()).alias("spans"),
        coalesce(remaining_bytes, col("text").cast("binary")).alias("kept"),
    )


def remove_repeated_text(
    documents: DataFrame, min_words: int = 1, **kwargs
) -> DataFrame:
    """Remove the spans found by ``find_repeated_spans`` from each document's text, preserving all columns.

    Partially covered characters are removed entirely. A document is dropped if the removal leaves it with fewer
    than ``min_words`` words.
    """
    documents = deduplicate_by_key(documents)

    def remove_spans(text: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            [
                segments and _join_remaining_text(segments, min_words)
                for segments in _split_around_spans(text, spans)
            ],
            pa.string(),
        )

    return apply_edits(
        documents,
        find_repeated_spans(documents, **kwargs).drop("covered"),
        arrow_udf(remove_spans, "string"),
    )


def _join_remaining_bytes(text: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.array(
        [
            segments and b"".join(segments)
            for segments in _split_around_spans(text, spans)
        ],
        pa.binary(),
    )


def _join_remaining_text(segments: list[bytes], min_words: int) -> str | None:
    remaining_text = "".join(segment.decode(errors="ignore") for segment in segments)
    return (
        remaining_text
        if len(remaining_text.encode().split(maxsplit=min_words)) >= min_words
        else None
    )


def _split_around_spans(
    text: pa.Array, spans: pa.Array
) -> Iterator[list[bytes] | None]:
    """Yield the byte segments outside each text's spans, or None for a null text."""
    for data, doc_spans in zip(
        text.cast(pa.large_binary()).to_pylist(), spans.to_pylist(), strict=True
    ):
        if data is None:
            yield None
        else:
            starts, ends = [0, *(span["end"] for span in doc_spans)], [
                *(span["start"] for span in doc_spans),
                len(data),
            ]
            yield [data[start:end] for start, end in zip(starts, ends, strict=True)]
