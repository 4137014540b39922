"""Shared helpers for corpus operators: deduplication by key, tokenization, and text spans."""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    inline,
    lit,
    max_by,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    to_json,
    translate,
    when,
)

from skyledger.operators.frames import with_column_evaluated_once
from skyledger.operators.lookup import Lookup

# Token patterns: digits, lowercase ASCII letters and non-ASCII characters; or anything except ASCII whitespace.
ALPHANUMERIC_WORD_PATTERN = r"[a-z\x{80}-\x{10FFFF}0-9]+"
NON_WHITESPACE_PATTERN = r"\S+"


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", order_by: str = "text"
) -> DataFrame:
    """Drop rows with a null ``key`` and keep the row with the greatest ``order_by`` value for each key.

    Duplicate detection reads only the key column. If the duplicate keys are small enough to broadcast, rows with
    unique keys are not shuffled.
    """
    df = df.filter(col(key).isNotNull())
    duplicate_keys = df.select(key).groupBy(key).count().filter("count > 1").select(key)
    if duplicate_keys.isEmpty():
        return df
    duplicate_lookup = Lookup.of(duplicate_keys, key)
    packed = df.select(key, struct("*").alias("row"))
    max_row = max_by("row", struct(col("row")[order_by], to_json("row"))).alias("row")
    if not duplicate_lookup.small:
        return packed.groupBy(key).agg(max_row).select("row.*")
    deduplicated = (
        duplicate_lookup.join(packed, key, "left_semi").groupBy(key).agg(max_row)
    )
    return (
        duplicate_lookup.join(packed, key, "left_anti")
        .union(deduplicated)
        .select("row.*")
    )


def select_texts(documents: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``extra_cols``, then apply ``deduplicate_by_key``. Null texts become empty."""
    text = coalesce(col("text").cast("string"), lit(""))
    return deduplicate_by_key(
        documents.select(col("doc_id").cast("long"), text.alias("text"), *extra_cols)
    )


def words(text: Column | str, pattern: str) -> Column:
    """Lowercase ASCII letters and return all matches of ``pattern``. A null text yields an empty array."""
    lowercased = translate(coalesce(text, lit("")), ascii_uppercase, ascii_lowercase)
    return regexp_extract_all(lowercased, lit(pattern), 0)


def explode_window_starts(length: Column, width: Column | int) -> Column:
    """Emit one row per zero-based start offset of a sliding window. A sequence shorter than ``width`` yields only 0."""
    return explode(sequence(lit(0), greatest(length - width, lit(0))))


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ``[start, end)`` spans per ``doc_id``; return them sorted, with total length."""
    window_spec = Window.partitionBy("doc_id").orderBy("start", "end")
    max_prev_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn(
        "opens", when(max_prev_end >= col("start"), None).otherwise(col("start"))
    )
    merged_start = F.max("opens").over(
        window_spec.rowsBetween(Window.unboundedPreceding, 0)
    )
    merged = (
        flagged.withColumn("start", merged_start)
        .groupBy("doc_id", "start")
        .agg(F.max("end").alias("end"))
    )
    return merged.groupBy("doc_id").agg(
        sort_array(collect_list(struct("start", "end"))).alias("spans"),
        F.sum(col("end") - col("start")).alias("covered"),
    )


def exclude_documents(documents: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join ``documents`` (one row per id) against ``excluded`` on ``doc_id``, preserving all columns."""
    packed = documents.select("doc_id", struct("*").alias("row"))
    return (
        Lookup.of(excluded.select("doc_id"), "doc_id")
        .join(packed, None, "left_anti")
        .select("row.*")
    )


def apply_edits(
    documents: DataFrame, edits: DataFrame, edit_fn: Callable[[Column, Column], Column]
) -> DataFrame:
    """Replace the text with ``edit_fn(text, edit)`` for each document that has a ``(doc_id, edit)`` row in ``edits``.

    Documents whose edited text is null are dropped, so a single join handles both updates and deletes. If present,
    ``n_chars`` is recomputed from the edited text. All other columns and documents are unchanged.
    """
    packed = documents.select("doc_id", struct("*").alias("row"))
    joined = Lookup.of(edits.toDF("doc_id", "edit"), "doc_id").join(
        packed, None, "left"
    )
    has_edit = col("edit").isNotNull()
    new_text = edit_fn(when(has_edit, col("row.text").cast("string")), col("edit"))
    joined = with_column_evaluated_once(joined, "text", new_text).filter(
        ~has_edit | col("text").isNotNull()
    )
    row = col("row").withField(
        "text", when(has_edit, col("text")).otherwise(col("row.text"))
    )
    if "n_chars" in documents.columns:
        length = F.length("text").cast(documents.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", when(has_edit, length).otherwise(col("row.n_chars"))
        )
    return joined.select(inline(array(row)))
