"""Detect benchmark contamination with a prefix-filtered set similarity join, using only DataFrame functions.

Each window of a benchmark item is a set of shingles, sorted by ascending corpus frequency. Any passage that meets
the containment threshold must contain one of the first few shingles, so only that prefix is joined. Length and
positional filters prune most candidates, and the rest are verified against passages of the window's length (Xiao,
Wang, Lin and Yu, "Efficient similarity joins for near duplicate detection", 2008).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from skyledger.llm.corpus import (
    ALPHANUMERIC_WORD_PATTERN,
    merge_spans,
    deduplicate_by_key,
    select_texts,
    explode_window_starts,
    exclude_documents,
    words,
)
from skyledger.operators.lookup import Lookup
from skyledger.session import checkpoint_as_table

# Maximum number of 16-byte rows in the Bloom filter applied before the join, regardless of benchmark size.
BLOOM_FILTER_CELLS = 1 << 20


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 5,
    containment: float = 1.0,
) -> DataFrame:
    """Return ``n_words``, ``n_hit``, the matched ``item_ids`` and the contaminated word ``spans`` for each document.

    A window is ``window_words`` consecutive words of a benchmark item ``(item_id, text)``, or the whole item if it
    is shorter. With ``containment`` 1, a match requires the same words in the same order. Below 1, a window matches
    any passage of the same length that contains at least that fraction of its shingles. Every word in a matched
    passage counts as a hit.

    Null and empty texts have no words: such documents are clean and such items produce no windows. Item ids are
    sorted as strings, null ids become empty strings, and duplicate items count once. An empty benchmark leaves all
    documents clean. Documents are deduplicated with ``deduplicate_by_key``; other columns are ignored. Texts are
    never truncated.
    """
    if not (0 < containment <= 1 and 1 <= shingle_words <= window_words):
        raise ValueError(
            "containment must be in (0, 1], and a window must hold a shingle"
        )
    windows = checkpoint_as_table(_windows(benchmark, window_words, shingle_words))
    shingles = windows.select(explode("shingles").alias("shingle")).distinct()
    widths = [row.width for row in windows.select("width").distinct().collect()] or [
        shingle_words
    ]
    scanned = checkpoint_as_table(_scan(select_texts(documents), shingles, widths))

    matches = scanned.filter(col("shingle").isNotNull())
    frequencies = Lookup.of(
        matches.groupBy("shingle").agg(count("*").alias("frequency")), "shingle"
    )
    prefixes = Lookup.of(
        _select_prefix_shingles(windows, frequencies, containment), "shingle"
    )
    candidates = prefixes.join(
        _with_nearby_matches(
            frequencies.join(matches, "doc_id"), window_words - shingle_words
        ),
        "doc_id",
    )
    occurrences = checkpoint_as_table(
        _verify_candidates(
            _filter_candidates_by_bounds(candidates), in_order=containment == 1
        )
    )

    item_lookup = Lookup.of(windows.select("window", "item_id"), "window")
    matched_items = item_lookup.join(
        occurrences.select("doc_id", "window").distinct(), "doc_id"
    )
    items_by_doc = matched_items.groupBy("doc_id").agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
    word_counts = scanned.groupBy("doc_id").agg(
        F.max("n_words").cast("long").alias("n_words")
    )
    return (
        word_counts.join(merge_spans(occurrences), "doc_id", "left")
        .join(items_by_doc, "doc_id", "left")
        .select(
            "doc_id",
            "n_words",
            coalesce("covered", lit(0)).alias("n_hit"),
            coalesce("item_ids", array()).alias("item_ids"),
            coalesce("spans", array()).alias("spans"),
        )
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **kwargs
) -> DataFrame:
    """Return the deduplicated documents for which ``find_contamination`` reports no hits, preserving all columns."""
    documents = deduplicate_by_key(documents)
    return exclude_documents(
        documents,
        find_contamination(documents, benchmark, **kwargs).filter("n_hit > 0"),
    )


def _windows(benchmark: DataFrame, window_words: int, shingle_words: int) -> DataFrame:
    """Return each item's distinct windows, with their ``shingles`` of ``width`` words in text order."""
    item_id = coalesce(col("item_id").cast("string"), lit("")).alias("item_id")
    items = benchmark.select(
        item_id,
        words(col("text").cast("string"), ALPHANUMERIC_WORD_PATTERN).alias("words"),
    )
    exploded = items.filter(size("words") > 0).withColumn(
        "start", explode_window_starts(size("words"), window_words)
    )
    windows = exploded.select(
        "item_id", F.slice("words", col("start") + 1, window_words).alias("words")
    ).distinct()
    length = size("words")
    width = least(size("words"), lit(shingle_words))
    return windows.select(
        "item_id",
        array_join("words", " ").alias("window"),
        length.alias("length"),
        width.alias("width"),
        transform(
            sequence(lit(0), length - width), lambda start: _shingle(start, width)
        ).alias("shingles"),
    )


def _shingle(start: Column, width: Column) -> Column:
    return concat_ws(" ", F.slice("words", start + 1, width))


def _scan(documents: DataFrame, shingles: DataFrame, widths: list[int]) -> DataFrame:
    """Scan the texts once, emitting a row for each benchmark shingle match and for position 0 of every text."""
    tokenized = documents.select(
        "doc_id", words("text", ALPHANUMERIC_WORD_PATTERN).alias("words")
    )
    exploded = tokenized.withColumn("width", explode(lit(widths)))
    exploded = exploded.withColumn(
        "position", explode_window_starts(size("words"), col("width"))
    )
    position = col("position")
    width = col("width")

    shingle_tokens = shingles.select(split("shingle", " ").alias("words")).withColumn(
        "width", size("words")
    )
    bloom_filter = (
        _with_bloom_filter_bits(shingle_tokens, lit(0), max(widths))
        .groupBy("cell")
        .agg(bit_or("bits").alias("present"))
    )
    at_start = position == 0
    prefiltered = (
        _with_bloom_filter_bits(exploded, position, max(widths))
        .join(broadcast(bloom_filter), "cell", "left")
        .filter(at_start | expr("present & bits = bits"))
        .select(
            "doc_id",
            size("words").alias("n_words"),
            width,
            position,
            _shingle(position, width).alias("shingle"),
        )
    )
    matches = Lookup.of(shingles.withColumn("known", lit(True)), "shingle").join(
        prefiltered, "doc_id", "left"
    )
    matches = matches.filter(at_start | col("known"))
    return matches.withColumn("shingle", when(col("known"), col("shingle"))).drop(
        "known"
    )


def _with_bloom_filter_bits(df: DataFrame, start: Column, max_width: int) -> DataFrame:
    """Add the Bloom filter ``cell`` and three ``bits`` for the shingle at ``start`` without concatenating its words."""
    tokens = (
        when(col("width") > offset, get("words", start + offset))
        for offset in range(max_width)
    )
    bits = " | ".join(
        f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))" for shift in (40, 48, 56)
    )
    hashed = df.withColumn("hash", xxhash64(*tokens))
    return hashed.withColumns(
        {"cell": pmod("hash", lit(BLOOM_FILTER_CELLS)), "bits": expr(bits)}
    )


def _select_prefix_shingles(
    windows: DataFrame, frequencies: Lookup, containment: float
) -> DataFrame:
    """Select enough of each window's rarest shingles that every match must contain at least one of them."""
    windows = windows.drop("item_id").distinct()
    window_shingles = windows.select(
        "window", explode(array_distinct("shingles")).alias("shingle")
    )
    sort_key = struct(coalesce("frequency", lit(0)), "shingle")
    ordered = frequencies.join(window_shingles, "window", "left").groupBy("window")
    ordered = ordered.agg(
        sort_array(collect_list(sort_key))["shingle"].alias("members")
    ).join(windows, "window")
    with_min_overlap = ordered.withColumn(
        "needed", ceil(F.round(size("members") * containment, 9)).cast("int")
    )
    prefix = F.slice("members", 1, size("members") - col("needed") + 1)
    return with_min_overlap.select(
        "window", "length", "shingles", "needed", explode(prefix).alias("shingle")
    )


def _with_nearby_matches(matches: DataFrame, max_distance: int) -> DataFrame:
    """Add a ``nearby`` array of the matches close enough to share a passage with each match, ordered by position."""
    window_spec = (
        Window.partitionBy("doc_id", "width")
        .orderBy("position")
        .rangeBetween(-max_distance, max_distance)
    )
    return matches.withColumn(
        "nearby",
        collect_list(struct("position", "frequency", "shingle")).over(window_spec),
    )


def _filter_candidates_by_bounds(candidates: DataFrame) -> DataFrame:
    """Keep candidates that pass the length filter and could be the rarest shared shingle of a matching passage."""
    passes_length_filter = (col("n_words") >= col("length")) & (
        size("nearby") >= col("needed")
    )
    at_least_as_frequent = F.filter(
        "nearby", lambda match: match["frequency"] >= col("frequency")
    )
    return candidates.filter(
        passes_length_filter & (size(at_least_as_frequent) >= col("needed"))
    )


def _verify_candidates(candidates: DataFrame, in_order: bool) -> DataFrame:
    """Check every window-length passage that covers a candidate and return the spans of those that match."""
    position = col("position")
    start = col("start")
    max_offset = col("length") - col("width")
    starts = sequence(
        greatest(position - max_offset, lit(0)),
        least(position, col("n_words") - col("length")),
    )
    passage_shingles = F.filter(
        "nearby", lambda match: match["position"].between(start, start + max_offset)
    )["shingle"]
    passages = candidates.withColumn("start", explode(starts))
    contained = passages.filter(
        size(array_intersect("shingles", passage_shingles)) >= col("needed")
    )
    verified = (
        contained.filter(passage_shingles == col("shingles")) if in_order else contained
    )
    return verified.select(
        "doc_id", "window", "start", (start + col("length")).alias("end")
    )
