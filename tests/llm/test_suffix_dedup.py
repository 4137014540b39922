"""Tests that sparse suffix arrays find the same repeated spans as a brute-force sliding-window count."""

from __future__ import annotations

import random
from collections import Counter
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from skyledger.llm import sorted_tables, suffix_index
from skyledger.llm.corpus import merge_spans, select_texts
from skyledger.llm.suffix_dedup import (
    remove_repeated_text,
    remove_repeated_bytes,
    find_repeated_spans,
)
from skyledger.llm.suffix_index import SuffixIndex
from skyledger.llm.suffix_sampling import sample_suffixes
from tests.llm.corpora import (
    by_id,
    documents,
    collect_by_id,
    generate_text,
    find_consecutive_ranges,
    with_edge_case_rows,
)
from tests.support import shuffled_joins


def brute_force(rows, length: int = 200) -> dict[int, list[tuple[int, int]]]:
    encoded = {doc_id: text.encode() for doc_id, text in by_id(rows).items()}
    window_counts = Counter(
        data[start : start + length]
        for data in encoded.values()
        for start in range(len(data) - length + 1)
    )
    spans_by_id = {}
    for doc_id, data in encoded.items():
        start_ranges = find_consecutive_ranges(
            {
                start
                for start in range(len(data) - length + 1)
                if window_counts[data[start : start + length]] > 1
            }
        )
        spans_by_id[doc_id] = find_consecutive_ranges(
            {
                offset
                for start, stop in start_ranges
                for offset in range(start, stop - 1 + length)
            }
        )
    return {doc_id: spans for doc_id, spans in spans_by_id.items() if spans}


def remove_spans(data: bytes, spans: list[tuple[int, int]]) -> bytes:
    for start, end in reversed(spans):
        data = data[:start] + data[end:]
    return data


def collect_spans(df) -> dict[int, list[tuple[int, int]]]:
    return {
        doc_id: list(map(tuple, row.spans))
        for doc_id, row in collect_by_id(df).items()
        if row.spans
    }


def generate_repetitive_texts(seed: int, count: int) -> list[tuple[int, str]]:
    """Generate texts over a three-byte alphabet with many short, overlapping and periodic repeats."""
    rng = random.Random(seed)
    patterns = ["".join(rng.choices("ab\0", k=rng.randint(1, 9))) for _ in range(30)]
    texts = (
        "".join(
            pattern * rng.choice([1, 1, 1, 9]) for pattern in rng.sample(patterns, 8)
        )
        for _ in range(count)
    )
    return list(enumerate(texts))


def test_removes_repeated_spans_with_edge_case_rows(spark):
    passage = generate_text(1, 80)
    digits = "".join(random.Random(1).choices("0123456789", k=399))
    rows = with_edge_case_rows(
        [
            f"{generate_text(2, 40)}[{passage}]{generate_text(3, 40)}",
            f"({passage})",
            *(
                f"{delimiter}{digits[:200]}{delimiter}{digits[200:]}{delimiter}"
                for delimiter in "+-"
            ),
            generate_text(4, 50),
            generate_text(4, 50),
            "z" * 200,
            "y" * 201,
            "ha " * 50_000,
            f"{generate_text(5, 12_000)} {generate_text(5, 11_000)}",
        ]
    )
    result_df = remove_repeated_bytes(documents(spark, rows))
    actual = collect_by_id(result_df)
    expected = brute_force(rows)
    assert collect_spans(result_df) == expected
    assert (expected[3], expected.get(7), expected[8]) == ([(1, 201)], None, [(0, 201)])
    for doc_id, text in by_id(rows).items():
        data, row = text.encode(), actual[doc_id]
        deduplicated = remove_spans(data, expected.get(doc_id, []))
        assert (row.n_bytes, row.n_removed, bytes(row.kept)) == (
            len(data),
            len(data) - len(deduplicated),
            deduplicated,
        )


@pytest.mark.parametrize(
    ("length", "batches", "head_rows"),
    [(14, 4, 8192), (30, 1, 8192), (14, 2, 3), (40, 1, 1), (1, 1, 8192)],
)
def test_spans_are_unaffected_by_batching_and_skewed_prefixes(
    spark, length, batches, head_rows
):
    rows = generate_repetitive_texts(length, 40)
    with shuffled_joins(spark, -1 if head_rows == 3 else 1 << 20):
        actual = collect_spans(
            find_repeated_spans(documents(spark, rows), length, batches, head_rows)
        )
    assert actual == brute_force(rows, length)


def test_persisted_index_matches_incremental_batches_and_compacts_equal_levels(
    spark, tmp_path
):
    rows = generate_repetitive_texts(5, 40)
    levels_by_batch = []
    for stop in (10, 20, 30, 40):
        index = SuffixIndex(spark, str(tmp_path), min_length=16)
        (tmp_path / "length-16" / f"batch-{stop // 10}-stopped").mkdir(parents=True)
        index.add(
            sample_suffixes(select_texts(documents(spark, rows[stop - 10 : stop])), 16)
        )
        levels_by_batch.append(sorted(index.levels()))
        assert collect_spans(merge_spans(index.repeats())) == brute_force(
            rows[:stop], 16
        )
    assert levels_by_batch == [[1], [2], [1, 2], [4]]
    suffixes = [bytes(row.suffix) for row in index.levels()[4].collect()]
    assert suffixes == sorted(suffixes)


def test_passage_shared_by_all_texts_is_narrowed_until_no_prefix_is_skewed(
    spark, monkeypatch
):
    monkeypatch.setattr(suffix_index, "_narrow", Mock(wraps=suffix_index._narrow))
    rng = random.Random(6)
    passage = generate_text(6, 50)
    excerpts = [passage[rng.randrange(60) : -rng.randrange(1, 90)] for _ in range(300)]
    rows = [
        (seed, f"{generate_text(seed, 25)}{excerpt}{generate_text(-seed, 25)[::-1]}")
        for seed, excerpt in enumerate(excerpts, 100)
    ]
    assert collect_spans(
        find_repeated_spans(documents(spark, rows), batches=1, head_rows=8)
    ) == brute_force(rows)
    assert [call.args[-1] for call in suffix_index._narrow.call_args_list] == [12, 1]


def test_prefix_groups_can_span_row_group_boundaries(spark, monkeypatch):
    monkeypatch.setattr(sorted_tables, "ROW_GROUP_ROWS", 7)
    rows = generate_repetitive_texts(9, 40)
    assert collect_spans(
        find_repeated_spans(documents(spark, rows), 14, batches=2, head_rows=30)
    ) == brute_force(rows, 14)


def test_small_batch_prunes_non_matching_row_groups(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sorted_tables, "ROW_GROUP_ROWS", 20)
    index = SuffixIndex(spark, str(tmp_path))
    rows = [(seed, generate_text(seed, 400)) for seed in range(100)]
    rows.append((100, f"{generate_text(100, 50)} {rows[7][1][500:900]}"))
    *initial_batches, small_batch = (
        sample_suffixes(select_texts(documents(spark, rows[start : start + 50])), 200)
        for start in (0, 50, 100)
    )
    for batch in initial_batches:
        index.add(batch)

    # Corrupt every row group that should be pruned, so that reading any of them fails.
    prefixes = [bytes(row.suffix[:66]) for row in small_batch.collect()]
    intact_flags = []
    for path in tmp_path.glob("*/batch-2-*/level-2/rows/*.parquet"):
        footer, data = pq.read_metadata(path), bytearray(path.read_bytes())
        for chunk in (
            footer.row_group(group_index).column(0)
            for group_index in range(footer.num_row_groups)
        ):
            intact_flags.append(
                any(
                    chunk.statistics.min[:66] <= prefix <= chunk.statistics.max
                    for prefix in prefixes
                )
            )
            if not intact_flags[-1]:
                data[chunk.data_page_offset : chunk.data_page_offset + 40] = (
                    b"\xff" * 40
                )
        path.write_bytes(data)
    assert collect_spans(merge_spans(index.add(small_batch))) == brute_force(
        rows
    ) and sum(intact_flags) < 0.1 * len(intact_flags)


def test_samples_few_suffixes_from_periodic_text(spark):
    assert (
        sample_suffixes(
            select_texts(documents(spark, [(1, "-" * 500_000)])), 200
        ).count()
        < 100
    )


def test_removal_keeps_valid_utf8_and_drops_emptied_documents(spark):
    passage = generate_text(1, 60)
    # Both accented characters share a UTF-8 lead byte, so the repeated span ends mid-character.
    rows = [
        (1, f"one {passage}é!"),
        (2, f"two:{passage}è?"),
        (3, passage),
        (4, None),
        (5, "short"),
    ]
    deduplicated = collect_by_id(
        remove_repeated_text(documents(spark, rows), batches=1)
    )
    actual = {doc_id: (row.text, row.n_chars) for doc_id, row in deduplicated.items()}
    assert actual == {
        1: ("one !", 5),
        2: ("two:?", 5),
        4: (None, None),
        5: ("short", 5),
    }


def test_empty_input_or_index_returns_no_repeats(spark, tmp_path):
    assert remove_repeated_bytes(documents(spark, [])).isEmpty()
    assert SuffixIndex(spark, str(tmp_path)).repeats().isEmpty()
