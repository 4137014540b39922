"""Test benchmark contamination detection against a brute-force search at every word position."""

from __future__ import annotations

import math
import random

import pytest

from skyledger.llm.decontamination import find_contamination
from tests.llm.corpora import (
    split_alphanumeric,
    by_id,
    documents,
    collect_by_id,
    generate_text,
    find_consecutive_ranges,
    with_edge_case_rows,
)
from tests.support import shuffled_joins

ITEM_SCHEMA = "item_id bigint, text string"


def brute_force(
    rows, items, window_words=10, shingle_words=5, containment=1.0
) -> dict[int, tuple]:
    def get_shingles(words: list[str]) -> set[tuple]:
        width = min(shingle_words, len(words))
        return {
            tuple(words[start : start + width])
            for start in range(len(words) - width + 1)
        }

    def is_match(window: list[str], passage: list[str]) -> bool:
        if containment == 1:
            return window == passage
        return len(get_shingles(window) & get_shingles(passage)) >= math.ceil(
            containment * len(get_shingles(window))
        )

    windows = [
        ("" if item_id is None else str(item_id), words[start : start + window_words])
        for item_id, text in items
        if (words := split_alphanumeric(text))
        for start in range(max(1, len(words) - window_words + 1))
    ]
    expected = {}
    for doc_id, text in by_id(rows).items():
        words, matched_positions, matched_items = split_alphanumeric(text), set(), set()
        for item_id, window in windows:
            for start in range(len(words) - len(window) + 1):
                if is_match(window, words[start : start + len(window)]):
                    matched_positions.update(range(start, start + len(window)))
                    matched_items.add(item_id)
        expected[doc_id] = (
            len(words),
            len(matched_positions),
            sorted(matched_items),
            find_consecutive_ranges(matched_positions),
        )
    return expected


def search(spark, frame, rows, items, **settings) -> dict[int, tuple]:
    results = collect_by_id(
        find_contamination(
            documents(spark, rows), frame(ITEM_SCHEMA, items), **settings
        )
    )
    return {
        doc_id: (row.n_words, row.n_hit, row.item_ids, list(map(tuple, row.spans)))
        for doc_id, row in results.items()
    }


def test_finds_matching_windows_with_edge_case_rows(spark, frame):
    question = generate_text(1, 14)
    nine_word_prefix = " ".join(generate_text(1, 14).split()[:9])
    items = [
        (10, question),
        (9, question),
        (9, question),
        (3, "Red, fox!"),
        (None, "lonely"),
        (4, None),
        (5, "?!"),
    ]
    items.append((6, "x y " * 5))
    texts = [
        f"{generate_text(2, 30)} {question} {generate_text(3, 5)}",
        nine_word_prefix,
        "a RED-fox, a red hen",
        "Lonely",
    ]
    rows = with_edge_case_rows([*texts, "y x " * 5, "x y " * 40])
    actual = search(spark, frame, rows, items)
    assert actual == brute_force(rows, items)
    assert actual[1] == (49, 14, ["10", "9"], [(30, 44)])
    assert [actual[doc_id][1] for doc_id in (2, 3, 4, 5, 6, -1)] == [0, 2, 1, 0, 80, 0]


@pytest.mark.parametrize("containment", [1.0, 0.5])
def test_candidate_filters_have_no_false_negatives_with_small_vocabulary(
    spark, frame, containment
):
    rng = random.Random(7)
    rows = [
        (doc_id, " ".join(rng.choices("abcd", k=rng.randint(0, 50))))
        for doc_id in range(60)
    ]
    items = [
        (item_id, " ".join(rng.choices("abcd", k=rng.randint(3, 9))))
        for item_id in range(8)
    ]
    settings = {"window_words": 6, "shingle_words": 3, "containment": containment}
    with shuffled_joins(spark):
        assert search(spark, frame, rows, items, **settings) == brute_force(
            rows, items, **settings
        )


def test_handles_empty_corpus_or_benchmark(spark, frame):
    assert search(spark, frame, [(1, "some text")], []) == {1: (2, 0, [], [])}
    assert search(spark, frame, [], [(1, "some text")]) == {}
