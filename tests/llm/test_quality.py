"""Tests that quality metrics match a reference implementation and that boilerplate is detected per host."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from skyledger.llm.quality import (
    METRIC_COLUMNS,
    QualityRules,
    assess_quality,
    filter_quality,
)
from tests.llm.corpora import (
    by_id,
    documents,
    collect_by_id,
    generate_text,
    split_on_whitespace,
    with_edge_case_rows,
)
from tests.support import shuffled_joins


def reference_metrics(text: str) -> tuple:
    words = split_on_whitespace(text)
    lines = [line for line in text.split("\n") if split_on_whitespace(line)]
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    n_repeated = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    metrics = (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        n_repeated,
    )
    return *metrics, len(words) < 50 or 2 * n_repeated > len(words)


def test_metrics_match_reference_on_edge_case_rows(spark):
    rng = random.Random(2)
    noisy = [
        "".join(rng.choices("ab#é😀\xa0\x1f  \n\r\v", k=rng.randint(0, 400)))
        for _ in range(40)
    ]
    borderline = [
        generate_text(1, 49),
        generate_text(2, 50),
        f"{generate_text(3, 30)} {'a ' * 30}",
        f"{generate_text(4, 29)} {'a ' * 30}",
    ]
    rows = with_edge_case_rows(borderline + noisy)
    actual = collect_by_id(assess_quality(documents(spark, rows)))
    metrics = {
        doc_id: (*(row[name] for name in METRIC_COLUMNS), row.base_failed)
        for doc_id, row in actual.items()
    }
    assert metrics == {
        doc_id: reference_metrics(text) for doc_id, text in by_id(rows).items()
    }
    assert [actual[doc_id].kept for doc_id in (1, 2, 3, 4, -1, -4)] == [
        False,
        True,
        True,
        False,
        False,
        True,
    ]


@pytest.mark.parametrize("broadcast_limit", [1 << 20, -1])
def test_removes_host_boilerplate_and_drops_documents_left_too_short(
    spark, broadcast_limit
):
    menu = generate_text(100, 60, line_words=60)
    texts = {
        doc_id: f"Page {doc_id}  OF 9\n{generate_text(doc_id, 60)}\n\n{menu}"
        for doc_id in range(1, 4)
    }
    texts |= {
        4: f"page 0 of 0 \n{menu}\nown words",
        5: f"{generate_text(5, 60)}\n{menu}",
    }
    texts |= dict.fromkeys(range(10, 16), generate_text(10, 60))
    hosts = {5: "elsewhere"} | dict.fromkeys(range(10, 16), "mirror")
    with shuffled_joins(spark, broadcast_limit):
        filtered = filter_quality(
            documents(spark, list(texts.items()), hosts),
            QualityRules(max_line_documents=3),
        )
        filtered = collect_by_id(filtered)
    expected = texts | {
        doc_id: f"{generate_text(doc_id, 60)}\n" for doc_id in range(1, 4)
    }
    assert {doc_id: row.text for doc_id, row in filtered.items()} == {
        key: expected[key] for key in expected.keys() - {4}
    }
    assert all(row.n_chars == len(row.text) for row in filtered.values())


def test_removed_lines_and_kept_flag_match_reference(spark):
    rng = random.Random(3)
    rules = QualityRules(min_words=12, max_line_documents=3, max_line_share=0.1)
    shared_lines = [
        generate_text(seed, seed % 9) + suffix
        for seed in range(25)
        for suffix in ("", " 7", "\t 12", " 34 ")
    ]
    texts = [
        "\n".join([*rng.sample(shared_lines, 8), generate_text(seed, seed % 20)])
        for seed in range(100, 190)
    ]
    texts += [*texts[:9], *map(str.title, texts[9:30])]
    hosts = {
        doc_id: rng.choice(["large", "large", "small", None])
        for doc_id in range(len(texts))
    }

    def normalize_line(line: str) -> str:
        return re.sub("[0-9]", "0", " ".join(split_on_whitespace(line.lower())))

    texts_by_host_line = defaultdict(set)
    for doc_id, text in enumerate(texts):
        for line in (None, *map(normalize_line, text.split("\n"))):
            texts_by_host_line[hosts[doc_id], line].add(text)
    actual = collect_by_id(
        assess_quality(documents(spark, list(enumerate(texts)), hosts), rules)
    )
    outcomes = set()
    for doc_id, text in enumerate(texts):
        host, lines = hosts[doc_id], list(map(normalize_line, text.split("\n")))
        threshold = max(3, 0.1 * len(texts_by_host_line[host, None]))
        removed_lines = [
            index
            for index, line in enumerate(lines)
            if line and len(texts_by_host_line[host, line]) > threshold
        ]
        n_words, *_, n_repeated, _ = reference_metrics(text)
        n_remaining = n_words - sum(
            len(lines[index].split()) for index in removed_lines
        )
        should_keep = (
            n_remaining >= max(12, 0.3 * n_words) and 2 * n_repeated <= n_words
        )
        assert (actual[doc_id].removed_lines, actual[doc_id].kept) == (
            removed_lines,
            should_keep,
        )
        outcomes.add((actual[doc_id].base_failed, should_keep))
    assert outcomes >= {(False, False), (False, True)}


def test_drops_documents_left_too_short_without_source_column(spark):
    rows = [
        (doc_id, f"{generate_text(doc_id, 46 + doc_id)}\nshare this page with friends")
        for doc_id in range(7)
    ]
    assert collect_by_id(
        filter_quality(documents(spark, rows).drop("source"))
    ).keys() == {4, 5, 6}


def test_boilerplate_line_must_also_exceed_max_line_share(spark):
    rows = [
        (doc_id, f"{generate_text(doc_id, 60)}\n{'rare' if doc_id < 4 else 'common'}")
        for doc_id in range(1, 11)
    ]
    actual = collect_by_id(
        assess_quality(
            documents(spark, rows),
            QualityRules(max_line_documents=2, max_line_share=0.3),
        )
    )
    assert [actual[doc_id].removed_lines for doc_id in (3, 4)] == [[], [5]]


def test_empty_input_returns_no_assessments(spark):
    assert assess_quality(documents(spark, [])).isEmpty()
