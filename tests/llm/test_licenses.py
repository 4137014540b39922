"""Test the license scanner's filtered join against a brute-force search at every word position."""

from __future__ import annotations

import math
import random

from skyledger.llm.license_templates import TEMPLATES, LicenseTemplate
from skyledger.llm.licenses import scan_licenses
from tests.llm.corpora import (
    split_alphanumeric,
    by_id,
    documents,
    collect_by_id,
    generate_text,
    with_edge_case_rows,
)


def brute_force(text: str, templates=TEMPLATES) -> list[tuple]:
    words, matches = split_alphanumeric(text), set()
    for template in templates:
        template_words, match_groups = split_alphanumeric(template.text), []
        vocab, required_phrases = set(template_words), [
            f" {' '.join(split_alphanumeric(text))} " for text in template.required
        ]
        min_overlap = math.ceil(round(template.containment * len(vocab), 9))
        if not template_words or len(vocab.intersection(words)) < min_overlap:
            continue
        for start in range(max(len(words) - len(template_words), 0) + 1):
            window = words[start : start + len(template_words)]
            overlap = len(vocab.intersection(window))
            is_match = (
                window == template_words
                if template.verbatim
                else overlap >= min_overlap
            )
            if is_match and all(
                phrase in f" {' '.join(window)} " for phrase in required_phrases
            ):
                if (
                    template.verbatim
                    or not match_groups
                    or start >= match_groups[-1][-1][1]
                ):
                    match_groups.append([])
                match_groups[-1].append(
                    (
                        start,
                        start + len(window),
                        template.label,
                        overlap / len(vocab),
                        template.verbatim,
                    )
                )
        matches.update(max(group, key=lambda match: match[3]) for group in match_groups)
    return sorted(matches)


def scan(spark, rows, templates=TEMPLATES) -> dict:
    actual = collect_by_id(scan_licenses(documents(spark, rows), templates))
    expected = {
        doc_id: (len(split_alphanumeric(text)), brute_force(text, templates))
        for doc_id, text in by_id(rows).items()
    }
    assert {
        doc_id: (row.n_words, list(map(tuple, row.matches)))
        for doc_id, row in actual.items()
    } == expected
    return actual


def test_detects_license_names_and_reworded_notices_with_edge_case_rows(spark):
    mit_notice = next(
        template.text
        for template in TEMPLATES
        if template.label == "mit" and not template.verbatim
    )
    texts = [
        f"{generate_text(1, 33)}\nLicensed under the Apache License, Version 2.0.",
        "MIT\nlicense; cc-by, CC BY-NC",
        "a license from MIT, by CC; submit license",
        f"{generate_text(2, 100)} {mit_notice.replace('merge', 'blend').replace('publish', 'print')}",
    ]
    actual = scan(spark, with_edge_case_rows(texts))
    labels = [actual[doc_id].labels for doc_id in (1, 2, 3, 4, -1)]
    assert labels == [
        ["apache", "apache-2.0"],
        ["cc-by", "cc-by-nc", "mit"],
        [],
        ["mit"],
        [],
    ]
    assert (actual[1].score, actual[3].score, actual[-1].score) == (
        1,
        0,
        0,
    ) and 0.85 < actual[4].score < 1


def test_labels_are_correct_at_any_word_offset(spark):
    notice = (
        "Frob is free software; you can redistribute it and/or modify it under the terms of the GNU {}General Public"
        " License as published by the Free Software Foundation; either version {} of the License, or any later one."
    )
    expected_labels = {
        "Sent by Ann, cc Bob in Raleigh NC": [],
        "GNU General Public License version 3, section 2": ["gpl", "gpl-3.0"],
        notice.format("", "3"): ["gpl", "gpl-3.0"],
        notice.format("", "2"): ["gpl", "gpl-2.0"],
        notice.format("Lesser ", "2.1"): ["lgpl", "lgpl-2.1"],
    }
    cases = [
        (statement, offset) for statement in expected_labels for offset in range(130)
    ]
    texts = (
        f"{generate_text(1, offset)} {statement} {generate_text(2, offset % 3 * 40)}"
        for statement, offset in cases
    )
    actual = scan(spark, list(enumerate(texts)))
    assert [actual[doc_id].labels for doc_id in range(len(cases))] == [
        expected_labels[statement] for statement, _ in cases
    ]


def test_candidate_filters_have_no_false_negatives(spark):
    rng = random.Random(5)
    letters = "aaaabbbccdefghijklmnop"
    rows = [
        (doc_id, " ".join(rng.choices(letters, k=rng.randint(0, 70))))
        for doc_id in range(60)
    ]
    templates = [
        LicenseTemplate(
            f"t{n_words}",
            " ".join(rng.choices(letters, k=n_words)),
            containment,
            verbatim=n_words < 4 and containment == 1,
        )
        for n_words in (0, 1, 2, 3, 4, 5, 8, 13)
        for containment in (0.6, 0.8, 1.0)
    ]
    templates.append(
        LicenseTemplate("required", "a b c d e f", 0.5, required=("a b", "C"))
    )
    assert any(row.matches for row in scan(spark, rows, templates).values())


def test_handles_empty_documents_or_templates(spark):
    assert scan(spark, []) == {}
    assert scan(spark, [(1, "MIT License")], ())[1].labels == []
