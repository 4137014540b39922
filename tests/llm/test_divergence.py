"""Test the source divergence audit and its perfect hashing against pure-Python references."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm import perfect_hash, term_counts
from skyledger.llm.divergence import audit_sources, smoothed_share
from skyledger.llm.perfect_hash import PerfectHash
from skyledger.llm.term_counts import count_terms
from tests.llm.corpora import CONFLICTING_COLUMN_NAMES, generate_text
from tests.support import assert_rows, shuffled_joins

SCHEMA = "doc_id long, text string, lang string, source string"


def corpus() -> list[tuple]:
    """Generate texts over a small vocabulary, with a third of them from one source, plus edge-case rows."""
    rng = random.Random(11)
    words = generate_text(1, 150).split()
    rows = []
    weights = [1 / rank for rank in range(1, 151)]
    for doc_id in range(120):
        source = (
            "big"
            if doc_id % 3 == 0
            else rng.choice(["a", "b", "é", "𝒳", "\uffff", "", None])
        )
        text = " ".join(rng.choices(words, weights, k=rng.randint(1, 60)))
        rows.append(
            (
                doc_id,
                text.title() if doc_id % 5 == 0 else text,
                rng.choice(["en", "de", None]),
                source,
            )
        )
    rows += [
        (200, None, "en", "silent"),
        (201, "", "en", "silent"),
        (202, "12 34_5", "fr", "x"),
        (203, "a", "fr", "y"),
    ]
    rows += [(210 + i, "Ab1aB É é İ 😀\x00z", "it", "alone") for i in range(3)]
    return [
        *rows,
        (220, " ".join(rng.choices(words, weights, k=400_000)), "de", "long"),
    ]


def kept_counts(rows: list[tuple], min_doc_freq: int) -> tuple[dict, dict]:
    """Return each language's vocabulary, filtered by document frequency, and all term counts per (lang, source)."""
    doc_freqs = defaultdict(Counter)
    counts = defaultdict(Counter)
    for _, text, lang, source in rows:
        terms = [
            term.encode().lower().decode()
            for term in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        ]
        doc_freqs[lang or ""].update(set(terms))
        counts[lang or "", source or ""].update(terms)
    return {
        lang: [term for term in freqs if freqs[term] >= min_doc_freq]
        for lang, freqs in doc_freqs.items()
    }, counts


def brute_force(
    rows: list[tuple], min_doc_freq: int = 3, top_terms: int = 200
) -> list[tuple]:
    (vocab, counts), expected = kept_counts(rows, min_doc_freq), []

    def compute_distribution(lang: str, term_freqs: Counter) -> dict[str, int]:
        denominator = sum(term_freqs[term] + 1 for term in vocab[lang])
        return {
            term: 1 + 10**9 * (term_freqs[term] + 1) // denominator
            for term in vocab[lang]
        }

    for (lang, source), term_freqs in counts.items():
        freqs_by_source = {
            other: freqs
            for (other_lang, other), freqs in counts.items()
            if other_lang == lang
        }
        p, lang_dist = compute_distribution(lang, term_freqs), compute_distribution(
            lang, sum(freqs_by_source.values(), Counter())
        )
        other_dists = {
            other: compute_distribution(lang, freqs)
            for other, freqs in freqs_by_source.items()
            if other != source
        }
        pair_scores = {
            other: sum((p[term] - q[term]) ** 2 // q[term] for term in p)
            for other, q in other_dists.items()
        }
        term_scores = {
            term: (p[term] - q) ** 2 // q
            for term, q in lang_dist.items()
            if term_freqs[term] and p[term] > q
        }
        for part, scores, limit in (
            ("pair", pair_scores, None),
            ("term", term_scores, top_terms),
        ):
            ranked = sorted(
                (-value, item.encode(), item) for item, value in scores.items()
            )[:limit]
            expected += [
                (lang, source, part, item, -value, rank)
                for rank, (value, _, item) in enumerate(ranked, 1)
            ]
    return expected


@settings(deadline=None)
@given(
    st.sets(st.text(max_size=4), max_size=300),
    st.lists(st.text(max_size=4), max_size=50),
)
def test_perfect_hash_is_minimal_and_rejects_unknown_keys(keys, probes):
    hash_table = PerfectHash.of(pa.array(keys, pa.string()))
    assert (
        hash_table.find(hash_table.keys).tolist() == list(range(len(keys)))
        and set(hash_table.keys.to_pylist()) == keys
    )
    assert (hash_table.find(pa.array(probes, pa.string())) >= 0).tolist() == [
        probe in keys for probe in probes
    ]


def test_perfect_hash_is_compact_and_independent_of_key_order():
    keys = [f"term{i}" for i in range(50_000)]
    hash_table = PerfectHash.of(pa.array(keys))
    assert (
        hash_table.levels[-1] < 4.5 * len(keys)
        and PerfectHash.of(pa.array(keys[::-1])).keys == hash_table.keys
    )


def test_hash_collision_retries_with_next_seed(monkeypatch):
    original_key_hashes = perfect_hash.key_hashes
    monkeypatch.setattr(
        perfect_hash,
        "key_hashes",
        lambda keys, seed: original_key_hashes(keys, seed) * np.uint64(seed != 42),
    )
    hash_table = PerfectHash.of(pa.array(["one", "other"]))
    assert hash_table.seed == 43 and hash_table.find(
        hash_table.keys, np.zeros(2, np.uint64)
    ).tolist() == [0, 1]


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.of(pa.array(["same", "same"]))


@settings(deadline=None)
@given(st.integers(0, 4 * 10**15), st.integers(1, 4 * 10**15))
def test_smoothed_share_is_exact_when_product_exceeds_64_bits(count, other_count):
    assert smoothed_share(
        np.array([count]), np.array([count + other_count])
    ) == 1 + 10**9 * (count + 1) // (count + other_count)


def test_audit_matches_brute_force_with_edge_cases_and_conflicting_columns(frame):
    rows = corpus()
    dirty_rows = [*rows, rows[7], (None, "left out left out", "en", "nowhere")]
    df = frame(SCHEMA, dirty_rows).selectExpr(
        "*",
        *(
            f"1 as {name}"
            for name in [*CONFLICTING_COLUMN_NAMES, "term", "shard", "rank"]
        ),
    )
    assert_rows(audit_sources(df.repartition(3)), brute_force(rows))


@pytest.mark.parametrize("broadcast_limit", [-1, 1000])
def test_audit_is_independent_of_shard_block_and_broadcast_sizes(
    spark, frame, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(term_counts, "MERGED_TASKS", 2)
    monkeypatch.setattr(term_counts, "STRIPE_SLOTS", 3)
    rows = corpus()
    with shuffled_joins(spark, broadcast_limit):
        audit_df = audit_sources(
            frame(SCHEMA, rows).repartition(5),
            2,
            top_terms=7,
            shard_terms=16,
            block_sources=2,
        )
        assert_rows(audit_df, brute_force(rows, 2, top_terms=7))


def test_broadcasts_most_frequent_terms_and_counts_full_vocabulary(spark, frame):
    rows = corpus()
    vocab, counts = kept_counts(rows, 3)
    with shuffled_joins(spark, 1000):
        result = count_terms(frame(SCHEMA, rows), shard_terms=1)
    counts_by_tier = defaultdict(list)
    for shard in result.shards.collect():
        counts_by_tier[shard.is_common] += shard.counts
    assert min(counts_by_tier[True]) > max(counts_by_tier[False])
    expected = [
        (*group, term, term_freqs[term])
        for group, term_freqs in counts.items()
        for term in vocab[group[0]]
    ]
    assert_rows(result.rows(), [row for row in expected if row[-1]])


def test_empty_input_produces_empty_audit(frame):
    assert_rows(audit_sources(frame(SCHEMA, [])), [])
