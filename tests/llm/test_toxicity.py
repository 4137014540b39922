"""Tests exact nearest-neighbor search and k-NN toxicity scoring of unseen texts. The insults are made up."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from skyledger.llm import block_max, toxicity
from skyledger.llm.block_max import BlockMaxIndex, SparseVectors
from skyledger.llm.corpus import select_texts as one_text_per_id
from skyledger.llm.term_space import STEM_LENGTHS, TermSpace
from skyledger.llm.toxicity import BACKGROUND_SIMILARITY, fit_logistic, score_toxicity
from tests.llm.corpora import (
    by_id,
    documents,
    collect_by_id,
    generate_text,
    with_edge_case_rows,
)
from tests.support import shuffled_joins

LABEL_SCHEMA = "doc_id bigint, toxic int"
INSULTS = ["grawlix", "nittle", "quimp", "jarn"]


def to_sparse(dense: np.ndarray) -> SparseVectors:
    return SparseVectors(*np.nonzero(dense), dense[dense > 0], len(dense))


def l2_normalize(dense: np.ndarray) -> np.ndarray:
    return dense / np.maximum(np.linalg.norm(dense, axis=1, keepdims=True), 1e-300)


@pytest.mark.parametrize("count", [1, 16, 5000])
def test_block_max_index_matches_brute_force_search(count, monkeypatch):
    monkeypatch.setattr(block_max, "WORK_AT_ONCE", 30_000)
    rng = np.random.default_rng(1)
    dense = np.zeros((2100, 60))
    for row in dense:
        terms = rng.zipf(1.4, rng.integers(0, 7)) % 60
        row[terms] = rng.integers(1, 3, len(terms)) * np.linspace(1, 6, 60)[terms]
    entries = l2_normalize(dense[:2000])
    queries = l2_normalize(dense[2000:])
    index = BlockMaxIndex(to_sparse(entries), 60)
    actual = index.nearest(to_sparse(queries), count)
    for query_index, cosines in enumerate((queries @ entries.T).round(12)):
        expected = np.argsort(-cosines, kind="stable")[
            : min(count, np.count_nonzero(cosines))
        ]
        query_mask = actual.queries == query_index
        assert actual.entries[query_mask].tolist() == expected.tolist() and np.allclose(
            actual.cosines[query_mask], cosines[expected]
        )
    # A top-1 search prunes blocks that account for much of the total similarity.
    assert (
        index._scores(to_sparse(queries), 1).sum() < 0.7 * (queries @ entries.T).sum()
    )


@pytest.mark.parametrize("broadcast_limit", [1 << 20, -1])
def test_neighbors_and_scores_match_dense_tfidf_reference(
    spark, frame, broadcast_limit
):
    rng = random.Random(2)
    vocabulary = generate_text(2, 900).split()
    texts = [
        " ".join(rng.choices(vocabulary, [1 / rank for rank in range(1, 901)], k=size))
        for size in range(150)
    ]
    for doc_id in range(0, 150, 4):
        texts[
            doc_id
        ] += f", {rng.choice(INSULTS).title()}{rng.choice(['', 's', 'ing'])}!"
    labels = {doc_id: int(doc_id % 4 == 0) for doc_id in range(150) if doc_id % 3}
    train_ids = sorted(
        labels,
        key=lambda doc_id: xxhash.xxh64_intdigest(texts[doc_id].encode(), 42) ^ 1 << 63,
    )
    train_labels = np.array([labels[doc_id] for doc_id in train_ids])
    term_space = TermSpace.learn(
        pa.array([texts[doc_id] for doc_id in train_ids]), train_labels
    )
    term_boosts = dict(
        zip(term_space.terms.to_pylist(), term_space.emphasis, strict=True)
    )

    term_counts = []
    for words in (re.findall(r"\w+", text.lower()) for text in texts):
        stems = (
            f"{word[:size]}*"
            for word in words
            for size in STEM_LENGTHS
            if len(word) >= size
        )
        term_counts.append(Counter([*words, *filter(term_boosts.get, stems)]))
    doc_frequencies = Counter(term for counts in term_counts for term in counts)
    term_weights = {
        term: term_boosts.get(term, 1) * (1 + math.log(151 / (1 + n)))
        for term, n in doc_frequencies.items()
    }
    tf_matrix = np.array(
        [[counts[term] for term in term_weights] for counts in term_counts]
    )
    vectors = l2_normalize(
        (tf_matrix > 0)
        * (1 + np.log(np.maximum(tf_matrix, 1)))
        * list(term_weights.values())
    )

    def compute_knn_vote(cosines: np.ndarray) -> tuple[list[int], float]:
        nearest = [
            index for index in np.argsort(-cosines, kind="stable")[:7] if cosines[index]
        ]
        weights = cosines[nearest] ** 2
        return nearest, weights @ train_labels[nearest] / (
            weights.sum() + 7 * BACKGROUND_SIMILARITY**2
        )

    cosines = (vectors @ vectors[train_ids].T).round(12)
    leave_one_out_votes = [
        compute_knn_vote(row)[1]
        for row in cosines[train_ids] * (1 - np.eye(len(train_ids)))
    ]
    slope, intercept = fit_logistic(
        np.array(leave_one_out_votes), train_labels, np.ones(len(train_ids))
    )
    with shuffled_joins(spark, broadcast_limit):
        actual = collect_by_id(
            score_toxicity(
                documents(spark, list(enumerate(texts))),
                frame(LABEL_SCHEMA, labels.items()),
            )
        )
    for doc_id, row in actual.items():
        nearest, vote_share = compute_knn_vote(cosines[doc_id])
        assert [neighbor.doc_id for neighbor in row.evidence] == [
            train_ids[index] for index in nearest
        ]
        assert [neighbor.similarity for neighbor in row.evidence] == pytest.approx(
            list(cosines[doc_id, nearest]), abs=1e-8
        )
        assert row.score == pytest.approx(
            1 / (1 + math.exp(-slope * vote_share - intercept)), abs=1e-6
        )
        assert all(
            neighbor.similarity < 0.999 or neighbor.doc_id == doc_id
            for neighbor in row.evidence
        )


def test_sampling_respects_count_and_size_limits_and_reweights_classes(spark, frame):
    rows = [
        (doc_id, f"{doc_id:010d}" * (1 + 99 * (doc_id == 0))) for doc_id in range(100)
    ]
    labels_df = frame(LABEL_SCHEMA, [(doc_id, int(doc_id < 20)) for doc_id, _ in rows])
    for max_count, max_size in ((6, 999), (50, 65)):
        sampled = toxicity._sample_examples(
            one_text_per_id(documents(spark, rows)), labels_df, max_count, max_size
        )
        label_weights = zip(
            sampled["toxic"].to_pylist(),
            sampled["weight"].to_numpy().round(9),
            strict=True,
        )
        assert Counter(label_weights) == {(0, 1.6): 6, (1, 0.4): 6}


def test_scores_unseen_and_edge_case_texts_with_evidence(spark, frame):
    rng = random.Random(1)
    toxic_by_id = {doc_id: doc_id % 5 == 0 for doc_id in range(1, 401)}
    texts = [
        f"{generate_text(doc_id, 40)} {' '.join(rng.sample(INSULTS, 2 * is_toxic))}"
        for doc_id, is_toxic in toxic_by_id.items()
    ]
    long_text = generate_text(0, 6000)
    texts += [
        "You “Grawlixes”!",
        f"{long_text} {'nittle jarn quimp ' * 300}",
        texts[4],
        f"{long_text} jarn",
    ]
    rows = with_edge_case_rows(texts)
    labels = [
        (doc_id, int(is_toxic))
        for doc_id, is_toxic in toxic_by_id.items()
        if doc_id <= 300
    ]
    labels += [(5, 1), (10, 0), (301, None), (None, 1), (7777, 1), (-1, 0)]
    actual = collect_by_id(
        score_toxicity(
            documents(spark, rows), frame(LABEL_SCHEMA, labels), max_examples=250
        )
    )
    assert actual.keys() == by_id(rows).keys()
    assert {doc_id for doc_id, row in actual.items() if row.score >= 0.7} == {
        *range(5, 401, 5),
        401,
        402,
        403,
    }
    assert (
        actual[403].score == actual[5].score
        and actual[-1].score == actual[-2].score <= actual[1].score < 0.1
    )
    assert actual[401].terms == ["graw*", "grawl*", "grawli*", "grawlix*"]
    assert all(
        toxic_by_id[neighbor.doc_id] and neighbor.doc_id <= 300
        for neighbor in actual[305].evidence
    )


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(1, 0), (2, 0)], 0.25), ([(1, 1), (2, 1)], 0.75)]
)
def test_too_few_labels_fall_back_to_smoothed_prior(spark, frame, labels, score):
    scores_df = score_toxicity(
        documents(spark, [(1, "one"), (2, "two"), (3, None)]),
        frame(LABEL_SCHEMA, labels),
    )
    assert [row.score for row in scores_df.collect()] == pytest.approx(
        [score] * 3, abs=1e-3
    )


def test_empty_input_returns_no_scores(spark, frame):
    assert score_toxicity(documents(spark, []), frame(LABEL_SCHEMA, [(1, 1)])).isEmpty()


def test_calibration_recovers_observed_rates():
    slope, intercept = fit_logistic(
        np.array([0.0, 0, 1, 1]),
        np.array([0, 1, 0, 1]),
        np.array([9000, 1000, 400, 1600]),
    )
    assert 1 / (1 + np.exp([-intercept, -slope - intercept])) == pytest.approx(
        [0.1, 0.8], abs=0.005
    )
