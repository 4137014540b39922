"""Tests the built-in corpus queries on the sample tables against SQL, brute force or held-out labels."""

from __future__ import annotations

import hashlib
import math
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from skyledger.llm import queries, queries_sql
from skyledger.llm.__main__ import main
from skyledger.llm.quality import METRIC_COLUMNS
from tests.llm import (
    test_conversation_trie,
    test_licenses,
    test_packing,
    test_quality,
    test_simhash,
    test_suffix_dedup,
)
from tests.llm.corpora import collect_by_id
from tests.support import assert_matches_sql, assert_rows


@pytest.fixture(scope="module")
def corpus(sample) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"] or ""
        for row in pq.read_table(f"{sample}/documents.parquet").to_pylist()
    }


def test_benchmark_contamination(spark, sample):
    assert_matches_sql(
        queries.benchmark_contamination(spark, sample),
        queries_sql.BENCHMARK_CONTAMINATION,
        sample,
    )


def test_archived_pages(spark, sample):
    assert_matches_sql(
        queries.archived_pages(spark, sample), queries_sql.ARCHIVED_PAGES, sample
    )


def test_simhash_groups(spark, sample, corpus):
    expected = test_simhash.brute_force(corpus.items())
    actual = sorted(map(tuple, queries.simhash_groups(spark, sample).collect()))
    assert actual == [
        (doc_id, f"{fingerprint:016x}", group_id)
        for doc_id, (fingerprint, group_id) in sorted(expected.items())
    ]


def test_exported_token_counts(spark, sample, corpus, tokenizer):
    actual = sorted(map(tuple, queries.exported_token_counts(spark, sample).collect()))
    assert actual == [
        (doc_id, len(tokenizer.encode(text)), True)
        for doc_id, text in sorted(corpus.items())
    ]


def test_document_licenses(spark, sample, corpus):
    actual = collect_by_id(queries.document_licenses(spark, sample))
    for doc_id, text in corpus.items():
        matches = test_licenses.brute_force(text)
        base_matches = [
            match
            for match in matches
            if match[4] and match[2] in ("gpl", "apache", "cc-by", "mit")
        ]
        starts = [match[0] for match in base_matches]
        labels = (
            ",".join(sorted({match[2] for match in subset}))
            for subset in (base_matches, matches)
        )
        score = max((match[3] for match in matches), default=0)
        match_stats = (
            len(starts),
            min(starts, default=None),
            max(starts, default=None),
        )
        assert tuple(actual[doc_id])[2:] == (*match_stats, *labels, score)


def test_toxicity_scores(spark, sample, corpus):
    actual = collect_by_id(queries.toxicity_scores(spark, sample))
    assert {doc_id: row.held_out for doc_id, row in actual.items()} == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in corpus
    }
    labeled_rows = [
        (actual[row["doc_id"]], row["toxic"])
        for row in pq.read_table(f"{sample}/labels.parquet").to_pylist()
    ]
    confusion = Counter(
        (row.predicted, toxic) for row, toxic in labeled_rows if row.held_out
    )
    assert (
        confusion[1, 1] >= 9 * confusion[1, 0]
        and confusion[1, 1] >= 2 * confusion[0, 1]
    ), confusion


def test_packed_sequences(spark, sample, corpus, tokenizer):
    packed_rows = queries.packed_sequences(spark, sample).collect()
    expected = []
    for doc_id, text in sorted(corpus.items()):
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        chunks = [ids[start : start + 4096] for start in range(0, len(ids), 4096)]
        expected += [
            (doc_id, index, 4096 * index, len(chunk), zlib.crc32(chunk))
            for index, chunk in enumerate(chunks)
        ]
    assert sorted(tuple(row)[:5] for row in packed_rows) == expected
    assert len(test_packing.sequence_lengths(packed_rows, 4096)) == math.ceil(
        sum(row.length for row in packed_rows) / 4096
    )


def test_document_quality(spark, sample, corpus):
    actual = collect_by_id(queries.document_quality(spark, sample))
    for doc_id, text in corpus.items():
        assert tuple(actual[doc_id])[
            1 : len(METRIC_COLUMNS) + 2
        ] == test_quality.reference_metrics(text)
    assert sum(row.kept for row in actual.values()) >= 0.99 * sum(
        not row.base_failed for row in actual.values()
    )


def test_repeated_strings(spark, sample, corpus):
    actual = collect_by_id(queries.repeated_strings(spark, sample))
    spans_by_id = test_suffix_dedup.brute_force(corpus.items())
    for doc_id, text in corpus.items():
        data = text.encode()
        spans = spans_by_id.get(doc_id, [])
        deduplicated = test_suffix_dedup.remove_spans(data, spans)
        digest = hashlib.sha256(deduplicated).hexdigest()
        assert tuple(actual[doc_id]) == (
            doc_id,
            len(data),
            len(data) - len(deduplicated),
            len(spans),
            digest,
        )


def test_document_shards_via_cli(spark, sample, corpus, tmp_path):
    main(["document_shards", "--data", sample, "--output", str(tmp_path / "shards")])
    actual = collect_by_id(spark.read.parquet(str(tmp_path / "shards")))
    shards = [
        [row for row in actual.values() if row.shard == shard] for shard in range(40)
    ]
    sizes = [sum(row.size for row in rows) for rows in shards]
    assert sum(sizes) == sum(
        len(text.encode()) + 16 for text in corpus.values()
    ) and max(sizes) <= 1.01 * min(sizes)
    assert all(
        sorted(row.slot for row in rows) == list(range(len(rows))) for rows in shards
    )


def test_source_divergence(spark, sample):
    assert_matches_sql(
        queries.source_divergence(spark, sample), queries_sql.SOURCE_DIVERGENCE, sample
    )


def test_document_languages(spark, sample):
    actual = collect_by_id(queries.document_languages(spark, sample))
    expected = {
        row["doc_id"]: row["lang"]
        for row in pq.read_table(f"{sample}/documents.parquet").to_pylist()
    }
    held_out = {
        doc_id for doc_id in expected if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    assert (
        actual.keys() == expected.keys()
        and {doc_id for doc_id, row in actual.items() if row.held_out} == held_out
    )
    assert sum(
        actual[doc_id].lang_pred == expected[doc_id] for doc_id in held_out
    ) >= 0.97 * len(held_out)


def test_conversation_prefixes(spark, sample):
    rows = [
        tuple(row.values())
        for row in pq.read_table(f"{sample}/conversations.parquet").to_pylist()
    ]
    expected = test_conversation_trie.brute_force(
        test_conversation_trie.group_conversations(rows)
    )
    assert_rows(queries.conversation_prefixes(spark, sample), expected)
