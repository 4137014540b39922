"""Tests that WARC archives round-trip and that corruption affects only the damaged records.

All corruption in these archives is synthetic.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import tracemalloc
import zlib
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from skyledger.llm import byte_sources, queries
from skyledger.llm.files import list_files, read_manifest
from skyledger.llm.warc import read_archives, resolve_revisits, write_archives
from skyledger.llm.warc_records import WarcRecord, gzip_record, scan_archive
from tests.llm.corpora import collect_by_id, generate_text
from tests.support import assert_rows, shuffled_joins

PAGE_SCHEMA = "page_id bigint, url string, html string"


def member(record_id: int) -> bytes:
    return gzip_record(
        {"WARC-Type": "resource", "WARC-Record-ID": record_id},
        generate_text(record_id, 40).encode(),
        6,
    )


def scan(data: bytes) -> list[tuple[int, int, str]]:
    entries = scan_archive(pa.BufferReader(data), keep_payloads=False)
    return [
        (
            *span,
            item.headers["warc-record-id"] if isinstance(item, WarcRecord) else item,
        )
        for *span, item in entries
    ]


@pytest.mark.parametrize("broadcast_limit", [1 << 20, -1])
def test_edge_case_pages_round_trip(spark, frame, tmp_path, broadcast_limit):
    shared = "é" * 50
    nested = gzip.decompress(member(1)).decode()
    html = {
        5: shared,
        3: shared,
        9: shared,
        1: "x" * 99,
        2: "x" * 99,
        4: None,
        6: "",
        7: nested,
        -8: "long " * 2**20,
    }
    urls = {
        5: None,
        3: "http://example.org/a b\r\nWARC-Type: x",
        9: "",
        1: "http://example.org/é?q=%20",
    }
    rows = [(page_id, urls.get(page_id), text) for page_id, text in html.items()]
    pages_df = frame(PAGE_SCHEMA, [*rows, rows[0], (None, None, shared)]).withColumns(
        {"digest": lit(1), "original": lit(2)}
    )
    with shuffled_joins(spark, broadcast_limit):
        files_df = write_archives(
            pages_df, str(tmp_path / "with space"), file_bytes=900
        )
        archives = read_archives(files_df.union(files_df))
        records_by_id = collect_by_id(resolve_revisits(archives.records), "page_id")
    assert (
        archives.gaps.isEmpty()
        and files_df.count() > 1
        and records_by_id.keys() == html.keys()
    )
    for page_id, row in records_by_id.items():
        payload = (html[page_id] or "").encode()
        original_id = 3 if page_id in (5, 9) else None
        assert (row.payload_bytes, row.payload_digest) == (
            len(payload),
            hashlib.sha256(payload).hexdigest(),
        )
        assert (row.record_type, row.refers_to) == (
            "revisit" if original_id else "response",
            original_id,
        )
        assert row.payload == (b"" if original_id else payload)
    assert (records_by_id[5].url, records_by_id[3].url) == (
        "urn:page:5",
        "http://example.org/a%20b%0D%0AWARC-Type:%20x",
    )
    assert all(
        gzip.decompress(Path(row.path).read_bytes()).startswith(b"WARC/1.1\r\n")
        for row in files_df.collect()
    )


def test_corrupt_record_is_reported_as_gap_and_its_revisit_is_unresolved(
    spark, frame, tmp_path
):
    pages_df = frame(
        PAGE_SCHEMA, [(1, None, "a" * 200), (2, None, "a" * 200), (3, None, "b")]
    ).coalesce(1)
    path = Path(write_archives(pages_df, str(tmp_path)).first().path)
    path.write_bytes(path.read_bytes()[:40] + b"\0\0" + path.read_bytes()[42:])
    archives = read_archives(list_files(spark, str(tmp_path), "*.warc.gz"))
    records_by_id = collect_by_id(resolve_revisits(archives.records), "page_id")
    assert [tuple(gap)[1:] for gap in archives.gaps.collect()] == [
        (0, records_by_id[2].start, "bad_gzip")
    ]
    assert {page_id: row.payload_bytes for page_id, row in records_by_id.items()} == {
        2: None,
        3: 1,
    }


def test_manifest_excludes_orphan_files_from_lost_executors(spark, frame, tmp_path):
    (tmp_path / "part-unfinished.warc.gz").write_bytes(member(1))
    write_archives(frame(PAGE_SCHEMA, []), str(tmp_path))
    assert resolve_revisits(
        read_archives(read_manifest(spark, str(tmp_path))).records
    ).isEmpty()


@pytest.mark.parametrize(
    ("old", "new", "reason"),
    [
        (b"WARC/1.1", b"WARC/9.9", "no_version_line"),
        (b"WARC-Type:", b"WARC-Type;", "bad_header"),
        (b"Content-Length: 2", b"Content-Length: x", "bad_header"),
        (b"Content-Length: 2", b"Content-Length: 1", "bad_length"),
        (b"Content-Length: 2", b"Content-Length: 92", "truncated"),
        (b"sha256:", b"sha256:0", "bad_digest"),
    ],
)
def test_invalid_record_reports_failure_reason(old, new, reason):
    first, second, third = (
        gzip.decompress(member(record_id)) for record_id in (1, 2, 3)
    )
    assert [item for _, _, item in scan(first + second.replace(old, new) + third)] == [
        "1",
        reason,
        "3",
    ]


def test_reads_format_variants_from_other_writers():
    digest = base64.b32encode(hashlib.sha1(b"hi").digest())
    header = (
        b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID:\r\n 7\r\nWARC-Block-Digest: sha1:"
        + digest
    )
    record = header + b"\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    assert [item for _, _, item in scan(gzip.compress(record + b"?" + record))] == [
        "7",
        "no_version_line",
        "7",
    ]
    assert [item for _, _, item in scan(member(1) + record)] == ["1", "7"]
    assert scan(b"") == []


@settings(max_examples=200, deadline=None)
@given(st.booleans(), st.integers(0, 3), st.integers(1, 250), st.binary(max_size=40))
def test_truncated_record_is_isolated_and_spans_cover_all_bytes(
    uncompressed, corrupt_id, truncate_at, garbage
):
    parts = [
        gzip.decompress(member(record_id)) if uncompressed else member(record_id)
        for record_id in range(4)
    ]
    parts[corrupt_id] = parts[corrupt_id][:truncate_at] + garbage
    entries = scan(b"".join(parts))
    assert [item for _, _, item in entries if item.isdigit()] == [
        str(record_id) for record_id in range(4) if record_id != corrupt_id
    ]
    assert [start for start, _, _ in entries] + [sum(map(len, parts))] == [0] + [
        end for _, end, _ in entries
    ]


def test_query_matches_python_reference_for_large_pages_and_long_urls(
    spark, frame, tmp_path
):
    large_html = "页" * (3 << 20)
    html = {
        1: "a" * 100,
        2: large_html,
        3: "a" * 100,
        4: None,
        5: "",
        6: large_html,
        7: "b",
    }
    rows = [
        (page_id, "http://example.org/" + "x" * 1_100_000 * (page_id == 7), text)
        for page_id, text in html.items()
    ]
    frame(PAGE_SCHEMA, rows).write.parquet(str(tmp_path / "pages.parquet"))
    expected, first_id_by_payload = [], {}
    for page_id, text in html.items():
        payload = (text or "").encode()
        original_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= 100
            else page_id
        )
        type_and_reference = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        expected.append(
            (
                page_id,
                len(payload),
                hashlib.sha256(payload).hexdigest(),
                *type_and_reference,
            )
        )
    assert_rows(queries.archived_pages(spark, str(tmp_path)), expected)


def test_scans_large_record_in_bounded_memory():
    compressor = zlib.compressobj(1, wbits=byte_sources.GZIP_WINDOW)
    megabyte = b"x" * 2**20
    digest = hashlib.sha256()
    header = f"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: 0\r\nContent-Length: {257 << 20}\r\n\r\n".encode()
    chunks = [header, *[megabyte] * 257, b"\r\n\r\n", gzip.decompress(member(1))]
    data = b"".join(map(compressor.compress, chunks)) + compressor.flush()
    for _ in range(257):
        digest.update(megabyte)
    tracemalloc.start()
    (*_, large_record), (*_, next_record) = scan_archive(
        pa.BufferReader(data), keep_payloads=False
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (large_record.payload_bytes, large_record.payload_digest) == (
        257 << 20,
        digest.hexdigest(),
    )
    assert next_record.headers["warc-record-id"] == "1" and peak_bytes < 48 << 20


@pytest.mark.parametrize("level", [0, 6])
@pytest.mark.parametrize("lost", [0, 4, 3000, 40_000])
@pytest.mark.parametrize("followed", [False, True])
def test_truncated_gzip_member_yields_each_complete_record_once(
    monkeypatch, level, lost, followed
):
    monkeypatch.setattr(byte_sources, "READ_BYTES", 3000)
    records = [gzip.decompress(member(record_id)) for record_id in range(400)]
    records[5] = records[5].replace(b"Content-Length: ", b"Content-Length: 90")
    compressed = gzip.compress(b"".join(records), level)
    truncated = compressed[: len(compressed) - lost]
    recoverable = zlib.decompressobj(byte_sources.GZIP_WINDOW).decompress(truncated)
    entries = scan(truncated + member(999) * followed)
    expected = [
        str(record_id)
        for record_id, record in enumerate(records)
        if record_id != 5 and record in recoverable
    ]
    assert [item for _, _, item in entries if item.isdigit()] == expected + [
        "999"
    ] * followed
    assert [start for start, _, _ in entries[1:]] == [end for _, end, _ in entries[:-1]]
    gap_sizes = [end - start for start, end, item in entries if not item.isdigit()]
    assert (
        len(gap_sizes) == 1 + bool(lost)
        and max(gap_sizes) <= 2 * byte_sources.INFLATE_BYTES
    )


def test_rejects_header_corruption_detected_only_by_gzip_checksum():
    stored_member = gzip.compress(gzip.decompress(member(1)), 0)
    assert [
        item
        for _, _, item in scan(stored_member.replace(b"ID: 1", b"ID: 8") + member(2))
    ] == ["bad_gzip", "2"]
