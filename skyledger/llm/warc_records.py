"""Serialise and parse WARC records (ISO 28500), including recovery of records from corrupt files.

Files and gzip members are streamed and blocks are hashed incrementally, so none of them has a size limit.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa

from skyledger.llm.byte_sources import (
    GZIP_WINDOW,
    READ_BYTES,
    FileSource,
    GzipMember,
    ByteSource,
)

# Markers for the start of a gzip member, the start of a record, and the end of a header or record.
GZIP_MAGIC = b"\x1f\x8b\x08"
VERSION_LINES = (b"WARC/1.0\r\n", b"WARC/1.1\r\n")
BLANK_LINE = b"\r\n\r\n"

_MEMBER_START = re.compile(re.escape(GZIP_MAGIC))
_RECORD_START = re.compile(b"|".join(map(re.escape, VERSION_LINES)))
_ANY_START = re.compile(_MEMBER_START.pattern + b"|" + _RECORD_START.pattern)
_HTTP_HEADER_END = re.compile(BLANK_LINE)
# Valid headers never contain a null byte or a second version line. Stopping at either bounds the scan of a corrupt one.
_HEADER_END = re.compile(BLANK_LINE + rb"|\x00|\r\nWARC/1\.")


@dataclass(frozen=True)
class WarcRecord:
    """A validated WARC record with lowercase header names.

    The payload is the content block without its HTTP header, if any. It is not decoded, and is only retained when
    requested.
    """

    headers: dict[str, str]
    payload_bytes: int
    payload_digest: str
    payload: bytes | None


class CorruptRecordError(Exception):
    """Raised when a record fails validation. The argument is the failure reason."""


def gzip_record(headers: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Serialise a record as a standalone gzip member, adding the content length and block digest headers."""
    computed_headers = {
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Length": len(block),
    }
    header_lines = "\r\n".join(
        f"{name}: {value}" for name, value in {**headers, **computed_headers}.items()
    )
    record = b"".join(
        [VERSION_LINES[-1], header_lines.encode(), BLANK_LINE, block, BLANK_LINE]
    )
    return zlib.compress(record, level, GZIP_WINDOW)


def scan_archive(
    file: pa.NativeFile, keep_payloads: bool = True
) -> Iterator[tuple[int, int, WarcRecord | str]]:
    """Yield ``(start, end, record)`` or ``(start, end, reason)`` covering every byte of a plain or gzipped archive.

    After a validation failure, the scan resumes at the next valid gzip member or record. The skipped bytes are
    reported as a single gap, with the first failure as its reason. A truncated or corrupt member still yields every
    complete record before the point of failure. Offsets within a member are only accurate to a few kilobytes.
    """
    return _scan(FileSource(file), keep_payloads)


def _scan(
    source: ByteSource, keep_payloads: bool
) -> Iterator[tuple[int, int, WarcRecord | str]]:
    position = 0
    gap = None
    is_file_source = isinstance(source, FileSource)
    while prefix := source.read(position, len(GZIP_MAGIC)):
        source.mark(position)
        member = (
            GzipMember(source, position)
            if is_file_source and prefix == GZIP_MAGIC
            else None
        )
        has_yielded = False
        try:
            for end, item in (
                _read_member_items(member, keep_payloads)
                if member
                else [_parse_record_at(source, position, keep_payloads)]
            ):
                if gap:
                    yield gap[0], position, gap[1]
                yield position, end, item
                position, gap, has_yielded = end, None, True
        except CorruptRecordError as error:
            gap = gap or (position, str(error))
            # A member may store records uncompressed. Avoid re-parsing those already yielded or rejected with it.
            member_processed = member and (has_yielded or member.is_corrupt)
            position = (
                source.find(_MEMBER_START, position + 1, member.consumed)
                if member_processed
                else position + 1
            )
            position = source.find(
                _ANY_START if is_file_source else _RECORD_START, position
            )
    if gap:
        yield gap[0], position, gap[1]


def _read_member_items(
    member: GzipMember, keep_payloads: bool
) -> Iterator[tuple[int, WarcRecord | str]]:
    """Yield each item in a gzip member with its end offset in the file.

    The last item is buffered until the member's checksum has been checked.
    """
    pending = None
    for _, end, item in _scan(member, keep_payloads):
        if pending:
            yield pending
        pending = member.file_offset(end), item
    if not member.failure and pending:
        yield member.consumed, pending[1]
        return
    if pending and isinstance(pending[1], WarcRecord) and not member.is_corrupt:
        yield pending
    raise CorruptRecordError(member.failure or "no_version_line")


def _parse_record_at(
    source: ByteSource, start: int, keep_payloads: bool
) -> tuple[int, WarcRecord]:
    if source.read(start, len(VERSION_LINES[0])) not in VERSION_LINES:
        raise CorruptRecordError("no_version_line")
    header_end = source.find(_HEADER_END, start)
    _expect_blank_line(source, header_end, "bad_header")
    headers = _parse_headers(source.read(start, header_end - start))
    block_start = payload_start = header_end + len(BLANK_LINE)
    block_end = block_start + int(headers["content-length"])
    _expect_blank_line(source, block_end, "bad_length")
    if headers.get("content-type", "").startswith("application/http"):
        payload_start = min(
            source.find(_HTTP_HEADER_END, block_start, block_end) + len(BLANK_LINE),
            block_end,
        )

    # Skip verification if the digest is missing or uses an unsupported algorithm.
    algorithm, _, expected_digest = (
        headers.get("warc-block-digest", "").lower().partition(":")
    )
    block_hash = (
        hashlib.new(algorithm)
        if algorithm in ("md5", "sha1", "sha256", "sha512")
        else None
    )
    payload_hash = hashlib.sha256()
    payload_chunks = []
    for offset in range(block_start, block_end, READ_BYTES):
        chunk = source.read(offset, min(READ_BYTES, block_end - offset))
        if block_hash:
            block_hash.update(chunk)
        payload_chunk = chunk[max(payload_start - offset, 0) :]
        payload_hash.update(payload_chunk)
        if keep_payloads:
            payload_chunks.append(payload_chunk)
    if block_hash and expected_digest.rstrip("=") not in _digest_encodings(
        block_hash.digest()
    ):
        raise CorruptRecordError("bad_digest")
    payload = b"".join(payload_chunks) if keep_payloads else None
    return block_end + len(BLANK_LINE), WarcRecord(
        headers, block_end - payload_start, payload_hash.hexdigest(), payload
    )


def _expect_blank_line(source: ByteSource, offset: int, reason: str) -> None:
    actual = source.read(offset, len(BLANK_LINE))
    if actual != BLANK_LINE:
        raise CorruptRecordError(
            "truncated" if len(actual) < len(BLANK_LINE) else reason
        )


def _parse_headers(raw_header: bytes) -> dict[str, str]:
    unfolded = re.sub(r"\r\n[ \t]+", " ", raw_header.decode(errors="replace"))
    fields = [line.partition(":") for line in unfolded.split("\r\n")[1:]]
    names = [name.strip().lower() if colon else "" for name, colon, _ in fields]
    headers = {
        name: value.strip() for name, (_, _, value) in zip(names, fields, strict=True)
    }
    # A truncated header runs into the next record's header, which shows up as a duplicate WARC-Type field.
    well_formed = (
        "" not in headers
        and names.count("warc-type") == 1
        and "warc-record-id" in headers
    )
    if not well_formed or not re.fullmatch(
        "[0-9]{1,18}", headers.get("content-length", "")
    ):
        raise CorruptRecordError("bad_header")
    return headers


def _digest_encodings(digest: bytes) -> Iterator[str]:
    yield digest.hex()
    yield base64.b32encode(digest).decode().lower().rstrip("=")
