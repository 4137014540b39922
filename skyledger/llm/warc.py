"""Write web pages to deduplicated WARC archives, and read archives with recovery from corruption."""

from __future__ import annotations

import re
import string
import uuid
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, octet_length, sha2, struct

from skyledger.llm.batches import (
    SLICE_BYTES,
    Batches,
    map_batches,
    slice_batches_by_bytes,
)
from skyledger.llm.corpus import deduplicate_by_key
from skyledger.llm.files import (
    commit_manifest,
    create_file,
    repartition_file_tasks,
    open_file,
    qualify_path,
)
from skyledger.llm.warc_records import WarcRecord, gzip_record, scan_archive
from skyledger.operators.lookup import Lookup
from skyledger.session import checkpoint_as_table

HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Custom header; the WARC standard allows extension fields.
PAGE_ID_HEADER = "Page-ID"

# Maps each output column to the WARC header it is read from.
HEADER_COLUMNS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "refers_to_record": "warc-refers-to",
    "url": "warc-target-uri",
    "date": "warc-date",
}
_SCAN_COLUMN_TYPES = {
    "path": "string",
    "start": "long",
    "end": "long",
    "reason": "string",
    "page_id": "long",
    **dict.fromkeys(HEADER_COLUMNS, "string"),
    "payload": "binary",
    "payload_bytes": "long",
    "payload_digest": "string",
}


@dataclass(frozen=True)
class ArchiveContents:
    """Parsed archives. Every byte of each ``path`` falls in the ``[start, end)`` range of a record or a gap."""

    records: DataFrame
    # Quarantined byte ranges that could not be parsed, with the failure ``reason``.
    gaps: DataFrame


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    file_bytes: int = 128 << 20,
    compression_level: int = 3,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write a gzipped record for each ``(page_id, url, html)``; return each file's ``path``, ``size`` and ``records``.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the smallest id is written as
    a response record and the rest as revisit records. Null html is written as an empty payload, and large payloads
    are never split across records. A null or empty url becomes ``urn:page:<id>``, and characters that are invalid in
    a header are percent-encoded. Pages are deduplicated on ``page_id`` with ``deduplicate_by_key``. Other columns
    are ignored, and empty input produces no archives.
    """
    html = coalesce(col("html").cast("string"), lit("")).alias("html")
    pages = pages.select(col("page_id").cast("long"), col("url").cast("string"), html)
    hashed_pages = deduplicate_by_key(pages, "page_id", "html").withColumn(
        "digest", sha2("html", 256)
    )
    by_digest = hashed_pages.filter(octet_length("html") >= min_revisit_bytes).groupBy(
        "digest"
    )
    duplicates = by_digest.agg(
        F.min("page_id").alias("original"), count("*").alias("pages")
    ).filter("pages > 1")
    with_original = Lookup.of(duplicates.drop("pages"), "digest").join(
        hashed_pages, "page_id", "left"
    )
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    folder = qualify_path(pages.sparkSession, folder)
    options = {
        "folder": folder,
        "date": date,
        "file_bytes": file_bytes,
        "level": compression_level,
    }
    return commit_manifest(
        map_batches(
            with_original, _write, "path string, size long, records long", **options
        ),
        folder,
    )


def read_archives(files: DataFrame, keep_payloads: bool = True) -> ArchiveContents:
    """Stream each distinct WARC file in the ``path`` column, recovering valid records from corrupt files.

    Each record has the ``HEADER_COLUMNS``, a ``page_id`` if this library wrote it, ``payload_bytes``, the SHA-256
    ``payload_digest`` and, if ``keep_payloads`` is set, the ``payload``. Files and records have no size limit, but a
    retained payload must fit in memory. Null paths and empty files are skipped; a file that cannot be opened raises
    an error.
    """
    paths = repartition_file_tasks(files.select("path").dropna().distinct(), "path")
    schema = ", ".join(map(" ".join, _SCAN_COLUMN_TYPES.items()))
    scanned = map_batches(paths, _read, schema, keep_payloads=keep_payloads)
    scanned = checkpoint_as_table(scanned if keep_payloads else scanned.drop("payload"))
    gaps = scanned.filter("reason is not null").select("path", "start", "end", "reason")
    return ArchiveContents(scanned.filter("reason is null").drop("reason"), gaps)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Enrich each revisit record with the original's payload size, payload digest and page id (``refers_to``).

    All three are null if the original is not in ``records``. ``refers_to`` is null for all other record types.
    """
    is_revisit = col("record_type") == "revisit"
    revisits = records.filter(is_revisit).drop("payload_bytes", "payload_digest")
    non_revisits = records.filter(~is_revisit)
    metadata = struct(
        col("page_id").alias("refers_to"), "payload_bytes", "payload_digest"
    )
    originals = non_revisits.groupBy(col("record_id").alias("refers_to_record")).agg(
        F.min(metadata).alias("facts")
    )
    referenced = originals.join(
        revisits.select("refers_to_record").distinct(), "refers_to_record", "left_semi"
    )
    lookup = Lookup.of(
        referenced.select("refers_to_record", "facts.*"), "refers_to_record"
    )
    return non_revisits.unionByName(
        lookup.join(revisits, "record_id", "left"), allowMissingColumns=True
    )


def _write(
    batches: Batches, folder: str, date: str, file_bytes: int, level: int
) -> Batches:
    pages = chain.from_iterable(
        batch.to_pylist() for batch in slice_batches_by_bytes(batches, "html")
    )
    namespace = uuid.uuid5(uuid.NAMESPACE_URL, folder)
    for first_page in pages:
        (path, file), size, record_count = create_file(folder, ".warc.gz"), 0, 0
        with file:
            for page in chain([first_page], pages):
                size, record_count = (
                    size
                    + file.write(
                        gzip_record(*_build_record(page, namespace, date), level)
                    ),
                    record_count + 1,
                )
                if size >= file_bytes:
                    break
        yield pa.record_batch(
            {"path": [path], "size": [size], "records": [record_count]}
        )


def _build_record(
    page: dict, namespace: uuid.UUID, date: str
) -> tuple[dict[str, object], bytes]:
    """Build the WARC headers and content block for a page.

    Record ids are derived deterministically from page ids, so a revisit can reference a record in any file.
    """

    def make_record_id(page_id: int) -> str:
        return f"<{uuid.uuid5(namespace, str(page_id)).urn}>"

    payload = page["html"].encode()
    http_header = HTTP_HEADER_TEMPLATE.format(len(payload)).encode()
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": make_record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(
            page["url"] or f"urn:page:{page['page_id']}", safe=string.punctuation
        ),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        PAGE_ID_HEADER: page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if page["original"] in (None, page["page_id"]):
        return headers, http_header + payload
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": make_record_id(page["original"]),
    }
    return headers | revisit_headers, http_header


def _read(batches: Batches, keep_payloads: bool) -> Batches:
    schema = pa.schema(
        {
            name: dtype.replace("long", "int64")
            for name, dtype in _SCAN_COLUMN_TYPES.items()
        }
    )
    rows, buffered_bytes = [], 0
    for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
        with open_file(path) as file:
            for start, end, item in scan_archive(file, keep_payloads):
                fields = (
                    _extract_fields(item)
                    if isinstance(item, WarcRecord)
                    else {"reason": item}
                )
                rows.append({"path": path, "start": start, "end": end, **fields})
                buffered_bytes += sum(
                    len(value)
                    for value in rows[-1].values()
                    if isinstance(value, str | bytes)
                )
                if buffered_bytes >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _extract_fields(record: WarcRecord) -> dict[str, object]:
    id_match = re.fullmatch(
        "-?[0-9]{1,19}", record.headers.get(PAGE_ID_HEADER.lower(), "")
    )
    return {
        "page_id": (
            int(id_match[0])
            if id_match and -(1 << 63) <= int(id_match[0]) < 1 << 63
            else None
        ),
        **{
            column: record.headers.get(header)
            for column, header in HEADER_COLUMNS.items()
        },
        "payload": record.payload,
        "payload_bytes": record.payload_bytes,
        "payload_digest": record.payload_digest,
    }
