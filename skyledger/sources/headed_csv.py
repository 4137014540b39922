"""Read multiline CSV files in parallel, matching columns by header name and preserving record order.

Spark's reader parses each multiline file in a single task and applies one file's header to all files. Here each file
is divided into line-aligned blocks. A block starts either at a record boundary or inside a quoted field, so tasks
compute its final quote state for both cases. A prefix scan over those states finds the actual record boundaries,
and tasks then parse the splits between them.
"""

from __future__ import annotations

import codecs
import csv
import io
import re
import sys
from collections.abc import Iterator, Sequence
from itertools import islice, pairwise

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_except, lit, size

from skyledger.operators.numbering import with_row_numbers
from skyledger.session import checkpoint
from skyledger.sources.folders import (
    blocks,
    repartition_by_size,
    flat_map_rows,
    open_file,
)

MAX_BLOCK_BYTES = 16 << 20
# Offset between the record positions (``place``) of consecutive files.
_FILE_POSITION_STRIDE = 2**40

# A quote opens a quoted field only at the start of the field. Inside one, a doubled quote is an escaped quote.
_FIELD_PATTERN = rb'(?:"(?:[^"]++|"")*+"|(?!"))[^,\r\n]*+'
_CLOSED_FIELDS_PATTERN = re.compile(
    _FIELD_PATTERN + rb"(?:[,\r\n]" + _FIELD_PATTERN + rb")*+"
)
_RECORD_PATTERN = re.compile(_FIELD_PATTERN + rb"(?:," + _FIELD_PATTERN + rb")*+[\r\n]")

_FILE_SCHEMA = "number bigint, uri string, size bigint, header array<string>"
_BLOCK_SCHEMA = f"{_FILE_SCHEMA}, block bigint, first_record array<bigint>, ends_quoted array<boolean>"

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class MissingColumnError(ValueError):
    """Raised when a file's header is missing a required column."""


def read_csv_by_header(
    spark: SparkSession,
    path: str,
    required: Sequence[str],
    optional: Sequence[str] = (),
) -> DataFrame:
    """Read the named columns from a UTF-8 file, directory or glob, as strings with lowercase column names.

    Columns are matched against each file's own header, ignoring order and case. ``place`` orders records by file name,
    then position. Empty fields and missing ``optional`` columns are null, blank lines are skipped, and nothing is
    trimmed. Raises ``MissingColumnError`` eagerly if a file lacks a ``required`` column, or no file has a header.
    """
    listing = spark.read.load(path, "binaryFile").selectExpr(
        "path as uri", "length as size"
    )
    files = checkpoint(
        flat_map_rows(
            with_row_numbers(listing, "number", "uri"), _read_header, _FILE_SCHEMA
        )
    )
    required_names = lit([name.lower() for name in required])
    if (
        invalid_file := files.filter(size(array_except(required_names, "header")) > 0)
        .orderBy("number")
        .first()
    ):
        missing_columns = [
            name for name in required if name.lower() not in invalid_file.header
        ]
        raise MissingColumnError(
            f"{invalid_file.uri} has no column {' or '.join(missing_columns)}"
        )
    if files.isEmpty():
        raise MissingColumnError(f"{path} has no header")

    split_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    byte_ranges = blocks(files, min(split_bytes, MAX_BLOCK_BYTES))
    scanned_blocks = flat_map_rows(
        repartition_by_size(byte_ranges, "end - start", "number", "block"),
        _scan_block_boundaries,
        _BLOCK_SCHEMA,
    )
    splits = checkpoint(
        scanned_blocks.groupBy("number").applyInArrow(
            _plan_splits, f"{_FILE_SCHEMA}, start bigint, end bigint"
        )
    )
    column_names = [name.lower() for name in (*required, *optional)]
    schema = ", ".join(["place bigint", *(f"`{name}` string" for name in column_names)])
    return flat_map_rows(
        repartition_by_size(splits, "end - start", "number", "start"),
        lambda split: _parse_split(split, column_names),
        schema,
    )


def _iter_records(text: io.TextIOBase) -> Iterator[list[str]]:
    csv.field_size_limit(2**31 - 1)
    return filter(None, csv.reader(text))


def _read_header(file: dict) -> Iterator[dict]:
    with io.TextIOWrapper(open_file(file["uri"]), "utf-8-sig", newline="") as text:
        yield {
            **file,
            "header": [name.lower() for name in next(_iter_records(text), [])],
        }


def _find_line_start(stream: io.BufferedReader, offset: int) -> int:
    """Return the byte offset of the first line that starts at or after ``offset``."""
    stream.seek(max(offset - 1, 0))
    if not offset:
        return len(codecs.BOM_UTF8) * (
            stream.read(len(codecs.BOM_UTF8)) == codecs.BOM_UTF8
        )
    return offset - 1 + len(stream.readline())


def _scan_block_boundaries(block: dict) -> Iterator[dict]:
    """Find a block's first record offset and final quote state, for both initial states: unquoted and quoted."""
    with open_file(block["uri"]) as stream:
        start = _find_line_start(stream, block["start"])
        end = _find_line_start(stream, block["end"])
        stream.seek(start)
        content = stream.read(end - start)
    rest_of_record = _RECORD_PATTERN.match(b'"' + content)
    yield {
        **block,
        "first_record": [start, rest_of_record and start + rest_of_record.end() - 1],
        "ends_quoted": [
            not _CLOSED_FIELDS_PATTERN.fullmatch(prefix + content)
            for prefix in (b"", b'"')
        ],
    }


def _plan_splits(surveyed: pa.Table) -> pa.Table:
    """Propagate the quote state through one file's blocks, and split the file at each block's first record."""
    boundaries = {surveyed["size"][0].as_py()}
    in_quotes = False
    for block in (
        surveyed.sort_by("block").select(["first_record", "ends_quoted"]).to_pylist()
    ):
        boundaries.add(block["first_record"][in_quotes])
        in_quotes = block["ends_quoted"][in_quotes]
    starts, ends = zip(*pairwise(sorted(boundaries - {None})), strict=True)
    file_metadata = surveyed.select(["number", "uri", "size", "header"]).take(
        [0] * len(starts)
    )
    return file_metadata.append_column("start", [starts]).append_column("end", [ends])


def _parse_split(split: dict, column_names: list[str]) -> Iterator[dict]:
    with open_file(split["uri"]) as stream:
        header_start = _find_line_start(stream, 0)
        stream.seek(header_start)
        while stream.read(1) in (b"\r", b"\n"):
            header_start += 1
        stream.seek(split["start"])
        text = io.StringIO(
            stream.read(split["end"] - split["start"]).decode(), newline=""
        )
    has_header = split["start"] <= header_start < split["end"]
    column_indexes = {
        name: split["header"].index(name)
        for name in column_names
        if name in split["header"]
    }
    # A split has fewer records than bytes, so its positions never overlap those of the next split.
    first_position = split["number"] * _FILE_POSITION_STRIDE + split["start"]
    for position, fields in enumerate(
        islice(_iter_records(text), has_header, None), first_position
    ):
        yield {"place": position} | {
            name: fields[index] or None
            for name, index in column_indexes.items()
            if index < len(fields)
        }
