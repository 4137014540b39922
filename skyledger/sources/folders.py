"""List directories and read selected files on executors, for any file system that pyarrow supports.

Spark's built-in readers list files on the driver, skip empty files and cannot use a join to select which files to
open. Here the listing is a DataFrame, so it can be compared with a table before any file content is read.
"""

from __future__ import annotations

import io
import re
import sys
from collections.abc import Callable, Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, least, lit, substr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger.session import limit_arrow_batches
from skyledger.sources import filesystem

# Maps Hadoop URI schemes to their pyarrow equivalents.
SCHEME_ALIASES = {"s3a": "s3", "s3n": "s3"}
# Target file and byte counts per task, and the row and byte counts at which an output batch is flushed.
FILES_PER_TASK, BYTES_PER_TASK = 2000, 128 << 20
ROWS_PER_BATCH, BYTES_PER_BATCH = 10_000, 8 << 20

_LISTING_SCHEMA = "uri string, size bigint, modified bigint, is_folder boolean"

# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def list_subfolder_files(spark: SparkSession, root: str) -> DataFrame:
    """List the files at ``<root>/<folder>/<name>``, including empty ones, scanning the subfolders in parallel.

    Each row has the file's ``uri``, ``path`` relative to the root, ``size`` and ``modified`` time in nanoseconds.
    """
    if not filesystem.exists(spark, root):
        raise FileNotFoundError(f"there is no folder {root}")
    root = filesystem.qualified(spark, root).rstrip("/")
    root_df = spark.range(1, numPartitions=1).select(lit(root).alias("uri"))
    subfolders = flat_map_rows(root_df, _list_entries, _LISTING_SCHEMA).where(
        "is_folder"
    )
    entries = flat_map_rows(
        subfolders.repartition(spark.sparkContext.defaultParallelism, "uri"),
        _list_entries,
        _LISTING_SCHEMA,
    )
    relative_path = substr("uri", lit(len(root) + 2)).alias("path")
    return entries.where("not is_folder").select(
        "uri", relative_path, "size", "modified"
    )


def read_contents(files: DataFrame) -> DataFrame:
    """Add each file's ``content`` to materialized rows with a ``uri`` and a ``size``. Missing files are dropped."""
    schema = StructType([*files.schema]).add("content", "binary")
    return flat_map_rows(
        repartition_by_size(files, "size", "uri"), _read_file_content, schema
    )


def read_blocks(files: DataFrame, block_bytes: int) -> DataFrame:
    """Read files like ``read_contents``, but with one row per byte range from ``blocks``."""
    byte_ranges = blocks(files, block_bytes)
    schema = StructType([*byte_ranges.schema]).add("content", "binary")
    return flat_map_rows(
        repartition_by_size(byte_ranges, "end - start", "uri", "block"),
        _read_byte_range,
        schema,
    )


def blocks(files: DataFrame, block_bytes: int) -> DataFrame:
    """Split each file by its ``size`` into byte ranges from ``start`` to ``end``, with a zero-based ``block`` index."""
    indexed_blocks = files.selectExpr(
        "*", f"explode(sequence(0L, greatest(size - 1, 0) div {block_bytes})) as block"
    )
    start = col("block") * block_bytes
    return indexed_blocks.withColumns(
        {"start": start, "end": least(start + block_bytes, "size")}
    )


def repartition_by_size(df: DataFrame, size_expr: str, *keys: str) -> DataFrame:
    """Repartition file rows by ``keys``, sizing partitions by row count and bytes to read (the SQL ``size_expr``)."""
    row_count, total_bytes = df.selectExpr(
        "count(*)", f"zeroifnull(sum({size_expr}))"
    ).first()
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        max(
            min(row_count, parallelism),
            row_count // FILES_PER_TASK,
            total_bytes // BYTES_PER_TASK,
            1,
        ),
        *keys,
    )


def flat_map_rows(
    df: DataFrame, func: Callable[[dict], Iterable[dict]], schema: str | StructType
) -> DataFrame:
    """Apply ``func`` to each row, which describes a file operation, and emit the rows it yields in bounded Arrow batches."""
    limit_arrow_batches(df.sparkSession)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for result in (
            result
            for batch in batches
            for row in batch.to_pylist()
            for result in func(row)
        ):
            buffer.append(result)
            buffered_bytes += len(result.get("content", b""))
            if len(buffer) >= ROWS_PER_BATCH or buffered_bytes >= BYTES_PER_BATCH:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(map_batches, schema)


def resolve(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to a pyarrow file system and a path within it."""
    scheme, authority, location = re.fullmatch(
        r"(?:([a-z][a-z0-9]*):(//[^/]*)?)?(.*)", uri, re.DOTALL
    ).groups("")
    if scheme in ("", "file"):
        return fs.LocalFileSystem(), location
    return fs.FileSystem.from_uri(
        f"{SCHEME_ALIASES.get(scheme, scheme)}:{authority or '//'}{quote(location)}"
    )


def open_file(uri: str) -> io.BufferedReader:
    """Open a file for random-access reads."""
    file_system, location = resolve(uri)
    return io.BufferedReader(file_system.open_input_file(location))


def _list_entries(folder: dict) -> Iterator[dict]:
    file_system, location = resolve(folder["uri"])
    for entry in file_system.get_file_info(
        fs.FileSelector(location, allow_not_found=True)
    ):
        uri = f"{folder['uri']}/{entry.base_name}"
        is_folder = entry.type == fs.FileType.Directory
        if is_folder or entry.is_file:
            yield {
                "uri": uri,
                "size": entry.size,
                "modified": entry.mtime_ns,
                "is_folder": is_folder,
            }


def _read_file_content(file: dict) -> Iterator[dict]:
    try:
        with open_file(file["uri"]) as stream:
            content = stream.read()
    except FileNotFoundError:
        return
    yield {**file, "content": content}


def _read_byte_range(block: dict) -> Iterator[dict]:
    with open_file(block["uri"]) as stream:
        stream.seek(block["start"])
        yield {**block, "content": stream.read(block["end"] - block["start"])}
