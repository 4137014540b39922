"""Parquet tables sorted by a binary column, which tasks merge directly from storage without a shuffle.

Alongside its ``rows``, each table stores fence pointers in ``fences``: the min and max key of each small row group.
A task processing a key range of one table uses them to read only the overlapping row groups of the other tables.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.dataset as ds
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from skyledger.llm.batches import Batches, map_batches
from skyledger.llm.files import TASKS_PER_CORE, list_files, open_file, qualify_path
from skyledger.sources.filesystem import literal
from skyledger.sources.folders import flat_map_rows, resolve

ROW_GROUP_ROWS = 4096
ROW_GROUPS_PER_TASK = 256
FILES_PER_FENCE_FILE = 1000
OPEN_FILES = 32

_FENCES = "path string, number int, first binary, last binary"


@dataclass(frozen=True)
class SortedTable:
    """A table in ``folder`` with the given ``schema``, sorted by its first column."""

    spark: SparkSession
    folder: str
    schema: str

    def write(self, rows: DataFrame) -> SortedTable:
        """Write ``rows`` and their fence pointers. The rows must already be sorted within and across partitions."""
        options = {
            "parquet.block.row.count.limit": ROW_GROUP_ROWS,
            "parquet.statistics.truncate.length": 2**31 - 1,
        }
        rows.write.options(**options).parquet(f"{self.folder}/rows", compression="zstd")
        files = list_files(self.spark, f"{self.folder}/rows", "*.parquet")
        fences = flat_map_rows(
            files.coalesce(1 + len(files.inputFiles()) // FILES_PER_FENCE_FILE),
            _fences,
            _FENCES,
        )
        fences.write.options(**options).parquet(f"{self.folder}/fences")
        return self

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            literal(f"{self.folder}/rows")
        )

    def stretches(self) -> DataFrame:
        """Return the ``path`` and ``number`` of each row group, range-partitioned evenly in sort order."""
        fences = (
            self.spark.read.schema(_FENCES)
            .parquet(literal(f"{self.folder}/fences"))
            .select("path", "number")
        )
        num_row_groups = fences.count()
        num_cores = self.spark.sparkContext.defaultParallelism
        num_partitions = max(
            min(num_row_groups, TASKS_PER_CORE * num_cores),
            num_row_groups // ROW_GROUPS_PER_TASK,
            1,
        )
        return fences.repartitionByRange(num_partitions, "path", "number")

    @property
    def task_path(self) -> str:
        return qualify_path(self.spark, self.folder)


def scan_by_prefix(tables: Sequence[SortedTable], prefixes: DataFrame) -> DataFrame:
    """Return the rows whose key starts with a value in the single-column DataFrame ``prefixes``.

    The matching row groups are distributed across all tasks.
    """
    num_cores = prefixes.sparkSession.sparkContext.defaultParallelism
    folders = [table.task_path for table in tables]
    partitioned_prefixes = (
        prefixes.toDF("prefix")
        .distinct()
        .repartition(num_cores)
        .sortWithinPartitions("prefix")
    )
    row_groups = map_batches(
        partitioned_prefixes,
        _locate_row_groups,
        "path string, number long, prefixes array<binary>",
        folders=folders,
    )
    return map_batches(
        row_groups.repartition(num_cores).sortWithinPartitions("path"),
        _read_row_groups,
        tables[0].schema,
    )


class SortedTableReader:
    """Executor-side reader for sorted tables, each identified by its ``task_path``."""

    def __init__(self, folders: Sequence[str]):
        fence_locations = (resolve(f"{folder}/fences") for folder in folders)
        self._fences = [
            ds.dataset(location, filesystem=filesystem)
            for filesystem, location in fence_locations
        ]
        self._open = lru_cache(OPEN_FILES)(lambda path: pq.ParquetFile(open_file(path)))

    def row_group(self, path: str, number: int) -> pa.Table:
        return self._open(path).read_row_group(number, use_threads=False)

    def merge(self, prefixes: pa.Array, max_rows: int) -> tuple[pa.Table, np.ndarray]:
        """Merge the rows of all tables whose key starts with one of ``prefixes``, in key order.

        The prefixes must be ascending and of equal length, and at least one must occur in the tables. The added
        ``prefix`` column holds the index of each row's prefix. Prefixes with more than ``max_rows`` rows are
        excluded and flagged in the returned mask.
        """
        prefix_list = prefixes.to_pylist()
        counts = np.zeros(len(prefixes), np.int64)
        sorted_runs = []
        for fence, prefix_slice in self.overlapping(prefix_list):
            if (counts[prefix_slice] <= max_rows).any():
                rows = self.row_group(fence["path"], fence["number"])
                prefix_indices = pc.index_in(
                    pc.binary_slice(rows[0], 0, len(prefix_list[0])),
                    prefixes[prefix_slice],
                )
                rows = rows.append_column(
                    "prefix", pc.add(prefix_indices, prefix_slice.start)
                ).filter(prefix_indices.is_valid())
                counts += np.bincount(rows["prefix"], minlength=len(counts))
                sorted_runs.append(
                    rows.filter(counts[rows["prefix"].to_numpy()] <= max_rows)
                )
        merged = pa.concat_tables(sorted_runs, promote_options="default")
        return (
            merged.filter(counts[merged["prefix"].to_numpy()] <= max_rows).sort_by(
                merged.schema[0].name
            ),
            counts > max_rows,
        )

    def overlapping(self, prefixes: list[bytes]) -> Iterator[tuple[dict, slice]]:
        """Yield the fence of each row group that may contain any of ``prefixes``, with the slice it may contain.

        The prefixes must be ascending and of equal length.
        """
        prefix_length = len(prefixes[0])
        # 0xFF never occurs in UTF-8 text, so prefix + 0xFF is an upper bound for all keys with that prefix.
        range_filter = (pc.field("last") >= prefixes[0]) & (
            pc.field("first") < prefixes[-1] + b"\xff"
        )
        for fences in self._fences:
            for batch in fences.to_batches(filter=range_filter, use_threads=False):
                for fence in batch.to_pylist():
                    min_prefix = fence["first"][:prefix_length]
                    max_prefix = fence["last"][:prefix_length]
                    prefix_slice = slice(
                        bisect_left(prefixes, min_prefix),
                        bisect_right(prefixes, max_prefix),
                    )
                    if prefix_slice.start < prefix_slice.stop:
                        yield fence, prefix_slice


def _locate_row_groups(batches: Batches, folders: list[str]) -> Batches:
    for prefixes in (batch["prefix"].to_pylist() for batch in filter(len, batches)):
        for fence, prefix_slice in SortedTableReader(folders).overlapping(prefixes):
            row_group = {
                "path": fence["path"],
                "number": fence["number"],
                "prefixes": prefixes[prefix_slice],
            }
            yield pa.RecordBatch.from_pylist([row_group])


def _read_row_groups(batches: Batches) -> Batches:
    reader = SortedTableReader([])
    for row_group in chain.from_iterable(batch.to_pylist() for batch in batches):
        rows = reader.row_group(row_group["path"], row_group["number"])
        prefixes = row_group["prefixes"]
        yield from rows.filter(
            pc.is_in(pc.binary_slice(rows[0], 0, len(prefixes[0])), pa.array(prefixes))
        ).to_batches()


def _fences(file: dict) -> Iterator[dict]:
    with open_file(file["path"]) as stream:
        footer = pq.read_metadata(stream)
    for number in range(footer.num_row_groups):
        stats = footer.row_group(number).column(0).statistics
        yield {
            "path": file["path"],
            "number": number,
            "first": stats.min,
            "last": stats.max,
        }
