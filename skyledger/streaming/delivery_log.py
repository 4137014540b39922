"""A sequentially numbered log of deliveries to a directory, and a streaming source that reads it.

Spark's file source lists the whole directory on every trigger and tracks every file it has seen, so both costs grow
over time. Here, producers instead register new files under the next sequence number. The stream offset is a single
number, each trigger checks whether the next entry exists, and only the files in new entries are listed. Files become
visible once registered, regardless of their age or subdirectory, so partially written files are never read.
"""

from __future__ import annotations

import json
import sys
import uuid
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from pathlib import PurePosixPath

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger.schemas import SMALL_ROW_GROUPS
from skyledger.sources import filesystem
from skyledger.sources.folders import BYTES_PER_BATCH, ROWS_PER_BATCH, resolve

# Parquet can decompress to 10x its size or more, and a task feeding a stateful operator may have to sort all of it.
BYTES_PER_TASK = 8 << 20
# Estimated cost of opening a file, in bytes. Limits each task to a few dozen files.
OPENING_BYTES = BYTES_PER_TASK // 32

# A file URI and a byte range. A task reads the row groups that start within the range.
Split = tuple[str, int, int]

cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class DeliveryLog:
    """The delivery log of ``folder``. Supports any number of concurrent writers and streaming readers."""

    spark: SparkSession
    folder: str

    def deliver(self, rows: DataFrame) -> int:
        """Write rows as Parquet to a new directory under today's date, and register it in the log.

        Row groups are kept small because a file can only be split across tasks at row group boundaries.
        """
        path = f"{datetime.now(UTC):%Y-%m-%d}/{uuid.uuid4().hex}"
        rows.write.options(**SMALL_ROW_GROUPS).parquet(f"{self.folder}/{path}")
        return self.announce(path)

    def announce(self, *paths: str) -> int:
        """Register fully written Parquet files or directories, relative to ``folder``, and return the entry number."""
        folder = filesystem.qualified(self.spark, self.folder)
        for path in map(PurePosixPath, paths):
            if (
                path.is_absolute()
                or ".." in path.parts
                or not filesystem.exists(self.spark, f"{folder}/{path}")
            ):
                raise FileNotFoundError(f"{path} is not below {self.folder}")
        entry = json.dumps(
            {
                "paths": [str(PurePosixPath(path)) for path in paths],
                "id": uuid.uuid4().hex,
            }
        )
        number = find_latest_delivery(folder) + 1
        while not filesystem.publish_text(
            self.spark, _entry_path(folder, number), entry
        ):
            number += 1
        return number


def find_latest_delivery(folder: str, known: int = 0) -> int:
    """Return the latest entry number. Numbers are contiguous, so exponential search from ``known`` avoids a listing."""
    arrow_fs, base_path = resolve(folder)

    def is_missing(offset: int) -> bool:
        return not arrow_fs.get_file_info(
            _entry_path(base_path, known + offset)
        ).is_file

    upper_bound = 1
    while not is_missing(upper_bound):
        upper_bound *= 2
    return (
        known
        + bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_missing)
        - 1
    )


class DeliverySource(DataSource):
    """Streaming source that reads registered files with a declared schema. Missing columns are filled with nulls."""

    @classmethod
    def name(cls) -> str:
        return "skyledger_deliveries"

    def streamReader(self, schema: StructType) -> DeliveryReader:
        return DeliveryReader(self.options["path"], to_arrow_schema(schema))


class DeliveryReader(DataSourceStreamReader):
    """Plans each micro-batch from the log entries between two offsets. The files are read on the executors."""

    def __init__(self, folder: str, schema: pa.Schema):
        self._folder = folder
        self._schema = schema
        self._newest = 0

    def initialOffset(self) -> dict:
        return {"delivery": 0}

    def latestOffset(self) -> dict:
        self._newest = find_latest_delivery(self._folder, self._newest)
        return {"delivery": self._newest}

    def partitions(self, start: dict, end: dict) -> Sequence[InputPartition]:
        """Plan the input partitions, splitting large files and packing small ones together."""
        tasks, task_bytes = [[]], 0
        for number in range(start["delivery"] + 1, end["delivery"] + 1):
            for uri, start_byte, end_byte in self._splits(number):
                if task_bytes + end_byte - start_byte > BYTES_PER_TASK:
                    tasks.append([])
                    task_bytes = 0
                tasks[-1].append((uri, start_byte, end_byte))
                task_bytes += end_byte - start_byte + OPENING_BYTES
        return [InputPartition(splits) for splits in tasks]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        for uri, start_byte, end_byte in partition.value:
            arrow_fs, path = resolve(uri)
            with pq.ParquetFile(path, filesystem=arrow_fs) as file:
                for index in range(file.num_row_groups):
                    row_group = file.metadata.row_group(index)
                    if (
                        row_group.num_rows
                        and start_byte
                        <= row_group.column(0).data_page_offset
                        < end_byte
                    ):
                        batch_size = min(
                            BYTES_PER_BATCH
                            * row_group.num_rows
                            // row_group.total_byte_size
                            + 1,
                            ROWS_PER_BATCH,
                        )
                        yield from map(
                            self._declared,
                            file.iter_batches(batch_size, [index], use_threads=False),
                        )

    def _splits(self, number: int) -> Iterator[Split]:
        arrow_fs, base_path = resolve(self._folder)
        with arrow_fs.open_input_stream(_entry_path(base_path, number)) as stream:
            paths = json.loads(stream.read())["paths"]
        for path_info in arrow_fs.get_file_info(
            [f"{base_path}/{path}" for path in paths]
        ):
            selector = fs.FileSelector(path_info.path, recursive=True)
            for file in (
                [path_info] if path_info.is_file else arrow_fs.get_file_info(selector)
            ):
                is_hidden = any(
                    segment.startswith(("_", "."))
                    for segment in file.path.removeprefix(path_info.path).split("/")
                )
                if file.is_file and not is_hidden:
                    uri = self._folder + file.path.removeprefix(base_path)
                    for start_byte in range(0, file.size, BYTES_PER_TASK):
                        yield uri, start_byte, min(
                            start_byte + BYTES_PER_TASK, file.size
                        )

    def _declared(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        columns = (
            batch[name] if name in batch.schema.names else pa.nulls(len(batch))
            for name in self._schema.names
        )
        return pa.record_batch(list(columns), self._schema.names).cast(self._schema)


def _entry_path(folder: str, number: int) -> str:
    return f"{folder}/_deliveries/{number}.json"
