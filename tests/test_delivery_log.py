"""Tests for streams that discover files through a delivery log instead of directory listing."""

from __future__ import annotations

import os
from functools import partial
from unittest.mock import Mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyarrow import fs

from skyledger.cli import main
from skyledger.schemas import PLACE_REPLIES, TableSpec
from skyledger.session import run_concurrently
from skyledger.streaming import delivery_log, monitors
from skyledger.streaming.delivery_log import DeliveryLog, DeliveryReader
from skyledger.streaming.inbox import StreamInput
from tests.inputs import search, write_table
from tests.support import assert_rows

NUMBERS = TableSpec("numbers", {"number": "bigint", "note": "string"})
SCHEMA = pa.schema({"number": pa.int64(), "note": pa.string()})


def test_filesystem_calls_per_trigger_stay_constant_as_inbox_grows(
    spark, tmp_path, monkeypatch
):
    log = DeliveryLog(spark, str(tmp_path))
    reader = DeliveryReader(str(tmp_path), SCHEMA)
    call_counts = []
    offset = reader.initialOffset()
    for number in range(60):
        (tmp_path / str(number)).mkdir()
        pq.write_table(
            pa.table({"number": [number]}), tmp_path / str(number) / "rows.parquet"
        )
        log.announce(str(number))
        with monkeypatch.context() as patch:
            fs_spy = Mock(wraps=fs.LocalFileSystem())
            patch.setattr(
                delivery_log,
                "resolve",
                lambda uri, filesystem=fs_spy: (filesystem, uri),
            )
            (partition,) = reader.partitions(offset, offset := reader.latestOffset())
        listed_dirs = [
            selector.base_dir
            for (selector,), _ in fs_spy.get_file_info.call_args_list
            if hasattr(selector, "base_dir")
        ]
        assert listed_dirs == [f"{tmp_path}/{number}"] and len(partition.value) == 1
        call_counts.append(len(fs_spy.mock_calls))
    assert len(set(call_counts)) == 1


def test_running_stream_reads_late_files_once_announced(spark, tmp_path):
    inbox = StreamInput(
        spark,
        str(tmp_path / "收件 箱"),
        str(tmp_path / "progress"),
        "50 milliseconds",
        logged=True,
    )
    received = []
    log = DeliveryLog(spark, inbox.folder)
    log.deliver(spark.range(2).selectExpr("id as number", "'new' as note"))
    late_path = tmp_path / "收件 箱" / "1999-01-01" / "late.parquet"
    late_path.parent.mkdir()
    pq.write_table(
        pa.table({"extra": ["?"], "number": pa.array([7], pa.int16())}), late_path
    )
    os.utime(late_path, (0, 0))
    query = inbox.start(
        inbox.read(NUMBERS),
        lambda batch_df, _: received.extend(map(tuple, batch_df.collect())),
    )
    try:
        query.processAllAvailable()
        assert sorted(received) == [(0, "new"), (1, "new")]
        log.announce("1999-01-01/late.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    assert received[2:] == [(7, None)]


def test_large_file_is_partitioned_by_row_group(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(delivery_log, "BYTES_PER_TASK", 5000)
    pq.write_table(
        pa.table({"number": range(5000)}),
        tmp_path / "large.parquet",
        row_group_size=300,
    )
    DeliveryLog(spark, str(tmp_path)).announce("large.parquet")
    reader = DeliveryReader(str(tmp_path), SCHEMA)
    partitions = reader.partitions(reader.initialOffset(), reader.latestOffset())
    table = pa.Table.from_batches(
        batch for partition in partitions for batch in reader.read(partition)
    )
    assert len(partitions) > 3 and table["number"].to_pylist() == list(range(5000))


def test_large_delivery_is_read_in_bounded_partitions(spark, tmp_path):
    df = spark.range(3_000_000, numPartitions=1).selectExpr("xxhash64(id) as number")
    DeliveryLog(spark, str(tmp_path)).deliver(df)
    reader = DeliveryReader(str(tmp_path), SCHEMA)
    partitions = reader.partitions(reader.initialOffset(), reader.latestOffset())
    row_counts = [sum(map(len, reader.read(partition))) for partition in partitions]
    assert sum(row_counts) == 3_000_000 and max(row_counts) <= 1_200_000


def test_concurrent_announcements_get_unique_sequence_numbers(spark, tmp_path):
    (tmp_path / "inbox" / "files").mkdir(parents=True)
    log = DeliveryLog(spark, str(tmp_path / "inbox"))
    assert sorted(
        run_concurrently(spark, *[partial(log.announce, "files")] * 12)
    ) == list(range(1, 13))
    for path in ("absent", "../inbox", str(tmp_path)):
        with pytest.raises(FileNotFoundError):
            log.announce(path)


def test_cli_stream_reads_only_announced_files(land, warehouse, tmp_path):
    for name in "甲乙":
        write_table(
            tmp_path / "inbox" / f"{name}.parquet", PLACE_REPLIES, [search(f"{name}站")]
        )
    options = [
        "--data",
        land().root,
        "--warehouse",
        warehouse.root,
        "--inbox",
        str(tmp_path / "inbox"),
    ]
    main(["announce", "甲.parquet", *options])
    main(["stream", "search-outcomes", "--logged", *options])
    assert_rows(
        warehouse.table(monitors.SEARCH_OUTCOMES).read().select("keywords"), [("甲站",)]
    )


def test_restarted_stream_replays_failed_batch_and_continues(spark, tmp_path):
    inbox = StreamInput(
        spark, str(tmp_path / "inbox"), str(tmp_path / "progress"), logged=True
    )
    batches = []
    log = DeliveryLog(spark, inbox.folder)
    log.deliver(spark.range(1).toDF("number"))
    with pytest.raises(Exception, match="stopped"):
        inbox.start(
            inbox.read(NUMBERS), Mock(side_effect=OSError("stopped"))
        ).awaitTermination()
    log.deliver(spark.range(1, 2).toDF("number"))
    for _ in range(2):
        inbox.start(
            inbox.read(NUMBERS),
            lambda batch_df, batch_id: batches.append(
                (batch_id, batch_df.first().number)
            ),
        ).awaitTermination()
    assert batches == [(0, 0), (1, 1)]
