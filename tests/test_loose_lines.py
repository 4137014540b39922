"""Tests that lines in raw files keep stable IDs as folders grow. All files, including malformed ones, are synthetic."""

from __future__ import annotations

import gzip
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from skyledger.feeds.hourly_csv import extract_data_lines
from skyledger.jobs.hourly import merge_csv
from skyledger.jobs.review import review_quarantine
from skyledger.jobs.stations import load_dumps
from skyledger.schemas import SAVED_FILES
from skyledger.sources import files
from skyledger.sources.dataset import Dataset
from skyledger.sources.warehouse import Warehouse
from tests.inputs import SETTINGS
from tests.support import assert_rows

HEADER = "area,code,obs_time,temperature,feels_like\n"


def with_max_partition_bytes(spark: SparkSession, max_bytes: int) -> SparkSession:
    """Return a new session that splits or combines input files into partitions of up to `max_bytes`."""
    session = spark.newSession()
    for name, value in {
        "maxPartitionBytes": max_bytes,
        "openCostInBytes": 1,
        "minPartitionNum": 1,
    }.items():
        session.conf.set(f"spark.sql.files.{name}", str(value))
    return session


@pytest.fixture
def folder(tmp_path) -> Path:
    (tmp_path / "loose").mkdir()
    return tmp_path / "loose"


@pytest.mark.parametrize("task_bytes", [300, 1 << 20])
def test_line_numbers_are_independent_of_input_partitioning(spark, folder, task_bytes):
    for name, count in {"a": 3, "b": 200, "c": 0, "d": 7}.items():
        lines = (
            f"{name}甲{index}" * (index % 4) + "\r" * (index % 2) + "\n"
            for index in range(count)
        )
        (folder / f"{name}.csv").write_bytes((HEADER + "".join(lines)).encode())
    (folder / "e.csv.gz").write_bytes(gzip.compress(f"{HEADER}\npacked".encode()))
    expected = extract_data_lines(
        files.read_saved_files(spark, str(folder), "hourly_csv")
    ).collect()
    assert_rows(
        files.read_hourly_lines(
            with_max_partition_bytes(spark, task_bytes), str(folder)
        ),
        map(tuple, expected),
    )


def test_invalid_line_is_quarantined_once_as_file_and_folder_grow(
    spark, folder, tmp_path
):
    session = with_max_partition_bytes(spark, 1 << 20)
    warehouse = Warehouse(session, str(tmp_path / "warehouse"))
    counts = []
    for name, lines in (
        ("m.csv", "old\n"),
        ("a.csv", "sorts first\nand is longer\n"),
        ("m.csv", "old\nadded\n"),
    ):
        (folder / name).write_text(HEADER + lines)
        lines_df = files.read_hourly_lines(
            session, str(folder), warehouse.file_catalog("hourly_csv")
        )
        counts.append(merge_csv(lines_df, warehouse, SETTINGS).quarantined)
    assert counts == [1, 2, 1]
    expected = [(2, "old"), (3, "added"), (2, "sorts first"), (3, "and is longer")]
    assert_rows(warehouse.quarantined().select("position", "detail"), expected)


def test_file_rewritten_with_different_malformed_content_is_quarantined_again(
    spark, folder, warehouse
):
    counts = []
    for body in ("{cut", "{cut", "{cut elsewhere"):
        (folder / "dump.json").write_text(body)
        dumps_df = files.read_saved_files(
            spark, str(folder), "station_dump", warehouse.file_catalog("station_dump")
        )
        dataset = Dataset(spark, str(folder)).with_table(SAVED_FILES, dumps_df)
        counts.append(load_dumps(dataset, warehouse, SETTINGS).quarantined)
    assert counts == [1, 0, 1]
    assert_rows(
        warehouse.quarantined().select("detail"), [("{cut",), ("{cut elsewhere",)]
    )


def test_quarantine_review_reports_source_file_and_line(
    spark, folder, warehouse, frame
):
    (folder / "hours.csv").write_text(f"{HEADER}\n\nshort\n")
    (folder / "dump.jsonl").write_text("{}\n\n{cut\n")
    lines_df = files.read_hourly_lines(
        spark, f"{folder}/*.csv", warehouse.file_catalog("hourly_csv")
    )
    merge_csv(
        lines_df.union(
            frame("file_id bigint, line_no bigint, line string", [(1, 9, "x")])
        ),
        warehouse,
        SETTINGS,
    )
    dumps_df = files.read_saved_lines(
        spark,
        f"{folder}/*.jsonl",
        "station_dump",
        warehouse.file_catalog("station_dump"),
    )
    load_dumps(
        Dataset(spark, str(folder)).with_table(SAVED_FILES, dumps_df),
        warehouse,
        SETTINGS,
    )
    expected = [("hours.csv", 4, None), ("dump.jsonl", 3, None), (None, None, None)]
    assert_rows(
        review_quarantine(warehouse).select("path", "line", "standing"), expected
    )
