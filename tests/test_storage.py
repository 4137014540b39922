"""Tests for tables, ledgers, database connection settings and the checkpoint directory."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest
from skyledger.schemas import TableSpec
from skyledger.session import checkpoint_root, new_scratch_path
from skyledger.sources import filesystem
from skyledger.sources.database import Database
from skyledger.sources.ledger import Ledger, read_name_file
from skyledger.sources.table import Table
from tests.inputs import FEBRUARY, JANUARY, MARCH
from tests.support import assert_rows

DAYS = TableSpec(
    "days", {"day": "date", "value": "int"}, key=("day",), time_column="day"
)
NUMBERED = TableSpec(
    "numbered", {"id": "bigint", "name": "string"}, key=("name",), id_column="id"
)


def test_missing_table_reads_as_empty_with_schema(spark, tmp_path):
    df = Table(spark, str(tmp_path / "none"), DAYS).read()
    assert (df.dtypes, df.count()) == (list(DAYS.columns.items()), 0)


def test_appends_assign_increasing_ids_above_origin_ids(spark, frame, tmp_path):
    table = Table(
        spark,
        str(tmp_path / "a [copy] 表"),
        NUMBERED,
        origin=frame(NUMBERED.ddl, [(40, "a")]),
    )
    snapshot_df = table.read()
    assert (
        table.append(frame("name string", [("c",), ("b",)]), order=["name"]).count == 2
    )
    assert table.insert_absent(frame("name string", [("a",), ("b",)])).count == 0
    table.insert_absent(frame("name string", [("c",), ("d",)]))
    assert [
        row.name for row in table.read().dropDuplicates(["id"]).orderBy("id").collect()
    ] == list("abcd")
    assert_rows(table.appended().select("name"), [("b",), ("c",), ("d",)])
    assert_rows(snapshot_df, [(40, "a")])


def test_uncommitted_write_leaves_table_unchanged(spark, frame, tmp_path, monkeypatch):
    table = Table(spark, str(tmp_path), DAYS)
    table.append(frame(DAYS.ddl, [(JANUARY, 1)]))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(
            "skyledger.sources.filesystem.publish_text",
            Mock(side_effect=OSError("stopped")),
        )
        table.replace(frame(DAYS.ddl, [(FEBRUARY, 2)]))
    assert list(tmp_path.glob("*/year=2013/month=2/*.parquet"))
    table.append(frame(DAYS.ddl, [(MARCH, 3)]))
    assert_rows(table.read(), [(JANUARY, 1), (MARCH, 3)])


def test_read_at_prunes_files_by_time_range(spark, frame, tmp_path):
    table = Table(spark, str(tmp_path), DAYS)
    for days in ((1, 3), (4,), (2, 5)):
        table.append(frame(DAYS.ddl, [(MARCH.replace(day=day), day) for day in days]))
    df = table.read_at([MARCH.replace(day=4)])
    assert len(df.inputFiles()) == 2
    assert_rows(df.select("value"), [(4,)])


def test_upsert_rewrites_only_affected_month_partitions(spark, frame, tmp_path):
    february_2 = date(2013, 2, 2)
    table = Table(
        spark,
        str(tmp_path),
        DAYS,
        origin=frame(DAYS.ddl, [(JANUARY, 1), (FEBRUARY, 1)]),
    )
    table.append(frame(DAYS.ddl, [(february_2, 1), (MARCH, 1)]))
    assert table.upsert(frame(DAYS.ddl, [(FEBRUARY, None)]), [FEBRUARY]).count == 2
    table.append(frame(DAYS.ddl, [(date(2013, 2, 28), 5)]))
    february_rows = [(FEBRUARY, None), (february_2, 1), (date(2013, 2, 28), 5)]
    assert_rows(table.read([FEBRUARY]), february_rows)
    assert_rows(table.compact().rows, [(JANUARY, 1), *february_rows, (MARCH, 1)])
    table.replace(frame(DAYS.ddl, []))
    assert_rows(table.read(), [])


def test_append_is_idempotent_per_label(spark, frame, tmp_path):
    table = Table(spark, str(tmp_path), DAYS)
    df = frame(DAYS.ddl, [(JANUARY, 1)])
    assert [
        table.append(df, once=label).count for label in ("batch10", "batch1", "batch1")
    ] == [1, 1, 0]
    assert table.read().count() == 2


def test_ledger_stores_deduplicated_names_as_text(spark, frame, tmp_path):
    ledger = Ledger(spark, str(tmp_path / "ledger"))
    names = [("甲站",), (" 𠮷站 ",), ("two\r\nlines",), ("%0A",), ("",)]
    assert_rows(ledger.names(), [])
    assert ledger.add(frame("name string", names[:2] * 2)) == 2
    assert ledger.add(frame("name string", names)) == 3
    assert_rows(ledger.names(), names)
    lines = [
        line
        for path in tmp_path.rglob("*.txt")
        for line in path.read_text("utf-8").splitlines()
    ]
    assert sorted(lines) == ["", " 𠮷站 ", "%0A", "甲站"]


def test_read_name_file_handles_missing_file_and_duplicates(spark, tmp_path):
    path = tmp_path / "names.txt"
    assert_rows(read_name_file(spark, str(path)), [])
    path.write_bytes("甲站\r\n乙%25站\n甲站".encode())
    assert_rows(read_name_file(spark, str(path)), [("甲站",), ("乙%25站",)])


def test_jdbc_options_come_from_session_and_repr_hides_password():
    # The URL and password are dummy values.
    options = {"url": "jdbc:mysql://db.example/weather", "password": "made-up"}
    session = Mock(
        conf=Mock(
            getAll={
                f"spark.skyledger.jdbc.{name}": value for name, value in options.items()
            }
        )
    )
    database = Database.from_session(session)
    assert database.options == options and "made-up" not in repr(database)
    with pytest.raises(ValueError, match="url"):
        Database.from_session(Mock(conf=Mock(getAll={})))


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    assert Path(new_scratch_path(spark, "x").removeprefix("file:")).is_relative_to(
        checkpoint_dir
    )
    assert new_scratch_path(spark, "x") != new_scratch_path(spark, "x")


def _mock_session_without_checkpoint_dir(master: str) -> Mock:
    return Mock(
        sparkContext=Mock(master=master, getCheckpointDir=lambda: None),
        conf=Mock(get=lambda *_: None),
    )


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        checkpoint_root(_mock_session_without_checkpoint_dir("yarn"))


def test_local_session_creates_missing_checkpoint_dir():
    session = _mock_session_without_checkpoint_dir("local[2]")
    checkpoint_root(session)
    assert Path(*session.sparkContext.setCheckpointDir.call_args.args).is_dir()
