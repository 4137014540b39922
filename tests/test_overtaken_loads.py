"""Tests that a long-running load completes despite concurrent commits, without losing or duplicating keys or IDs."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial

import pytest
from skyledger.jobs.folders import ARCHIVE_CATALOG, sync_archive_folder
from skyledger.jobs.hourly import load_archive
from skyledger.schemas import TableSpec
from skyledger.session import run_concurrently
from skyledger.sources.table import Table
from tests.inputs import city
from tests.test_folder_sync import days
from tests.test_storage import NUMBERED

READINGS = TableSpec(
    "readings",
    {"id": "bigint", "day": "date", "writer": "string"},
    key=("day",),
    time_column="day",
    id_column="id",
)


@pytest.fixture
def readings(frame) -> Callable:
    return lambda writer, *dates: frame(
        "day date, writer string", [(day, writer) for day in dates]
    )


def test_concurrent_loads_insert_each_key_once_and_preserve_id_order(
    spark, frame, tmp_path
):
    table = Table(spark, str(tmp_path), NUMBERED)
    batches = [
        frame("name string", [(f"{writer}2",), ("shared",), (f"{writer}1",)])
        for writer in "abcd"
    ]
    results = run_concurrently(
        spark,
        *[partial(table.pinned().append_new_keys, df, ["name"]) for df in batches],
    )
    ids = {row.name: row.id for row in table.read().collect()}
    assert sorted(result.count for result in results) == [2, 2, 2, 3]
    assert table.read().count() == len(set(ids.values())) == 9
    assert all(ids[f"{writer}1"] < ids[f"{writer}2"] for writer in "abcd")
