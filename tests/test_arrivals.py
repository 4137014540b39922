"""Tests that incremental jobs read only unprocessed landed files. All files and corruption are synthetic."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from skyledger.jobs import raw
from skyledger.jobs.arrivals import new_arrivals
from skyledger.jobs.hourly import ingest_new_polls
from skyledger.jobs.refresh import refresh
from skyledger.operators import sieves
from skyledger.schemas import (
    ARCHIVE_FILES,
    CITY_CATALOG,
    CURRENT_REPLIES,
    NAME_LISTS,
    PLACE_REPLIES,
    SAVED_FILES,
    WEB_PAGES,
    TableSpec,
)
from skyledger.sources.dataset import Dataset
from tests.inputs import (
    FEBRUARY,
    JANUARY,
    SETTINGS,
    archive_file,
    candidate,
    listed,
    node,
    poll,
    saved_file,
    write_table,
)
from tests.support import assert_rows


@pytest.fixture
def landed(spark, tmp_path) -> Dataset:
    return Dataset(spark, str(tmp_path / "落地 1%"))


def write_landed_file(landed: Dataset, spec: TableSpec, name: str, *rows: dict) -> Path:
    path = Path(landed.path(spec), f"{name}.parquet")
    write_table(path, spec, rows)
    return path


def corrupt_file(path: Path) -> None:
    """Overwrite a file with garbage, preserving its size and modification time."""
    original_stat = path.stat()
    path.write_bytes(b"?" * original_stat.st_size)
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def test_file_is_pending_until_run_succeeds_and_again_when_modified(
    landed, warehouse, monkeypatch
):
    def consume_new_file_ids() -> set[int]:
        with new_arrivals("job", landed, warehouse, SAVED_FILES) as arrivals:
            return {row.file_id for row in arrivals.table(SAVED_FILES).collect()}

    first_path = write_landed_file(landed, SAVED_FILES, "m", {"file_id": 1})
    with pytest.raises(OSError, match="stopped"), new_arrivals(
        "job", landed, warehouse, SAVED_FILES
    ):
        raise OSError("stopped")
    assert consume_new_file_ids() == {1}
    corrupt_file(first_path)
    write_landed_file(landed, SAVED_FILES, "a", {"file_id": 2})
    assert consume_new_file_ids() == {2}

    monkeypatch.setattr(sieves, "MOST_VALUES", 1)
    write_landed_file(landed, SAVED_FILES, "m", {"file_id": 1}, {"file_id": 3})
    write_landed_file(landed, SAVED_FILES, "z", {"file_id": 4})
    assert consume_new_file_ids() == {1, 3, 4}


def test_overridden_table_is_passed_through_unfiltered(landed, warehouse, frame):
    override_df = frame(SAVED_FILES.ddl, [(1, "area_tree", "[]")])
    for _ in range(2):
        with new_arrivals(
            "job", landed.with_table(SAVED_FILES, override_df), warehouse, SAVED_FILES
        ) as arrivals:
            assert arrivals.table(SAVED_FILES) is override_df


def test_each_refresh_job_reads_shared_file_once(landed, warehouse):
    rows = [
        saved_file("area_tree", [node("1", "甲省", 1)]),
        saved_file("station_dump", {"甲": [candidate("甲站")]}),
    ]
    path = write_landed_file(landed, SAVED_FILES, "first", *rows)
    jobs = ["area_tree_load", "station_dump_load"]
    assert [load.appended for load in refresh(landed, warehouse, SETTINGS, jobs)] == [
        1,
        1,
    ]
    corrupt_file(path)
    assert [
        (load.appended, load.rows_after)
        for load in refresh(landed, warehouse, SETTINGS, jobs)
    ] == [(0, 1)] * 2


def test_old_polls_are_reprocessed_only_for_newly_tracked_city(landed, warehouse):
    write_landed_file(
        landed,
        CITY_CATALOG,
        "all",
        *({"location_id": name, "location_name_zh": name} for name in "甲乙"),
    )
    path = write_landed_file(
        landed,
        CURRENT_REPLIES,
        "noon",
        *(poll(name, "2013-03-10T12:00+08:00") for name in "甲乙"),
    )
    for tracked_areas, expected_area in (("甲", "甲"), ("甲乙", "乙")):
        write_landed_file(
            landed, NAME_LISTS, "all", *listed("current_areas", *tracked_areas)
        )
        assert_rows(
            ingest_new_polls(landed, warehouse, SETTINGS).rows.select("area"),
            [(expected_area,)],
        )
    corrupt_file(path)
    write_landed_file(landed, NAME_LISTS, "all", *listed("current_areas", *"乙甲乙"))
    assert ingest_new_polls(landed, warehouse, SETTINGS).inserted == 0


def test_raw_archive_and_quarantine_process_only_new_files(landed, warehouse):
    for spec in (WEB_PAGES, CURRENT_REPLIES, PLACE_REPLIES):
        write_landed_file(landed, spec, "empty")
    for first_id, month in ((1, FEBRUARY), (3, JANUARY)):
        files = [
            archive_file("甲", month, file_id=first_id),
            archive_file("乙", month, file_id=first_id + 1, body="{"),
        ]
        path = write_landed_file(landed, ARCHIVE_FILES, str(month), *files)
        assert raw.store_new_payloads(landed, warehouse, SETTINGS) == [month]
        assert_rows(
            raw.quarantine_new_failures(landed, warehouse).rows.select("record_id"),
            [(first_id + 1,)],
        )
        corrupt_file(path)
    assert raw.store_new_payloads(landed, warehouse, SETTINGS) == []
    assert raw.quarantine_new_failures(landed, warehouse).count == 0
    assert_rows(warehouse.table(raw.RAW_ARCHIVE).read().select("file_id"), [(1,), (3,)])
