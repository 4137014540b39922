"""Tests that reruns are incremental and that loads retry on concurrent writes. Data corruption is simulated."""

from __future__ import annotations

import os
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from skyledger.jobs import daily, hourly, raw
from skyledger.schemas import ARCHIVE_FILES, AREAS, WEATHER_DAILY, WEATHER_HOURLY
from skyledger.sources.dataset import Dataset
from skyledger.sources.files import HOURLY_CSV
from skyledger.sources.table import Table
from tests.inputs import (
    FEBRUARY,
    MARCH,
    SETTINGS,
    archive_file,
    city,
    daily_page,
    index_page,
    listed,
    observation,
    poll,
    write_table,
)
from tests.support import assert_rows

NOON = datetime(2013, 3, 10, 12)


@pytest.fixture
def parsed_by(monkeypatch):
    """Return a helper that spies on a job's parser and records the input row IDs of each call."""

    def spy_on_parser(job, parser_name: str, id_column: str) -> list[set[int]]:
        original_parser = getattr(job, parser_name)
        calls = []

        def wrapper(df: DataFrame, *args) -> DataFrame:
            calls.append({row[id_column] for row in df.select(id_column).collect()})
            return original_parser(df, *args)

        monkeypatch.setattr(job, parser_name, wrapper)
        return calls

    return spy_on_parser


def test_archive_file_is_reparsed_only_when_its_city_code_resolves(
    land, copy_of, parsed_by
):
    files = [archive_file(name, MARCH, observation(NOON), {}) for name in "甲乙"] + [
        archive_file("甲", MARCH, body="{")
    ]
    landed = land(archive_files=files, areas=[city("1", "甲市")])
    warehouse = copy_of(landed)
    parsed_ids = parsed_by(hourly, "archive_records", "file_id")
    runs = [hourly.load_archive(landed, warehouse, SETTINGS) for _ in range(2)]
    warehouse.table(AREAS).append(land(areas=[city("2", "乙市")]).table(AREAS))
    runs += [hourly.load_archive(landed, warehouse, SETTINGS) for _ in range(2)]
    assert parsed_ids == [{1, 2, 3}, set(), {2}, set()]
    assert [(run.inserted, run.quarantined) for run in runs] == [
        (1, 3),
        (0, 0),
        (1, 1),
        (0, 0),
    ]


def _corrupt_body_column(path: Path) -> None:
    """Corrupt the `body` column chunk while preserving the file's size and modification time."""
    chunk = (
        pq.read_metadata(path)
        .row_group(0)
        .column(list(ARCHIVE_FILES.columns).index("body"))
    )
    original_stat = path.stat()
    with path.open("r+b") as file:
        file.seek(chunk.dictionary_page_offset)
        file.write(b"\xff" * chunk.total_compressed_size)
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def test_rerun_reads_bodies_only_from_new_and_changed_files(
    spark, land, copy_of, tmp_path
):
    warehouse = copy_of(land(areas=[city("1", "甲市")]))
    landed = Dataset(spark, str(tmp_path))

    def load_then_corrupt(file_id: int, hour: int) -> int:
        path = Path(landed.path(ARCHIVE_FILES), f"{file_id}.parquet")
        file = archive_file(
            "甲", MARCH, observation(NOON.replace(hour=hour)), file_id=file_id
        )
        write_table(path, ARCHIVE_FILES, [file])
        inserted = hourly.load_archive(landed, warehouse, SETTINGS).inserted
        _corrupt_body_column(path)
        return inserted

    assert [
        load_then_corrupt(1, 12),
        load_then_corrupt(2, 13),
        load_then_corrupt(1, 14),
    ] == [1, 1, 1]
    assert hourly.load_archive(landed, warehouse, SETTINGS).inserted == 0
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        landed.table(ARCHIVE_FILES).collect()


def test_csv_append_does_not_read_existing_parts(land, copy_of):
    names = ["甲", "None", "丙"]
    warehouse = copy_of(land(areas=[city(name, f"{name}市") for name in names]))
    files = [archive_file(name, MARCH, observation(NOON)) for name in names]
    inserted = []
    for file_count in (1, 2, 3, 3):
        inserted.append(
            hourly.append_archive_to_csv(
                land(archive_files=files[:file_count]), warehouse, SETTINGS
            ).inserted
        )
        for part in Path(warehouse.root).rglob("*.csv"):
            part.write_bytes(b"fails its checksum")
    assert inserted == [1, 1, 1, 0]
    assert_rows(warehouse.table(HOURLY_CSV).indexed(), [(name,) for name in names])


def test_csv_append_builds_missing_index(frame, warehouse):
    csv_table = warehouse.table(HOURLY_CSV)
    first_df, second_df = (
        frame(HOURLY_CSV.ddl, [(name, *[None] * 13)]) for name in "甲乙"
    )
    csv_table.replace(first_df)
    assert_rows(csv_table.indexed(), [("甲",)])
    csv_table.append(second_df)
    assert_rows(csv_table.indexed(), [("甲",), ("乙",)])
    assert all(path.endswith(".parquet") for path in csv_table.indexed().inputFiles())


def test_page_is_reparsed_only_while_its_month_is_incomplete(
    land, warehouse, parsed_by
):
    february_rows = [(str(FEBRUARY + timedelta(days=day)),) for day in range(28)]
    pages = [
        index_page(甲="jia"),
        daily_page("甲", FEBRUARY, *february_rows, ("?",)),
        daily_page("甲", MARCH, (str(MARCH),)),
    ]
    landed = land(web_pages=pages, name_lists=listed("daily_areas", "甲"))
    parsed_ids = parsed_by(daily, "daily_records", "page_id")
    runs = [daily.update_recent_months(landed, warehouse, SETTINGS) for _ in range(2)]
    assert parsed_ids == [{2, 3}, {3}] and [
        (run.inserted, run.quarantined) for run in runs
    ] == [(29, 1), (0, 0)]
    assert warehouse.table(WEATHER_DAILY).read().count() == 29


def test_concurrent_append_does_not_create_duplicate_keys(land, warehouse, monkeypatch):
    landed = land(
        current_replies=[poll("a", f"2013-03-10T{hour}:00+08:00") for hour in (12, 13)],
        city_catalog=[{"location_id": "a", "location_name_zh": "甲"}],
        name_lists=listed("current_areas", "甲"),
        weather_hourly=[{"area": "甲", "obs_time": NOON}],
    )

    def append_after_concurrent_write(table: Table, *args):
        monkeypatch.undo()
        warehouse.table(WEATHER_HOURLY).append(landed.table(WEATHER_HOURLY))
        return table.append_new_keys(*args)

    monkeypatch.setattr(Table, "append_new_keys", append_after_concurrent_write)
    assert hourly.ingest_current(landed, warehouse, SETTINGS).inserted == 1
    assert_rows(
        warehouse.table(WEATHER_HOURLY).read().selectExpr("hour(obs_time)", "source"),
        [(12, "0"), (13, "1")],
    )


@pytest.fixture
def between_read_and_rewrite(monkeypatch):
    """Return a helper that injects one write between a job's read and its month rewrite, and records each attempt."""

    def inject_concurrent_write(concurrent_job) -> list[Table]:
        original_replace_months = Table.replace_months
        rewrites = []

        def wrapper(table: Table, *args, **kwargs):
            rewrites.append(table)
            if len(rewrites) == 1:
                concurrent_job()
            return original_replace_months(table, *args, **kwargs)

        monkeypatch.setattr(Table, "replace_months", wrapper)
        return rewrites

    return inject_concurrent_write


@pytest.mark.parametrize(
    ("compacts", "attempts", "late_code"), [(False, 1, None), (True, 2, "1")]
)
def test_code_backfill_preserves_concurrently_appended_row(
    land, copy_of, between_read_and_rewrite, compacts, attempts, late_code
):
    warehouse = copy_of(
        land(
            weather_hourly=[{"area": "甲", "obs_time": NOON}], areas=[city("1", "甲市")]
        )
    )
    table = warehouse.table(WEATHER_HOURLY)
    late_data = land(weather_hourly=[{"area": "甲", "obs_time": NOON.replace(day=11)}])

    def concurrent_job() -> None:
        table.append(late_data.table(WEATHER_HOURLY))
        if compacts:
            table.compact()

    rewrites = between_read_and_rewrite(concurrent_job)
    hourly.backfill_codes(warehouse)
    assert len(rewrites) == attempts
    assert_rows(
        table.read().selectExpr("day(obs_time)", "code"), [(10, "1"), (11, late_code)]
    )
    hourly.backfill_codes(warehouse)
    assert_rows(
        table.read().selectExpr("id", "day(obs_time)", "code"),
        [(1, 10, "1"), (2, 11, "1")],
    )


def test_preferred_payload_from_concurrent_job_is_not_overwritten(
    land, warehouse, between_read_and_rewrite
):
    slow_job_input = land(
        archive_files=[
            archive_file("甲", FEBRUARY, file_id=8),
            archive_file("乙", FEBRUARY, file_id=9),
        ]
    )
    fast_job_input = land(
        archive_files=[
            archive_file("甲", FEBRUARY, file_id=1),
            archive_file("丙", FEBRUARY, file_id=2),
        ]
    )
    between_read_and_rewrite(
        lambda: raw.store_payloads(fast_job_input, warehouse, SETTINGS)
    )
    raw.store_payloads(slow_job_input, warehouse, SETTINGS)
    assert_rows(
        warehouse.table(raw.RAW_ARCHIVE).read().select("city", "file_id"),
        [("甲", 1), ("乙", 9), ("丙", 2)],
    )
