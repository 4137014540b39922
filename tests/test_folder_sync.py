"""Tests for incremental sync of a download folder. All files, including the malformed ones, are synthetic."""

from __future__ import annotations

import json
import os
from datetime import UTC, datetime
from pathlib import Path
from unittest.mock import Mock

import pytest

from skyledger.cli import main
from skyledger.jobs.folders import ARCHIVE_CATALOG, FolderResult, sync_archive_folder
from skyledger.jobs.hourly import load_archive
from skyledger.jobs.loading import BadInputError
from skyledger.jobs.review import review_quarantine
from skyledger.schemas import ARCHIVE_FILES, AREAS, WEATHER_HOURLY
from skyledger.sources import files
from skyledger.sources.warehouse import Warehouse
from tests.inputs import SETTINGS, STRICT_SETTINGS, city, listed, observation
from tests.support import assert_rows


@pytest.fixture
def coded(land, copy_of) -> Warehouse:
    return copy_of(land(areas=[city("1", "甲市")]))


@pytest.fixture
def root(tmp_path) -> Path:
    (tmp_path / "下载 [1]").mkdir()
    return tmp_path / "下载 [1]"


def write_file(root: Path, path: str, content: str | bytes) -> Path:
    file = root / path
    file.parent.mkdir(parents=True, exist_ok=True)
    file.write_bytes(content.encode() if isinstance(content, str) else content)
    return file


def days(*day_numbers: int, temp: int = 50) -> str:
    return json.dumps(
        {
            "observations": [
                observation(datetime(2012, 10, day), temp=temp) for day in day_numbers
            ]
        }
    )


def collect_report(result: FolderResult, *columns: str) -> dict[str, tuple]:
    return {
        row.path: tuple(row[name] for name in columns)
        for row in result.report.collect()
    }


def test_sync_reports_file_states_and_deduplicates_by_earliest_month(root, coded):
    contents = {
        "甲/2012-10.json": days(1, 2, temp=68),
        "甲/2012-9.json": days(1),
        "甲/copy.json": days(2, 3),
        "甲/2012-1.json": "",
        "甲/2012-2.json": b'{"observations": \xff',
        "甲/2012-3.json": '{"observations": null}',
        "甲/2012-4.json": '{"observations": [{"temp": 1}]}',
        "_a b+%20:*/2012-1.json": days(1),
    }
    ignored = dict.fromkeys(
        ["甲/notes.txt", "甲/.2012-5.json", "甲/old/2012-5.json", "2012-5.json"],
        days(9),
    )
    for path, content in (contents | ignored).items():
        write_file(root, path, content)
    result = sync_archive_folder(str(root), coded, SETTINGS)
    states = (
        [("loaded", 1, 0)] * 3
        + [("unreadable", 0, 1)] * 2
        + [("no_observations", 0, 1), ("loaded", 0, 0)]
    )
    expected = dict(zip(contents, [*states, ("uncoded", 0, 1)], strict=True))
    assert collect_report(result, "state", "appended", "quarantined") == expected
    assert_rows(
        result.rows.selectExpr("day(obs_time)", "temperature"),
        [(1, 10), (2, 20), (3, 10)],
    )
    reasons = ["bad_json", "bad_json", "no_observations", "no_time", "unmatched_city"]
    assert_rows(
        coded.quarantined().select("path", "reason"),
        zip(list(contents)[3:], reasons, strict=True),
    )


def test_file_ids_are_stable_and_each_invalid_version_is_quarantined_once(root, coded):
    february_file = write_file(root, "甲/2012-2.json", "{bad")
    first = sync_archive_folder(str(root), coded, SETTINGS)
    rows_before = coded.quarantined().collect()
    write_file(root, "甲/2012-1.json", "{worse")
    second = sync_archive_folder(str(root), coded, SETTINGS)
    assert collect_report(second, "file_id", "change") == {
        "甲/2012-2.json": (1, "unchanged"),
        "甲/2012-1.json": (2, "new"),
    }
    assert collect_report(first, "file_id") == {"甲/2012-2.json": (1,)} and set(
        rows_before
    ) < set(coded.quarantined().collect())

    february_file.write_text("{other")
    third = sync_archive_folder(str(root), coded, SETTINGS)
    assert collect_report(third, "file_id", "version", "change", "quarantined")[
        "甲/2012-2.json"
    ] == (1, 2, "changed", 2)
    assert_rows(
        coded.quarantined().select("detail"), [("{bad",), ("{worse",), ("{other",)]
    )


def test_unchanged_files_are_not_read_and_mtime_only_changes_are_not_reloaded(
    root, coded
):
    untouched, touched, deleted = (
        write_file(root, f"甲/2012-{month}.json", days(month)) for month in (1, 2, 3)
    )
    sync_archive_folder(str(root), coded, SETTINGS)
    original_stat = untouched.stat()
    untouched.write_bytes(b"?" * original_stat.st_size)
    os.utime(untouched, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    os.utime(touched, (0, 0))
    deleted.unlink()
    rerun = sync_archive_folder(str(root), coded, SETTINGS)
    assert set(collect_report(rerun, "version", "change", "state").values()) == {
        (1, "unchanged", "loaded")
    }
    assert (rerun.report.count(), rerun.inserted, rerun.quarantined) == (2, 0, 0)
    catalog_df = (
        coded.file_catalog(ARCHIVE_CATALOG)
        .read()
        .selectExpr("file_id", "modified = 0", "outcome")
    )
    assert_rows(
        catalog_df, [(file_id, file_id == 2, "loaded") for file_id in (1, 2, 3)]
    )


def test_file_is_loaded_after_its_city_code_is_added(root, coded, land):
    write_file(root, "乙/2012-10.json", days(1))
    sync_archive_folder(str(root), coded, SETTINGS)
    coded.table(AREAS).append(land(areas=[city("2", "乙市")]).table(AREAS))
    result = sync_archive_folder(str(root), coded, SETTINGS)
    assert collect_report(result, "change", "state", "appended") == {
        "乙/2012-10.json": ("unchanged", "loaded", 1)
    }


@pytest.mark.parametrize(
    "step", ["jobs.folders.append_new", "sources.file_catalog.FileCatalog.settle"]
)
def test_rerun_after_failure_does_not_lose_or_duplicate_rows(
    root, coded, monkeypatch, step
):
    write_file(root, "甲/2012-10.json", days(1, 2))
    write_file(root, "甲/2012-11.json", "{")
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(f"skyledger.{step}", Mock(side_effect=OSError("stopped")))
        sync_archive_folder(str(root), coded, SETTINGS)
    write_file(root, "甲/2012-1.json", "[")
    assert set(
        collect_report(
            sync_archive_folder(str(root), coded, SETTINGS), "version", "change"
        ).values()
    ) == {(1, "new")}
    assert coded.table(WEATHER_HOURLY).read().count() == 2
    assert_rows(
        coded.quarantined().select("path", "detail"),
        [("甲/2012-11.json", "{"), ("甲/2012-1.json", "[")],
    )


def test_empty_folder_succeeds_missing_folder_raises_and_strict_failure_writes_nothing(
    root, coded
):
    assert collect_report(sync_archive_folder(str(root), coded, SETTINGS)) == {}
    with pytest.raises(FileNotFoundError):
        sync_archive_folder(str(root / "absent"), coded, SETTINGS)
    write_file(root, "甲/2012-10.json", days(1))
    write_file(root, "甲/2012-11.json", "{")
    with pytest.raises(BadInputError):
        sync_archive_folder(str(root), coded, STRICT_SETTINGS)
    assert (
        coded.table(WEATHER_HOURLY).read().count() == coded.quarantined().count() == 0
    )


def test_raw_archive_files_keep_receipts_and_quarantine_rows_across_loads(
    spark, tmp_path, coded
):
    for month in (2, 1):
        write_file(tmp_path / "loose", f"甲/2012-{month}.json", f"{{{month}")
        files_df = files.read_archive_folders(
            spark, str(tmp_path / "loose"), coded.file_catalog(ARCHIVE_CATALOG)
        )
        assert (
            load_archive(
                coded.origin.with_table(ARCHIVE_FILES, files_df), coded, SETTINGS
            ).quarantined
            == 1
        )
    assert_rows(coded.quarantined().select("detail"), [("{1",), ("{2",)])
    assert spark.read.parquet(f"{coded.root}/receipts/archive_load_hourly").count() == 2


def test_saved_file_ids_are_stable_when_folder_grows_and_moves(
    spark, tmp_path, warehouse
):
    file_ids_by_run = []
    for folder, names in (("here", "bd"), ("further/away", "abcd")):
        for name in names:
            write_file(tmp_path, f"{folder}/{name}.json", name)
        files_df = files.read_saved_files(
            spark,
            f"{tmp_path}/{folder}/*.json",
            "station_dump",
            warehouse.file_catalog("x"),
        )
        file_ids_by_run.append(
            {row.body: row.file_id for row in sorted(files_df.collect())}
        )
    assert file_ids_by_run[0].items() < file_ids_by_run[1].items() and list(
        file_ids_by_run[1]
    ) == list("bdac")


def test_refetch_is_planned_from_folder_listing_and_file_catalog(root, coded, land):
    def write_download(
        month: int, body: str, modified_at: datetime = datetime(2013, 1, 1, tzinfo=UTC)
    ) -> None:
        os.utime(
            write_file(root, f"乙/2012-{month}.json", body),
            (modified_at.timestamp(),) * 2,
        )

    for month, body in enumerate([days(1), "{", "{}", "{"], 1):
        write_download(month, body)
    # Midnight in Shanghai is at 16:00 UTC.
    write_download(5, days(), datetime(2012, 5, 31, 15, 59, 59, tzinfo=UTC))
    write_download(6, days(), datetime(2012, 6, 30, 16, tzinfo=UTC))
    write_download(7, days())
    sync_archive_folder(str(root), coded, SETTINGS)
    write_download(1, "?" * len(days(1)))
    write_download(4, days())
    (root / "乙/2012-7.json").unlink()

    page = {
        "kind": "location",
        "area_name": "乙",
        "body": '<b class="station-id">(Y)</b>',
    }
    dataset = land(web_pages=[page], name_lists=listed("archive_cities", "乙"))
    path_args = [
        "--data",
        dataset.root,
        "--warehouse",
        coded.root,
        "--folder",
        str(root),
    ]
    main(["plan-refetch", "--today", "2012-08-15", *path_args])
    expected = {
        2: "unreadable",
        3: "no_observations",
        5: "fetched_early",
        7: "absent",
        8: "absent",
    }
    assert_rows(
        coded.published("requests/archive_months").selectExpr(
            "month(month_start)", "reason"
        ),
        expected.items(),
    )


def test_quarantine_review_reports_resolution_status(root, coded, land):
    for path, body in {
        "甲/2012-1.json": "{",
        "甲/2012-2.json": "{",
        "乙/2012-1.json": '{"observations": [{}]}',
    }.items():
        write_file(root, path, body)
    sync_archive_folder(str(root), coded, SETTINGS)
    write_file(root, "甲/2012-1.json", "{}")
    coded.table(AREAS).append(land(areas=[city("2", "乙市")]).table(AREAS))
    sync_archive_folder(str(root), coded, SETTINGS)
    expected = [
        ("甲/2012-1.json", "bad_json", "superseded"),
        ("甲/2012-1.json", "no_observations", "open"),
        ("甲/2012-2.json", "bad_json", "open"),
        ("乙/2012-1.json", "unmatched_city", "loaded_since"),
        ("乙/2012-1.json", "no_time", "open"),
    ]
    assert_rows(review_quarantine(coded).select("path", "reason", "standing"), expected)
