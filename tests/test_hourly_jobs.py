"""Tests for the hourly archive, polling and CSV jobs. The malformed payloads and lines are synthetic."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest

from skyledger.feeds.hourly_csv import extract_data_lines
from skyledger.jobs import hourly, planning, raw
from skyledger.jobs.loading import BadInputError
from skyledger.schemas import WEATHER_HOURLY
from tests.inputs import (
    FEBRUARY,
    JANUARY,
    MARCH,
    SETTINGS,
    STRICT_SETTINGS,
    archive_file,
    city,
    listed,
    observation,
    poll,
    saved_file,
)
from tests.support import assert_rows, shuffled_joins

ONE, TWO, THREE = (datetime(2013, 3, 10, hour, 30) for hour in (1, 2, 3))
CITIES = [
    city("01", "甲乙市"),
    city("01", "甲乙市"),
    city("02", "甲丙市"),
    city("03", "甲乙县", level=3),
]
PHRASE = ' Haze, "N/A"\\\n'
FULL_OBSERVATION = {
    "temp": 36.5,
    "feels_like": -40,
    "dewPt": 0,
    "rh": 75.0,
    "wdir_cardinal": "",
    "wdir": 70,
    "wspd": 25,
}
CONVERTED_ROW = (
    "甲乙",
    "01",
    TWO,
    2,
    -40,
    -18,
    75,
    "",
    70,
    40,
    30.07,
    0.0,
    PHRASE,
    "0",
)


def _sparse_row(time: datetime, precip: float) -> tuple:
    return ("甲乙", "01", time, *[None] * 8, precip, None, "0")


@pytest.fixture
def archive(land):
    files = [
        archive_file(
            "甲乙",
            MARCH,
            observation(ONE),
            observation(
                TWO, **FULL_OBSERVATION, pressure=30.07, wx_phrase=PHRASE, gust=9
            ),
            observation(TWO, temp=99),
            {"temp": 50},
        ),
        archive_file(
            "甲乙",
            FEBRUARY,
            observation(TWO, temp=98),
            observation(THREE, temp="warm", precip_total=0.12),
        ),
        archive_file("甲", MARCH, observation(ONE)),
        archive_file("丁", MARCH, observation(ONE)),
        archive_file(
            "甲丙",
            MARCH,
            body=archive_file("甲丙", MARCH, observation(ONE))["body"][:-1],
        ),
        archive_file("甲丙", MARCH, body='{"observations": null}'),
        archive_file("甲丙", MARCH),
    ]
    return land(
        archive_files=files,
        areas=CITIES,
        weather_hourly=[{"area": "甲乙", "obs_time": ONE, "source": "1"}],
    )


@pytest.fixture(
    params=[10_000, 150, -1],
    ids=["keys fit a broadcast", "only months fit", "nothing fits"],
)
def any_broadcast_limit(request, spark):
    with shuffled_joins(spark, broadcast_limit=request.param):
        yield


@pytest.mark.usefixtures("any_broadcast_limit")
def test_archive_load_converts_units_and_is_idempotent(archive, copy_of):
    warehouse = copy_of(archive)
    assert_rows(
        hourly.load_archive(archive, warehouse, SETTINGS).rows,
        [CONVERTED_ROW, _sparse_row(THREE, 0.12)],
    )
    assert hourly.load_archive(archive, warehouse, SETTINGS).inserted == 0
    assert_rows(
        warehouse.quarantined().select("record_id", "reason"),
        [
            (1, "no_time"),
            (3, "ambiguous_city"),
            (4, "unmatched_city"),
            (5, "bad_json"),
            (6, "no_observations"),
        ],
    )


def test_extreme_timestamps_do_not_fail_load_or_create_duplicates(land, copy_of):
    epoch_seconds = [-62_135_510_400, -1, 253_402_214_399, 1_362_000_000_000]
    files = [
        archive_file(
            "甲乙", MARCH, *({"valid_time_gmt": seconds} for seconds in epoch_seconds)
        )
    ]
    dataset = land(archive_files=files, areas=CITIES)
    warehouse = copy_of(dataset)
    runs = [hourly.load_archive(dataset, warehouse, SETTINGS) for _ in range(2)]
    assert [(run.inserted, run.quarantined) for run in runs] == [(3, 1), (0, 0)]


def test_strict_archive_load_writes_nothing_on_invalid_input(archive, copy_of):
    warehouse = copy_of(archive)
    with pytest.raises(BadInputError):
        hourly.load_archive(archive, warehouse, STRICT_SETTINGS)
    assert not Path(warehouse.root).exists()


def test_csv_append_preserves_text_and_skips_converted_cities(archive, copy_of):
    warehouse = copy_of(archive)
    appended_df = hourly.append_archive_to_csv(archive, warehouse, SETTINGS).rows
    assert_rows(
        appended_df, [_sparse_row(ONE, 0.0), CONVERTED_ROW, _sparse_row(THREE, 0.12)]
    )
    assert hourly.append_archive_to_csv(archive, warehouse, SETTINGS).inserted == 0
    text = "".join(
        path.read_text("utf-8") for path in Path(warehouse.root).rglob("*.csv")
    )
    assert (
        text.startswith("area,code,obs_time,temperature,")
        and "甲乙,01,2013-03-10 03:30:00,None," in text
    )


def test_archive_plan_skips_only_complete_valid_months(land, warehouse):
    pages = [
        {
            "kind": "location",
            "area_name": "甲",
            "body": f'<span class="station-id">({station})</span>',
            "status": status,
        }
        for station, status in [("OLD", 200), ("NEW", 200), ("", 200), ("ERROR", 500)]
    ]
    files = [
        archive_file("甲", JANUARY, fetched_at=None),
        archive_file("甲", FEBRUARY, fetched_at=datetime(2013, 2, 28, 23, 59)),
        archive_file("甲", FEBRUARY, body='{"errors": []}'),
    ]
    dataset = land(
        web_pages=pages,
        archive_files=files,
        name_lists=listed("archive_cities", "甲", "乙"),
    )
    requests_df = planning.plan_archive_months(
        dataset, warehouse, replace(SETTINGS, today=MARCH, first_archive_year=2013)
    )
    assert_rows(
        requests_df,
        [("甲", FEBRUARY, "NEW:9:CN", "e", "20130201", "20130228", "2013-2.json")],
    )
    assert_rows(
        warehouse.published("requests/location_pages"), [("乙", None, "no_page")]
    )


@pytest.mark.parametrize("order", [(0, 1), (1, 0)])
def test_raw_archive_prefers_complete_months_regardless_of_load_order(
    land, warehouse, order
):
    incomplete = archive_file(
        "𠮷", JANUARY, {}, file_id=1, fetched_at=datetime(2013, 1, 20)
    )
    complete, later_complete = (
        archive_file("𠮷", JANUARY, {}, {"n": file_id}, file_id=file_id)
        for file_id in (5, 6)
    )
    other_city = archive_file("乙", JANUARY, file_id=7)
    malformed = archive_file("乙", JANUARY, file_id=2, body="{")
    batches = [
        land(archive_files=[incomplete, other_city]),
        land(archive_files=[later_complete, complete, malformed]),
    ]
    for index in order:
        raw.store_payloads(batches[index], warehouse, SETTINGS)
    assert raw.store_payloads(batches[order[0]], warehouse, SETTINGS) == []
    stored_df = (
        warehouse.table(raw.RAW_ARCHIVE)
        .read()
        .select("city", "file_id", "observation_count", "body")
    )
    assert_rows(
        stored_df, [("𠮷", 5, 2, complete["body"]), ("乙", 7, 0, other_city["body"])]
    )
    assert_rows(warehouse.quarantined().select("reason", "detail"), [("bad_json", "{")])


@pytest.fixture
def polls(land):
    catalog = [
        {"location_id": str(index), "location_name_zh": name}
        for index, name in enumerate("甲乙乙丙")
    ]
    responses = [
        poll("0", "2013-03-10T02:30+08:00", {"dew": ""}),
        poll("0", "2013-03-10T02:30+09:00", {"text": None}),
        poll("0", "2013-03-10T02:30+08:00", {"temp": "99"}),
        *[poll("0", "", body='{"code": "402"}', reply_id=4)] * 2,
        poll("0", "2013-03-10T03:30+08:00", status=503),
        *(poll(location_id, "2013-03-10T02:30+08:00") for location_id in "139"),
    ]
    return land(
        current_replies=responses,
        city_catalog=catalog,
        name_lists=listed("current_areas", "甲", "乙", "丁"),
    )


def test_ingest_current_creates_table_with_first_valid_poll(polls, warehouse):
    result = hourly.ingest_current(polls, warehouse, SETTINGS)
    assert_rows(
        result.rows,
        [("甲", None, TWO, 20, 19, 5, 40, "E", 90, 7, None, 0.5, None, "1")],
    )
    assert (
        result.inserted,
        hourly.ingest_current(polls, warehouse, SETTINGS).inserted,
    ) == (1, 0)
    quarantined_df = warehouse.quarantined().select("record_id", "reason")
    assert_rows(
        quarantined_df, [(1, "bad_dewpoint"), (4, "provider_error"), (6, "http_error")]
    )


def test_poll_plan_detects_both_missing_and_duplicate_cities(polls, warehouse):
    with pytest.raises(BadInputError, match="entries in the city catalogue"):
        planning.plan_current_polls(polls, warehouse, STRICT_SETTINGS)
    assert_rows(
        planning.plan_current_polls(polls, warehouse, SETTINGS), [("甲", "0", "en")]
    )
    assert_rows(
        warehouse.published("reports/unresolved_current_areas"),
        [("乙", 2, "multiple"), ("丁", 0, "missing")],
    )


def test_failed_responses_are_quarantined_once(polls, warehouse):
    assert [raw.quarantine_failures(polls, warehouse).count for _ in range(2)] == [2, 0]


@pytest.fixture
def lines(land):
    trailing_fields = 'None,,86,N/A,190,5,30,0.10,"Fog",0'
    csv_lines = [
        "area,code,obs_time,temprature",
        f"甲,007,{TWO},x,{trailing_fields}",
        "",
        f"甲,007,{TWO},+09,{trailing_fields}",
        f"甲,007,{TWO},8,{trailing_fields}",
        f"甲,007,soon,7,{trailing_fields}",
        f"None,007,{ONE},6,{trailing_fields}",
        f"甲,007,{ONE},5,{trailing_fields},",
    ]
    return extract_data_lines(
        land(
            saved_files=[saved_file("hourly_csv", "\r\n".join(csv_lines))]
        ).saved_files("hourly_csv")
    )


def test_merge_csv_keeps_first_valid_line_per_key(lines, warehouse):
    expected_row = (
        "甲",
        "007",
        TWO,
        9,
        None,
        None,
        86,
        "N/A",
        190,
        5,
        30.0,
        0.1,
        '"Fog"',
        "0",
    )
    assert_rows(hourly.merge_csv(lines, warehouse, SETTINGS).rows, [expected_row])
    quarantined_df = warehouse.quarantined().select("position", "reason")
    assert_rows(
        quarantined_df,
        [
            (2, "bad_temperature"),
            (6, "bad_obs_time"),
            (7, "no_area"),
            (8, "field_count"),
        ],
    )


def test_csv_export_validates_only_numeric_fields(lines, warehouse, tmp_path):
    prefixes = [
        f'"甲","007","{TWO}",9',
        f'"甲","007","{TWO}",8',
        '"甲","007","soon",7',
        f'"","007","{ONE}",6',
    ]
    exported_df = hourly.export_quoted_csv(
        lines, str(tmp_path / "export"), warehouse, SETTINGS
    )
    assert_rows(
        exported_df,
        [
            (prefix + ',"","",86,"N/A",190,5,30.0,0.1,"""Fog""","0"',)
            for prefix in prefixes
        ],
    )


def test_code_backfill_and_deduplication_are_idempotent(land, copy_of):
    rows = [
        ("甲乙", None, ONE),
        ("甲乙", "77", ONE),
        ("甲", None, TWO),
        ("甲丙", "02", datetime(2013, 1, 1)),
    ]
    existing_rows = [
        {"area": area, "code": code, "obs_time": time} for area, code, time in rows
    ]
    warehouse = copy_of(land(areas=CITIES, weather_hourly=existing_rows))
    for _ in range(2):
        assert_rows(hourly.backfill_codes(warehouse), [("甲", 2, "ambiguous")])
        hourly.deduplicate(warehouse)
    expected_codes = {1: "01", 2: "77", 3: None, 4: "02"}
    assert_rows(
        warehouse.table(WEATHER_HOURLY).read().select("id", "code"),
        expected_codes.items(),
    )
    assert_rows(
        warehouse.table(hourly.HOURLY_DEDUPLICATED).read().select("id"),
        [(1,), (3,), (4,)],
    )
    assert [
        path.name for path in Path(warehouse.root).glob("weather_hourly/*/*/month=*")
    ] == ["month=3"]
