"""Tests for planning and loading the daily history."""

from __future__ import annotations

from datetime import date, timedelta
from pathlib import Path
from unittest.mock import Mock

import pytest

from skyledger.jobs import daily
from skyledger.jobs.loading import BadInputError
from skyledger.jobs.planning import plan_daily_pages
from skyledger.schemas import FINISHED_AREAS, WEATHER_DAILY
from tests.inputs import (
    FEBRUARY,
    JANUARY,
    MARCH,
    SETTINGS,
    STRICT_SETTINGS,
    daily_page,
    index_page,
    listed,
)
from tests.support import assert_rows

FIRST_AREA_NEW_DAYS = "晴" * 32


@pytest.fixture
def landed(land):
    """Dataset where 甲 has all of January stored and pages for the other months, 乙 is finished, and 丙 is missing pages."""
    existing_rows = [
        {"area_name": "甲", "wdate": JANUARY + timedelta(days=day)} for day in range(32)
    ]
    pages = [
        index_page(甲="jia", 乙="yi", 丙="bing", 丁="ding"),
        {"kind": "index", "status": 403, "body": "<h1>denied</h1><hr>"},
        daily_page(
            "甲",
            FEBRUARY,
            ("2013-02-01 星期五", "1℃"),
            ("2013-2-2", "12", "1.5℃", "\u3000多云 ", " "),
            ("2013-02-02", "9℃"),
            ("2013-02-30", "9℃"),
            ("2013-03-01", "9℃"),
        ),
        daily_page("甲", FEBRUARY, ("2013-02-02", "8℃")),
        daily_page(
            "甲",
            MARCH,
            ("2013-03-15", "-3℃", "℃", FIRST_AREA_NEW_DAYS),
            ("2013-03-16", "9℃"),
        ),
        daily_page("乙", MARCH, ("2013-03-01", "5℃")),
        daily_page("丙", JANUARY, ("2013-01-01", "6℃")),
        daily_page("丙", MARCH, ("2013-03-01", "9℃"), status=None),
        daily_page("丁", MARCH, ("2013-03-01", "9℃")),
    ]
    name_lists = listed("daily_areas", "甲", "甲", "乙", "丙", "戊") + listed(
        FINISHED_AREAS, "乙"
    )
    return land(weather_daily=existing_rows, web_pages=pages, name_lists=name_lists)


NEW_DAYS_OF_FIRST_AREA = [
    ("甲", date(2013, 2, 2), 1, None, "多云", ""),
    ("甲", date(2013, 3, 15), -3, None, FIRST_AREA_NEW_DAYS, None),
]


def test_plan_requests_month_following_complete_month(landed, copy_of):
    warehouse = copy_of(landed)
    requests_df = plan_daily_pages(landed, warehouse, SETTINGS).filter(
        "area_name != '丙'"
    )
    assert_rows(
        requests_df.select("mode", "path", "missing_days"),
        [
            *((mode, "jia/201302.html", 27) for mode in ("full", "incremental")),
            *((mode, "jia/201303.html", 15) for mode in ("full", "incremental")),
            ("incremental", "yi/201302.html", 28),
            ("incremental", "yi/201303.html", 15),
        ],
    )
    assert_rows(
        warehouse.quarantined().select("reason", "detail"),
        [("http_error", "<h1>denied</h1><hr>")],
    )


def test_plan_requests_all_months_without_table_or_ledger(landed, warehouse):
    assert plan_daily_pages(landed, warehouse, SETTINGS, ["full"]).count() == 9


def test_backfill_appends_missing_days_idempotently(landed, copy_of):
    warehouse = copy_of(landed)
    result = daily.backfill_history(landed, warehouse, SETTINGS)
    assert_rows(
        result.rows, [*NEW_DAYS_OF_FIRST_AREA, ("丙", JANUARY, 6, None, None, None)]
    )
    assert_rows(
        result.report.filter("area_name = '甲'"),
        [("甲", FEBRUARY, 27, 2, 1, 26), ("甲", MARCH, 15, 1, 1, 14)],
    )
    flagged_df = (
        warehouse.table(WEATHER_DAILY)
        .read()
        .filter("flags is not null and update_time > '2020-01-01'")
    )
    assert_rows(flagged_df.select("flags"), [("too_long:weather",)])
    assert_rows(warehouse.ledger(FINISHED_AREAS).names(), [("甲",), ("乙",)])

    rerun_result = daily.backfill_history(landed, warehouse, SETTINGS)
    assert (rerun_result.inserted, rerun_result.quarantined) == (0, 0)
    quarantined_df = warehouse.quarantined().select("record_id", "position", "reason")
    assert_rows(
        quarantined_df, [(2, 0, "http_error"), (3, 4, "bad_date"), (8, 0, "no_answer")]
    )


def test_backfill_recovers_from_failure_before_ledger_update(
    landed, copy_of, monkeypatch
):
    warehouse = copy_of(landed)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(
            daily, "note_finished_areas", Mock(side_effect=OSError("stopped"))
        )
        daily.backfill_history(landed, warehouse, SETTINGS)
    assert_rows(warehouse.ledger(FINISHED_AREAS).names(), [("乙",)])
    daily.backfill_history(landed, warehouse, SETTINGS)
    assert warehouse.table(WEATHER_DAILY).appended().count() == 3
    assert_rows(warehouse.ledger(FINISHED_AREAS).lines.read(), [("甲",), ("乙",)])


def test_incremental_update_includes_recent_months_of_finished_areas(landed, copy_of):
    warehouse = copy_of(landed)
    result = daily.update_recent_months(landed, warehouse, SETTINGS)
    assert_rows(
        result.rows, [*NEW_DAYS_OF_FIRST_AREA, ("乙", MARCH, 5, None, None, None)]
    )
    assert_rows(warehouse.ledger(FINISHED_AREAS).names(), [("乙",)])


def test_strict_mode_fails_on_bad_input_without_writing(landed, warehouse):
    with pytest.raises(BadInputError, match="web_pages"):
        daily.update_recent_months(landed, warehouse, STRICT_SETTINGS)
    assert not Path(warehouse.root).exists()
