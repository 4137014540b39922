"""Tests for detecting daily temperature outliers within each province, using synthetic data."""

from __future__ import annotations

from skyledger.jobs.daily import DAILY_SCREENED, publish_temperature_outliers
from skyledger.schemas import WEATHER_DAILY
from tests.inputs import MARCH, city
from tests.support import assert_rows

# A cold spell affects the whole first province on day 4. The day 2 value for 甲 is missing a digit.
MAX_TEMPS_BY_AREA = {
    "甲": [20, 2, 21, 5, 20],
    "乙": [10, 11, 11, -5, None],
    "丙": [30, 31, 39, 15, 90],
    "丁": [20, 90, 20, 20, 20],
    "无": [20, 90, 20, 20, 20],
}


def test_flags_missing_digit_but_not_province_wide_cold_spell(land, copy_of):
    daily_rows = [
        {
            "area_name": name,
            "wdate": MARCH.replace(day=day),
            "max_temp": value,
            "min_temp": 0,
            "weather": "晴",
        }
        for name, values in MAX_TEMPS_BY_AREA.items()
        for day, value in enumerate(values, 1)
    ]
    cities = [
        city(name, f"{name}市", pcode="second" if name == "丁" else "first")
        for name in "甲乙丙丁"
    ]
    warehouse = copy_of(
        land(
            weather_daily=[*daily_rows, {**daily_rows[0], "max_temp": -70}],
            areas=cities,
        )
    )
    stored_rows = warehouse.table(WEATHER_DAILY).read().collect()

    missing_digit_outlier = ("甲", MARCH.replace(day=2), "max_temp", 2, 20.0, 3)
    assert_rows(
        publish_temperature_outliers(warehouse, 6.5),
        [missing_digit_outlier, ("丙", MARCH.replace(day=3), "max_temp", 39, 32.0, 3)],
    )
    assert_rows(publish_temperature_outliers(warehouse, 7), [missing_digit_outlier])
    expected = [
        row.asDict() | ({"max_temp": None} if row.id == 2 else {})
        for row in stored_rows
        if row.id <= len(daily_rows)
    ]
    assert_rows(
        warehouse.table(DAILY_SCREENED).read(),
        [tuple(row.values()) for row in expected],
    )
    assert warehouse.table(WEATHER_DAILY).read().collect() == stored_rows
