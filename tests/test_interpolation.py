"""Tests for interpolating temperatures at synthetic stations from the daily history of nearby areas."""

from __future__ import annotations

import re
from datetime import date, timedelta
from decimal import Decimal

import pytest

from skyledger.queries.stations import station_daily_interpolation
from skyledger.queries.stations_sql import STATION_DAILY_INTERPOLATION
from tests.support import assert_matches_sql, shuffled_joins


@pytest.mark.parametrize("broadcast_limit", [-1, 1 << 20])
def test_stations_are_expanded_to_daily_rows_only_after_last_shuffle(
    spark, land, capsys, broadcast_limit
):
    area_longitudes = {"a": 0.0, "b": 0.7, "c": -1.1, "d": 2.3}
    catalog = [
        {
            "location_id": name,
            "location_name_zh": name,
            "latitude": 0.0,
            "longitude": longitude,
        }
        for name, longitude in area_longitudes.items()
    ]
    # Each area has a different gap pattern, plus duplicate dates, null minimums and rows where max_temp < min_temp.
    daily_rows = [
        {
            "area_name": name,
            "wdate": date(2011, 12, 25) + timedelta(day),
            "max_temp": max_temp,
            "min_temp": day % 5 or None,
        }
        for step, name in enumerate(area_longitudes, 1)
        for day in range(0, 110, step)
        for max_temp in ((day + step) % 11, 99)
    ]
    stations = [
        {
            "station_name": longitude,
            "latitude": Decimal(0),
            "longitude": Decimal(longitude),
        }
        for longitude in ("0", "0.4", "1.9", "-2.5", "50")
    ]
    dataset = land(stations=stations, city_catalog=catalog, weather_daily=daily_rows)
    with shuffled_joins(spark, broadcast_limit):
        result_df = station_daily_interpolation(spark, dataset)
        result_df.explain()
        assert_matches_sql(result_df, STATION_DAILY_INTERPOLATION, dataset.root)
    assert not re.search(r"(Exchange|Aggregate).*wdate", capsys.readouterr().out)
