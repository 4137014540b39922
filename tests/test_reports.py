"""Tests for reports on synthetic tables, with expected results computed by hand or by brute force."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import datetime
from decimal import Decimal

import pytest

from skyledger.queries import areas, daily, stations
from skyledger.queries.shared_sql import UNIQUE_STATIONS
from skyledger.queries.stations_sql import DISTANCE_KM, HAS_VALID_COORDINATES
from tests.inputs import MARCH, candidate, city, listed, node, saved_file, search
from tests.support import assert_rows, run_sql

KM_PER_DEGREE = 6371 * math.pi / 180


def test_fill_from_hourly_excludes_sensor_faults(spark, land):
    temps_by_hour = {1: 4, 2: 100, 3: 100, 7: 6, 13: 12, 14: 40, 15: 11, 19: 8, 23: -73}
    hourly_rows = [
        {"area": "甲", "obs_time": datetime(2013, 3, 1, hour), "temperature": t}
        for hour, t in temps_by_hour.items()
    ]
    hourly_rows += [
        {"area": "甲", "obs_time": datetime(2013, 3, 5, hour), "temperature": 5}
        for hour in (1, 7, 13)
    ]
    landed = land(
        weather_hourly=hourly_rows,
        areas=[city("1", "甲市")],
        name_lists=listed("daily_areas", "甲"),
    )
    assert_rows(
        daily.daily_fill_from_hourly(spark, landed), [("甲", MARCH, "1", 5, 12, 4)]
    )


@pytest.mark.parametrize(
    ("last_file", "fate"), [([], "unlisted"), ('[{"code": "2", "name": "乙', "unknown")]
)
def test_later_file_renames_area_and_truncated_file_unlists_nothing(
    spark, land, last_file, fate
):
    trees = [
        saved_file("area_tree", tree)
        for tree in ([node("1", "甲市", 2)], [node("1", "新市", 2)], last_file)
    ]
    landed = land(saved_files=trees, areas=[city("1", "甲市"), city("2", "乙市")])
    assert_rows(
        areas.area_tree_changes(spark, landed),
        [("1", "renamed", "甲市", "新市"), ("2", fate, "乙市", None)],
    )


def test_search_returning_different_name_stays_pending(spark, land):
    responses = [
        search("甲站", candidate("甲东站")),
        search("乙站", candidate("乙站(东)")),
        search("丙站"),
    ]
    landed = land(place_replies=responses, name_lists=listed("station_list", *"甲乙丙"))
    assert_rows(
        stations.station_endless_searches(spark, landed),
        [("甲站", 1, "other_name", "甲东站")],
    )


def test_weather_wind_direction_and_wind_force_are_decoded_independently(spark, land):
    cases = {
        ("晴", "东北风 3级"): ("晴", "晴", 45, 3, 3),
        ("晴转阴 ", "北风 10~11级"): ("晴", "阴 ", 0, 10, 11),
        ("晴~", "无持续风向 微风"): (None, None, None, 0, 2),
        ("晴~阴转雨", "西北风"): (None, None, 315, None, None),
        ("", "南风  3级"): (None, None, 180, None, None),
        (None, " <3级"): (None, None, None, 0, 2),
        ("雨", "东风 3级\n"): ("雨", "雨", 90, None, None),
        ("雪", None): ("雪", "雪", None, None, None),
    }
    daily_rows = [
        {"area_name": str(texts), "wdate": MARCH, "weather": texts[0], "wind": texts[1]}
        for texts in cases
    ]
    expected = [(str(texts), MARCH, *values) for texts, values in cases.items()]
    assert_rows(
        daily.daily_text_decode(spark, land(weather_daily=daily_rows)), expected
    )


def test_interpolation_weights_three_nearest_areas_by_inverse_squared_distance(
    spark, land
):
    locations = [
        ("a", 0.5, 20, 10),
        ("b", -1.0, 10, 0),
        ("c", -1.0, 0, 5),
        ("d", 1.5, 99, 99),
        ("e", 0.1, 9, 9),
    ]
    catalog = [
        {
            "location_id": f"{name}{longitude}",
            "location_name_zh": name,
            "latitude": 0.0,
            "longitude": longitude,
        }
        for name, longitude, *_ in [*locations, ("e", 50.0)]
    ]
    daily_rows = [
        {"area_name": name, "wdate": MARCH, "max_temp": high, "min_temp": low}
        for name, _, high, low in locations
    ]
    station = {"station_name": "甲站", "latitude": Decimal(0), "longitude": Decimal(0)}
    landed = land(stations=[station], city_catalog=catalog, weather_daily=daily_rows)
    assert_rows(
        stations.station_daily_interpolation(spark, landed),
        [("甲站", MARCH, 2, KM_PER_DEGREE / 2, 18.0, 8.0)],
    )


def test_added_locations_cover_all_reachable_stations_without_redundancy(spark, sample):
    pairs = f"""
        SELECT station_name, location_id, observed, {DISTANCE_KM} AS km
        FROM (FROM {UNIQUE_STATIONS} WHERE {HAS_VALID_COORDINATES}) a,
            (SELECT *, location_name_zh IN (SELECT area FROM weather_hourly WHERE temperature NOTNULL) AS observed
            FROM city_catalog QUALIFY {HAS_VALID_COORDINATES} AND (observed
                OR count(location_name_zh) OVER (PARTITION BY location_name_zh) = 1)) b
        ORDER BY round(km, 9), location_id"""
    pairs, actual_rows = (
        run_sql(pairs, sample).to_pylist(),
        stations.station_catalog_conditions(spark, sample).collect(),
    )
    for radius in (100, 25):
        observed, candidates = defaultdict(list), defaultdict(list)
        for pair in (pair for pair in pairs if pair["km"] <= radius):
            (observed if pair["observed"] else candidates)[pair["station_name"]].append(
                pair["location_id"]
            )
        rows = [row for row in actual_rows if row.radius_km == radius]
        added_sites = {row.location_id for row in rows if row.state == "added"}
        for row in rows:
            nearest = [("covered", site) for site in observed[row.station_name]]
            nearest += [
                ("added", site)
                for site in candidates[row.station_name]
                if site in added_sites
            ]
            assert (row.state, row.location_id) in (
                nearest[:1] or [("unreachable", None), ("no_coordinates", None)]
            )

        uncovered = [
            set(sites)
            for name, sites in candidates.items()
            if sites and not observed[name]
        ]
        assert all(sites & added_sites for sites in uncovered)
        assert {
            site
            for sites in uncovered
            if len(sites & added_sites) == 1
            for site in sites & added_sites
        } == added_sites
        greedy_cover_size = 0
        while uncovered:
            best_site = max(
                sorted(set().union(*uncovered)),
                key=lambda site: sum(site in sites for sites in uncovered),
            )
            uncovered, greedy_cover_size = [
                sites for sites in uncovered if best_site not in sites
            ], greedy_cover_size + 1
        assert len(added_sites) <= greedy_cover_size
