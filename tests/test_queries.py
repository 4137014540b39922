"""Compare the built-in queries with their reference SQL, on the sample tables and on small edge-case tables."""

from __future__ import annotations

import random
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import date, datetime, timedelta
from decimal import Decimal
from importlib import import_module

import pytest

from skyledger.queries.catalog import QUERIES
from tests.inputs import listed, write_tables
from tests.support import shuffled_joins, find_sql_mismatch

SQL_BY_QUERY = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(import_module(f"{query.__module__}_sql"), name.upper(), None))
}
STORED_TABLE_QUERIES = """
    daily_month_coverage daily_gap_runs daily_gap_fill daily_fill_from_hourly daily_text_decode
    daily_neighbour_screening daily_range_extract
    hourly_repeated_keys hourly_code_backfill hourly_quality_flags hourly_outages hourly_feed_agreement
    hourly_metric_units hourly_to_daily hourly_regular_series hourly_rolling_day wind_rose
    area_ancestors area_station_totals city_code_match daily_area_code_map daily_area_code_conflicts
    area_feed_crosswalk daily_hourly_reconciliation city_lookup
    station_area_audit station_monthly_weather station_nearest_conditions station_site_clusters
    station_daily_interpolation
    surplus_stored_rows schema_violations record_labels database_publish
    monthly_climate province_climate_rollup daily_temperature_anomalies heat_waves daily_record_days
""".split()

# Edge-case names: substrings of each other, LIKE wildcards, empty or overlong strings, and non-BMP characters.
NAMES = ["甲", "甲乙", "乙丙", "丙丁市区", "", " 甲乙", "_", "%", "𠮷田", "戊" * 40]
AREA_NAMES = ["甲乙市", "甲己市", "乙丙市", "丙丁市", "", "𠮷田市", "戊" * 41, "a_b"]


@pytest.mark.parametrize("name", SQL_BY_QUERY)
def test_query_matches_sql_on_sample(on_sample, name):
    assert on_sample[name].result() is None


@pytest.mark.parametrize("name", STORED_TABLE_QUERIES)
def test_query_matches_sql_on_edge_case_tables(on_awkward, name):
    assert on_awkward[name].result() is None


@pytest.fixture(scope="module")
def on_sample(request, spark, sample) -> dict[str, Future]:
    return _compare_queries(request, spark, sample)


@pytest.fixture(scope="module")
def on_awkward(request, spark, awkward) -> dict[str, Future]:
    with shuffled_joins(spark):
        return _compare_queries(request, spark, awkward)


def _compare_queries(request, spark, data_dir: str) -> dict[str, Future]:
    """Compare the selected queries with their SQL concurrently, since one query this small leaves most cores idle."""

    def compare(name: str) -> str | None:
        return find_sql_mismatch(
            QUERIES[name](spark, data_dir).toArrow(), SQL_BY_QUERY[name], data_dir
        )

    names = [
        test.callspec.params["name"]
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(4) as executor:
        return {name: executor.submit(compare, name) for name in names}


@pytest.fixture(scope="module")
def awkward(spark, tmp_path_factory) -> str:
    """Write synthetic tables with boundary values, hot keys, duplicates, nulls and cycles; return their directory."""
    rng = random.Random(7)

    def random_rows(count: int, **choices: list) -> list[dict]:
        ids = rng.sample(range(-count, count), count)
        return [
            {
                "id": id_,
                **{name: rng.choice(values) for name, values in choices.items()},
            }
            for id_ in ids
        ]

    codes = [f"{i:04d}00000000" for i in range(1, 25)]
    skewed_names = NAMES + ["甲乙"] * 6
    # The timestamps span a DST transition in the session time zone and cross time bucket boundaries.
    timestamps = [
        datetime(2012, 3, 7) + timedelta(minutes=30 * step) for step in range(240)
    ]
    timestamps += [ts + timedelta(microseconds=1) for ts in timestamps[::17]] + [
        datetime(1969, 12, 31, 23, 30)
    ]
    days = [
        date(year, 2, 20) + timedelta(days=step)
        for year in (2011, 2012)
        for step in range(20)
    ]
    cities = [
        {
            "id": -100 - index,
            "code": code,
            "name": name,
            "level": 2,
            "pcode": rng.choice(codes[-3:]),
        }
        for index, (code, name) in enumerate(zip(codes, AREA_NAMES, strict=False))
    ]
    latitudes = [None, "91", "90", "89.998", "0", "0.004", "0.008", "0.9", "-45"]
    longitudes = [None, "180.5", "179.999", "-179.998", "0", "0.003"]
    tables = {
        "areas": cities
        + random_rows(
            40, code=codes, name=AREA_NAMES, level=[1, 3, 3, 4], pcode=[*codes, "", "0"]
        ),
        "weather_daily": random_rows(
            500,
            area_name=skewed_names,
            wdate=[*days, date(2010, 12, 31), date(2013, 3, 15), date(2013, 3, 16)],
            max_temp=[None, 34, 35, 35, 36, 40],
            min_temp=[None, -1, 0, 5],
            weather=[None, "", "雨夹雪", "晴", "雪" * 32],
        ),
        "weather_hourly": random_rows(
            1500,
            area=skewed_names,
            code=[None, codes[0]],
            obs_time=timestamps,
            temperature=[None, -16, 0, 0, 15, 16],
            dewpoint=[None, 0],
            humidity=[None, -1, 0, 100, 101],
            wind_dir=[None, -1, 0, 22, 23, 337, 338, 360, 361],
            wind_speed=[None, -1, 0, 9],
            pressure=[None, 30.1],
            precip=[None, -0.1, 0.0, 0.3],
            weather=[None, "", "Fog", "fog", "～", "𠮷"],
            source=["0", "0", "1", "22"],
        ),
        "stations": random_rows(
            80,
            station_name=[f"站{i}" for i in range(50)],
            pname=AREA_NAMES,
            adcode=[*codes, *(code[:6] for code in codes), "", "999999"],
            latitude=[text and Decimal(text) for text in latitudes],
            longitude=[text and Decimal(text) for text in longitudes],
            remark=["", "东"],
        ),
        "city_catalog": [
            {**row, "location_id": str(row["id"])}
            for row in random_rows(
                40,
                location_name_zh=[None, *skewed_names],
                latitude=[None, 95.0, 89.51, 0.1, 1.6],
                longitude=[None, 179.7, 179.7, 0.2],
            )
        ],
        "name_lists": listed("daily_areas", *skewed_names, "无")
        + listed("current_areas", *skewed_names, "无"),
    }
    data_dir = tmp_path_factory.mktemp("awkward")
    write_tables(data_dir, tables)
    return str(data_dir)
