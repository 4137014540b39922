"""Deduplicate the stored tables by key, keeping the first row stored (lowest ``id``).

Each function returns only the key and the requested columns, so no others are read or shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from skyledger.operators.keys import keep_first, deduplicate_high_cardinality
from skyledger.schemas import AREAS, STATIONS, WEATHER_DAILY, WEATHER_HOURLY


def deduplicate_areas(areas: DataFrame, *columns: str) -> DataFrame:
    return keep_first(areas, AREAS.key, ["id"], columns)


def deduplicate_daily(daily: DataFrame, *columns: str) -> DataFrame:
    return deduplicate_high_cardinality(daily, WEATHER_DAILY.key, ["id"], columns)


def deduplicate_hourly(hourly: DataFrame, *columns: str) -> DataFrame:
    return deduplicate_high_cardinality(hourly, WEATHER_HOURLY.key, ["id"], columns)


def deduplicate_stations(stations: DataFrame, *columns: str) -> DataFrame:
    return keep_first(stations, STATIONS.key, ["id"], columns)
