"""Parse the daily history's free-text weather and wind fields into typed columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_position,
    coalesce,
    element_at,
    get,
    lit,
    nullif,
    regexp_extract,
    size,
    split,
    when,
)

from skyledger.analytics.first_rows import deduplicate_daily

# The daily source formats a weather transition as "A转B" or "A~B".
TRANSITION_PATTERN = "[转~]"
# Wind directions, clockwise from north in 45-degree steps.
WIND_DIRECTIONS = (
    "北风",
    "东北风",
    "东风",
    "东南风",
    "南风",
    "西南风",
    "西风",
    "西北风",
)
# Wind force is a Beaufort number, a range of them, or one of two light-wind labels meaning force 0 to 2.
WIND_FORCE_PATTERN = r"\A([0-9]{1,2})(?:~([0-9]{1,2}))?级\z"
LIGHT_WIND_LABELS = ("微风", "<3级")


def parse_weather_text(daily: DataFrame) -> DataFrame:
    """Parse the starting and ending weather, wind direction and wind force range for each area and day.

    Each of the three is null unless its text exactly matches one of the source's formats.
    """
    parts = split("weather", TRANSITION_PATTERN)
    conditions = when((size(parts) <= 2) & ~array_contains(parts, ""), parts)
    direction, force = (get(split("wind", " ", 2), index) for index in (0, 1))
    sector = nullif(array_position(lit(list(WIND_DIRECTIONS)), direction), lit(0)) - 1

    def extract_force(group: int) -> Column:
        return regexp_extract(force, WIND_FORCE_PATTERN, group).try_cast("int")

    return deduplicate_daily(daily, "weather", "wind").select(
        "area_name",
        "wdate",
        element_at(conditions, 1).alias("weather_from"),
        element_at(conditions, -1).alias("weather_to"),
        (sector * (360 // len(WIND_DIRECTIONS))).cast("int").alias("wind_dir"),
        when(force.isin(*LIGHT_WIND_LABELS), 0)
        .otherwise(extract_force(1))
        .alias("force_min"),
        when(force.isin(*LIGHT_WIND_LABELS), 2)
        .otherwise(coalesce(extract_force(2), extract_force(1)))
        .alias("force_max"),
    )
