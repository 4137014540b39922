"""Join the feeds on city code, since each feed spells place names differently."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_count,
    bit_or,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    lit,
    nullif,
    size,
    sort_array,
    try_subtract,
    when,
)

from skyledger.analytics.first_rows import (
    deduplicate_areas,
    deduplicate_daily,
    deduplicate_hourly,
)
from skyledger.analytics.quality import with_spikes
from skyledger.feeds.city_codes import filter_areas_by_level, resolve_city_codes
from skyledger.operators.lookup import Lookup
from skyledger.schemas import ARCHIVE_SOURCE, CITY_LEVEL, CURRENT_SOURCE
from skyledger.session import checkpoint

DAILY, ARCHIVE, CURRENT = FEEDS = ("daily", "archive", "current")
# Air temperatures in °C outside this range are sensor faults or placeholders.
VALID_TEMPERATURE_RANGE = (-60, 60)


def hourly_feed_name() -> Column:
    """Return the feed name of an hourly row, or null for an unknown source."""
    return when(col("source") == ARCHIVE_SOURCE, ARCHIVE).when(
        col("source") == CURRENT_SOURCE, CURRENT
    )


def build_name_crosswalk(
    areas: DataFrame, daily: DataFrame, hourly: DataFrame
) -> DataFrame:
    """List the names each feed uses for every city, with the number of distinct ``spellings``."""
    feed_spellings = checkpoint(
        daily.select(col("area_name").alias("spelling"), lit(DAILY).alias("feed"))
        .union(hourly.select("area", hourly_feed_name()))
        .filter(col("feed").isNotNull())
        .distinct()
    )

    def collect_names(feed: str) -> Column:
        names = sort_array(collect_list(when(col("feed") == feed, col("spelling"))))
        return nullif(array_join(names, "|"), lit("")).alias(f"{feed}_names")

    with_codes = feed_spellings.join(
        resolve_city_codes(feed_spellings, "spelling", areas), "spelling"
    )
    names_by_code = with_codes.groupBy("code").agg(
        *map(collect_names, FEEDS), size(collect_set("spelling")).alias("spellings")
    )
    cities = deduplicate_areas(filter_areas_by_level(areas, CITY_LEVEL), "name")
    return cities.join(names_by_code, "code", "left").fillna(0, ["spellings"])


def reconcile_daily_with_hourly(
    daily: DataFrame, hourly: DataFrame, areas: DataFrame
) -> DataFrame:
    """Compare each daily row with the maximum and minimum hourly temperatures of the same city and day."""
    code_lookup = build_city_code_lookup(daily, hourly, areas)
    days = code_lookup.join(deduplicate_daily(daily, "max_temp", "min_temp"), "wdate")
    return days.join(
        _aggregate_daily_observations(
            deduplicate_hourly(hourly, "temperature"), code_lookup
        ),
        ["code", "wdate"],
    ).select(
        "area_name",
        "wdate",
        "code",
        "observations",
        "hourly_max",
        "hourly_min",
        try_subtract("max_temp", "hourly_max").alias("max_diff"),
        try_subtract("min_temp", "hourly_min").alias("min_diff"),
    )


def derive_daily_from_hourly(
    missing: DataFrame, hourly: DataFrame, areas: DataFrame, min_periods: int = 4
) -> DataFrame:
    """Derive a maximum and minimum for the ``missing`` days (``area_name``, ``wdate``) from hourly readings.

    Extremes from a partial day would be misleading, so a day needs readings in at least ``min_periods`` of its
    four six-hour periods. Spikes and temperatures outside ``VALID_TEMPERATURE_RANGE`` are excluded.
    """
    code_lookup = build_city_code_lookup(missing, hourly, areas)
    readings = with_spikes(deduplicate_hourly(hourly, "temperature"))
    valid_readings = readings.filter(
        ~col("is_spike") & col("temperature").between(*VALID_TEMPERATURE_RANGE)
    )
    daily_stats = _aggregate_daily_observations(valid_readings, code_lookup).filter(
        col("periods") >= min_periods
    )
    return (
        code_lookup.join(missing, "wdate")
        .join(daily_stats, ["code", "wdate"])
        .selectExpr(
            "area_name",
            "wdate",
            "code",
            "observations",
            "hourly_max as max_temp",
            "hourly_min as min_temp",
        )
    )


def build_city_code_lookup(
    days: DataFrame, hourly: DataFrame, areas: DataFrame
) -> Lookup:
    """Build a lookup from ``area_name`` to city ``code`` for the names in the daily and hourly rows."""
    names = days.select("area_name").union(hourly.select("area"))
    return Lookup.of(resolve_city_codes(names, "area_name", areas), "area_name")


def _aggregate_daily_observations(
    observations: DataFrame, code_lookup: Lookup
) -> DataFrame:
    """Aggregate temperatures by city code and day, across all spellings and both hourly feeds."""
    readings = observations.filter(col("temperature").isNotNull())
    stats_by_name = readings.groupBy(
        col("area").alias("area_name"), col("obs_time").cast("date").alias("wdate")
    ).agg(
        count("*").alias("observations"),
        F.max("temperature").alias("hourly_max"),
        F.min("temperature").alias("hourly_min"),
        expr("bit_or(shiftleft(1, hour(obs_time) div 6))").alias("period_set"),
    )
    return (
        code_lookup.join(stats_by_name, "wdate")
        .groupBy("code", "wdate")
        .agg(
            F.sum("observations").alias("observations"),
            F.max("hourly_max").alias("hourly_max"),
            F.min("hourly_min").alias("hourly_min"),
            bit_count(bit_or("period_set")).alias("periods"),
        )
    )
