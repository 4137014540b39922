"""Queries on the administrative hierarchy and the mapping of feed names to it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.analytics import crosswalk, geography
from skyledger.feeds import area_tree, city_codes
from skyledger.jobs.areas import export_city_slugs, load_area_trees
from skyledger.jobs.onboarding import onboard_provinces
from skyledger.queries.trial import DEFAULT_SETTINGS, create_sandbox
from skyledger.schemas import (
    ARCHIVE_FILES,
    AREAS,
    STATIONS,
    WEATHER_DAILY,
    WEATHER_HOURLY,
)
from skyledger.settings import RunSettings
from skyledger.sources.dataset import Dataset, Source


def area_tree_flatten(spark: SparkSession, source: Source) -> DataFrame:
    """Flatten the hierarchy files to one row per node, with its depth, actual parent and post-order position."""
    return area_tree.flatten_trees(Dataset.of(spark, source).saved_files("area_tree"))


def area_tree_load(
    spark: SparkSession, source: Source, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Load the hierarchy files and return the rows added to the area table."""
    return load_area_trees(*create_sandbox(spark, source), settings).rows


def area_tree_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Find stored areas that were renamed, moved, assigned a new level or removed in the hierarchy files."""
    dataset = Dataset.of(spark, source)
    return geography.diff_area_hierarchy(
        dataset.table(AREAS), dataset.saved_files("area_tree")
    )


def city_slug_map(spark: SparkSession, source: Source) -> DataFrame:
    """Export the pinyin slug of each city in the selected provinces as a JSON object and read it back."""
    landed, warehouse = create_sandbox(spark, source)
    return export_city_slugs(
        landed, landed.names("provinces"), f"{warehouse.root}/exports/city_slugs"
    )


def province_onboarding(
    spark: SparkSession, source: Source, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report identifiers and planned requests across the three weather feeds for each city in the selected provinces."""
    landed, warehouse = create_sandbox(spark, source)
    return onboard_provinces(
        landed, warehouse, settings, f"{warehouse.root}/exports/city_slugs"
    )


def area_ancestors(spark: SparkSession, source: Source) -> DataFrame:
    """Return all ancestors of each area, for filtering and aggregating at any level."""
    return geography.area_ancestors(Dataset.of(spark, source).table(AREAS))


def area_station_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Count the railway stations in each area, including its descendants."""
    dataset = Dataset.of(spark, source)
    return geography.count_stations_by_area(
        dataset.table(AREAS), dataset.table(STATIONS)
    )


def city_code_match(spark: SparkSession, source: Source) -> DataFrame:
    """Report whether each city name in the hourly feeds matches one official city, several or none."""
    dataset = Dataset.of(spark, source)
    city_names = (
        dataset.table(ARCHIVE_FILES)
        .select("city")
        .union(dataset.table(WEATHER_HOURLY).select("area"))
    )
    return city_codes.match_cities(city_names, "city", dataset.table(AREAS))


def daily_area_code_map(spark: SparkSession, source: Source) -> DataFrame:
    """Map each name in the daily history to the first area, at any level, whose name contains it."""
    dataset = Dataset.of(spark, source)
    return city_codes.find_first_containing_area(
        dataset.table(WEATHER_DAILY), "area_name", dataset.table(AREAS)
    )


def daily_area_code_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """List the alternative area matches for each name in the daily history, alongside the selected match."""
    dataset = Dataset.of(spark, source)
    return city_codes.find_alternative_area_matches(
        dataset.table(WEATHER_DAILY), "area_name", dataset.table(AREAS)
    )


def area_feed_crosswalk(spark: SparkSession, source: Source) -> DataFrame:
    """Map each official city to its names in the daily, archive and current feeds."""
    dataset = Dataset.of(spark, source)
    return crosswalk.build_name_crosswalk(
        dataset.table(AREAS),
        dataset.table(WEATHER_DAILY),
        dataset.table(WEATHER_HOURLY),
    )


def daily_hourly_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile daily maximum and minimum temperatures with the hourly observations for the same city and day."""
    dataset = Dataset.of(spark, source)
    return crosswalk.reconcile_daily_with_hourly(
        dataset.table(WEATHER_DAILY),
        dataset.table(WEATHER_HOURLY),
        dataset.table(AREAS),
    )
