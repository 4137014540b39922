"""Queries on railway stations and the place searches used to geocode them."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from skyledger.analytics import geography, stations
from skyledger.feeds.places import explode_ranked_candidates
from skyledger.jobs.onboarding import plan_station_polls
from skyledger.jobs.planning import plan_station_searches
from skyledger.jobs.stations import (
    geocode_stations,
    load_dumps,
    reject_unmatched_searches,
)
from skyledger.operators.frames import union_all
from skyledger.plans.stations import plan_pending_searches
from skyledger.queries.trial import DEFAULT_SETTINGS, create_sandbox
from skyledger.schemas import (
    AREAS,
    CITY_CATALOG,
    PLACE_REPLIES,
    REJECTED_STATIONS,
    STATIONS,
    WEATHER_DAILY,
    WEATHER_HOURLY,
)
from skyledger.session import run_concurrently
from skyledger.settings import RunSettings
from skyledger.sources.dataset import Dataset, Source


def station_search_plan(spark: SparkSession, source: Source) -> DataFrame:
    """Return the pending place searches: station names that are neither stored nor rejected."""
    return plan_station_searches(*create_sandbox(spark, source))


def place_candidates(spark: SparkSession, source: Source) -> DataFrame:
    """Return each search response's ranked candidates, flagging the first exact and first prefix type code match."""
    return explode_ranked_candidates(Dataset.of(spark, source).bodies(PLACE_REPLIES))


def station_geocode(
    spark: SparkSession, source: Source, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Geocode stations from the fetched search responses and return the inserted rows."""
    return geocode_stations(*create_sandbox(spark, source), settings).rows


def station_dump_load(
    spark: SparkSession, source: Source, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Load stations from the saved candidate dumps and return the inserted rows."""
    return load_dumps(*create_sandbox(spark, source), settings).rows


def station_reject_ledger(spark: SparkSession, source: Source) -> DataFrame:
    """Add newly unmatched searches to the reject ledger and return all names excluded from future requests."""
    dataset, warehouse = create_sandbox(spark, source)
    ledger = warehouse.ledger(REJECTED_STATIONS)
    ledger.lines.compact()
    new_rejects_df = reject_unmatched_searches(dataset, warehouse)
    joined_df = ledger.names("keywords").join(new_rejects_df, "keywords", "left")
    return joined_df.select(
        "keywords", col("reason").isNotNull().alias("is_new"), "reason"
    )


def station_geocode_progress(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize geocoding progress and pending search counts per city."""
    dataset = Dataset.of(spark, source)
    entries_df = dataset.entries("station_list")
    rejected_df = dataset.names(REJECTED_STATIONS, "keywords")
    return stations.summarize_geocode_progress(
        entries_df, dataset.table(STATIONS), rejected_df, dataset.bodies(PLACE_REPLIES)
    )


def station_endless_searches(spark: SparkSession, source: Source) -> DataFrame:
    """Find searches that stay pending despite a conclusive response and so are retried on every run."""
    dataset = Dataset.of(spark, source)
    entries_df = dataset.entries("station_list")
    rejected_df = dataset.names(REJECTED_STATIONS, "keywords")
    pending_df = plan_pending_searches(entries_df, dataset.table(STATIONS), rejected_df)
    return stations.find_stuck_searches(pending_df, dataset.bodies(PLACE_REPLIES))


def station_area_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Validate each station's area code and province name against the area hierarchy."""
    dataset = Dataset.of(spark, source)
    return geography.audit_station_areas(dataset.table(STATIONS), dataset.table(AREAS))


def station_monthly_weather(spark: SparkSession, source: Source) -> DataFrame:
    """Count frost, heat and snow days per station and month, using the daily history of the station's city."""
    dataset = Dataset.of(spark, source)
    return stations.summarize_monthly_weather(
        dataset.table(STATIONS), dataset.table(AREAS), dataset.table(WEATHER_DAILY)
    )


def station_nearest_conditions(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest temperature for each station from the nearest city with observations within 100 km."""
    dataset = Dataset.of(spark, source)
    return stations.get_nearest_conditions(
        dataset.table(STATIONS),
        dataset.table(CITY_CATALOG),
        dataset.table(WEATHER_HOURLY),
    )


def station_catalog_conditions(
    spark: SparkSession, source: Source, radii_km: Sequence[int] = (100, 25)
) -> DataFrame:
    """For each radius and station, return the observed location in range or a catalog location to start polling."""
    tasks = (
        partial(plan_station_polls, *create_sandbox(spark, source), radius_km)
        for radius_km in radii_km
    )
    return union_all(run_concurrently(spark, *tasks))


def station_daily_interpolation(spark: SparkSession, source: Source) -> DataFrame:
    """Interpolate daily temperatures at each station's coordinates from the three nearest areas within 200 km."""
    dataset = Dataset.of(spark, source)
    return stations.interpolate_station_temperatures(
        dataset.table(STATIONS),
        dataset.table(CITY_CATALOG),
        dataset.table(WEATHER_DAILY),
    )


def station_site_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster station records into sites, assigning records within 500 meters of each other to the same site."""
    return stations.cluster_nearby_stations(Dataset.of(spark, source).table(STATIONS))
