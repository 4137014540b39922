"""Extend feed coverage to whole provinces, or to the locations needed to cover railway stations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from skyledger.analytics.stations import compute_poll_coverage
from skyledger.jobs import planning
from skyledger.jobs.areas import export_city_slugs
from skyledger.operators.frames import union_all
from skyledger.operators.keys import count_by_key
from skyledger.plans.current import RESPONSE_LANGUAGE
from skyledger.plans.daily import FULL
from skyledger.schemas import ALLOWLISTS, CITY_CATALOG, STATIONS, WEATHER_HOURLY
from skyledger.session import checkpoint, run_concurrently
from skyledger.settings import RunSettings
from skyledger.sources.dataset import Dataset
from skyledger.sources.files import slugs_to_list_entries
from skyledger.sources.warehouse import Warehouse


def onboard_provinces(
    landed: Dataset, warehouse: Warehouse, settings: RunSettings, slug_path: str
) -> DataFrame:
    """Plan all three weather feeds for the cities of the ``provinces`` list, overriding the feeds' allowlists.

    The cities are exported to a slug file in the new folder ``slug_path``, which is the input for the plans. Cities
    without a slug are reported, since their location pages cannot be requested. Returns a per-city summary of the
    planned requests.
    """
    cities = checkpoint(export_city_slugs(landed, landed.names("provinces"), slug_path))
    tracked = (
        union_all(landed.names(name, "city") for name in ALLOWLISTS)
        .distinct()
        .withColumn("known", lit(True))
    )
    for name in ALLOWLISTS:
        landed = landed.with_list(name, slugs_to_list_entries(cities))
    locations = planning.resolve_locations(landed, warehouse, need_slug=True)
    archive_requests, daily_requests, poll_requests, _ = run_concurrently(
        warehouse.spark,
        lambda: planning.plan_archive_months(landed, warehouse, settings, locations),
        lambda: planning.plan_daily_pages(landed, warehouse, settings, [FULL]),
        lambda: planning.plan_current_polls(landed, warehouse, settings),
        lambda: warehouse.publish(
            "reports/cities_without_slug", cities.filter("slug is null").select("city")
        ),
    )
    for city_attributes in (
        locations.selectExpr("city", "location_id as archive_location_id"),
        poll_requests.selectExpr("area as city", "location_id as current_location_id"),
        count_by_key(archive_requests, ["city"]).toDF("city", "archive_requests"),
        count_by_key(daily_requests, ["area_name"]).toDF("city", "daily_requests"),
        tracked,
    ):
        cities = cities.join(city_attributes, "city", "left")
    summary = cities.fillna(0).withColumn("is_new", col("known").isNull()).drop("known")
    return warehouse.publish("reports/onboarded_cities", summary).rows


def plan_station_polls(
    landed: Dataset, warehouse: Warehouse, radius_km: int
) -> DataFrame:
    """Request a small set of extra locations so each station has an observed one within the radius, where possible.

    Returns the per-station coverage from ``compute_poll_coverage``.
    """
    catalog = landed.table(CITY_CATALOG)
    stored_tables = (
        warehouse.table(spec).read() for spec in (STATIONS, WEATHER_HOURLY)
    )
    coverage = checkpoint(compute_poll_coverage(catalog, *stored_tables, radius_km))
    added_locations = catalog.join(
        coverage.filter("state = 'added'").select("location_id").distinct(),
        "location_id",
    )
    requests = added_locations.select(
        col("location_name_zh").alias("area"),
        "location_id",
        lit(RESPONSE_LANGUAGE).alias("lang"),
    )
    warehouse.publish(f"requests/station_polls_{radius_km}km", requests)
    return coverage.select(lit(radius_km).alias("radius_km"), "*")
