"""Publish the request tables that the fetcher consumes. Each job returns the requests it wrote."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from skyledger.feeds.pages import with_location_ids
from skyledger.jobs.daily import get_failed_index_pages, get_allowlisted_areas
from skyledger.jobs.folders import get_folder_inventory
from skyledger.jobs.loading import BadInputError, quarantine, raise_if_strict
from skyledger.jobs.raw import RAW_ARCHIVE
from skyledger.jobs.stations import get_pending_searches
from skyledger.plans.archive import (
    plan_location_requests,
    plan_month_requests,
    plan_refetch_requests,
)
from skyledger.plans.current import check_allowlist, plan_poll_requests
from skyledger.plans.daily import MODES, get_months_to_check, plan_page_requests
from skyledger.schemas import (
    ARCHIVE_FILES,
    CITY_CATALOG,
    FINISHED_AREAS,
    WEATHER_DAILY,
    WEB_PAGES,
)
from skyledger.session import checkpoint
from skyledger.settings import RunSettings
from skyledger.sources.dataset import Dataset
from skyledger.sources.warehouse import Warehouse


def plan_daily_pages(
    landed: Dataset,
    warehouse: Warehouse,
    settings: RunSettings,
    modes: Sequence[str] = MODES,
) -> DataFrame:
    """Request the monthly pages that could contain a missing day. Failed index pages are quarantined."""
    failed_pages = get_failed_index_pages(landed)
    raise_if_strict("daily_request_plan", failed_pages, settings)
    quarantine("daily_request_plan", failed_pages, warehouse)
    months = {month for mode in modes for month in get_months_to_check(mode, settings)}
    finished_areas = warehouse.ledger(FINISHED_AREAS).names("area_name")
    daily = warehouse.table(WEATHER_DAILY).read(months)
    requests = plan_page_requests(
        get_allowlisted_areas(landed), finished_areas, daily, modes, settings
    )
    return warehouse.publish("requests/daily_pages", requests).rows


def resolve_locations(
    landed: Dataset, warehouse: Warehouse, need_slug: bool = False
) -> DataFrame:
    """Resolve each archive city's location id, and request the location page again for unresolved cities.

    With ``need_slug``, no page is requested for a city without a slug. Unlike the other planning jobs, this returns
    all cities with their state.
    """
    cities = landed.entries("archive_cities").select(
        col("name").alias("city"), col("detail").alias("slug")
    )
    locations = checkpoint(
        with_location_ids(
            cities, landed.table(WEB_PAGES).filter(col("kind") == "location")
        )
    )
    eligible_locations = (
        locations.filter(col("slug").isNotNull()) if need_slug else locations
    )
    warehouse.publish(
        "requests/location_pages", plan_location_requests(eligible_locations)
    )
    return locations


def plan_archive_months(
    landed: Dataset,
    warehouse: Warehouse,
    settings: RunSettings,
    locations: DataFrame | None = None,
) -> DataFrame:
    """Request the archive months that have no complete landed file. Resolves ``locations`` first if not provided."""
    locations = resolve_locations(landed, warehouse) if locations is None else locations
    requests = plan_month_requests(locations, landed.bodies(ARCHIVE_FILES), settings)
    return warehouse.publish("requests/archive_months", requests).rows


def plan_archive_refetch(
    landed: Dataset,
    warehouse: Warehouse,
    settings: RunSettings,
    folder: str | None = None,
) -> DataFrame:
    """Request the months missing or incomplete in a download ``folder`` (default: the raw archive), with a reason.

    Unlike ``plan_archive_months`` this reads no payloads, so its cost scales with the file count, not the data size.
    """
    if folder is None:
        inventory = (
            warehouse.table(RAW_ARCHIVE)
            .read()
            .withColumn("failure", lit(None).cast("string"))
        )
    else:
        inventory = get_folder_inventory(folder, warehouse, settings)
    requests = plan_refetch_requests(
        resolve_locations(landed, warehouse), inventory, settings
    )
    return warehouse.publish("requests/archive_months", requests).rows


def plan_current_polls(
    landed: Dataset, warehouse: Warehouse, settings: RunSettings
) -> DataFrame:
    """Request each tracked city's current conditions, and report names that do not match exactly one catalog entry."""
    allowlist_matches = checkpoint(
        check_allowlist(landed.names("current_areas"), landed.table(CITY_CATALOG))
    )
    unresolved = allowlist_matches.filter(col("state") != "single").drop("location_id")
    if settings.strict and (first_unresolved := unresolved.first()):
        raise BadInputError(
            f"{first_unresolved['name']} has {first_unresolved.matches} entries in the city catalogue"
        )
    warehouse.publish("reports/unresolved_current_areas", unresolved)
    return warehouse.publish(
        "requests/current_polls", plan_poll_requests(allowlist_matches)
    ).rows


def plan_station_searches(landed: Dataset, warehouse: Warehouse) -> DataFrame:
    """Request searches for the stations that are neither stored nor recorded as not found."""
    return warehouse.publish(
        "requests/station_searches", get_pending_searches(landed, warehouse)
    ).rows
