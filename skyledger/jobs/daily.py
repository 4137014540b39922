"""Backfill the daily history from landed monthly pages, check it for outliers, and extract date ranges."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from skyledger.analytics.daily_gaps import filter_daily_range, build_fill_report
from skyledger.analytics.screening import (
    OUTLIER_THRESHOLD_DEGREES,
    find_outliers,
    mask_outliers,
)
from skyledger.feeds.pages import (
    daily_records,
    build_failed_page_records,
    get_tracked_areas,
)
from skyledger.functions.times import month_range
from skyledger.jobs.loading import LoadResult, load_records
from skyledger.operators.frames import union_all
from skyledger.operators.keys import keep_first
from skyledger.operators.lookup import Lookup
from skyledger.operators.sieves import build_bounds_predicate
from skyledger.plans.daily import (
    FULL,
    INCREMENTAL,
    get_months_to_check,
    find_months_with_gaps,
)
from skyledger.schemas import AREAS, FINISHED_AREAS, WEATHER_DAILY, WEB_PAGES
from skyledger.session import checkpoint_as_table, run_concurrently
from skyledger.settings import RunSettings
from skyledger.sources.dataset import Dataset
from skyledger.sources.warehouse import Warehouse

JOB_NAMES = {FULL: "daily_full_backfill", INCREMENTAL: "daily_incremental_update"}
DAILY_SCREENED = replace(WEATHER_DAILY, name="weather_daily_screened")


@dataclass(frozen=True)
class DailyResult(LoadResult):
    """A load result with the ``areas`` checked and a monthly ``report`` of days needed, filled and still missing."""

    areas: DataFrame
    report: DataFrame


def get_allowlisted_areas(landed: Dataset) -> DataFrame:
    """Return the allowlisted areas linked from the site's index pages, with their slugs."""
    return get_tracked_areas(
        landed.pages("index"), landed.names("daily_areas", "area_name")
    )


def get_failed_index_pages(landed: Dataset) -> DataFrame:
    return build_failed_page_records(
        landed.table(WEB_PAGES).filter(col("kind") == "index")
    )


def backfill_history(
    landed: Dataset, warehouse: Warehouse, settings: RunSettings
) -> DailyResult:
    """Backfill the full history of the unfinished areas, then record those that are now finished."""
    result = backfill_missing_days(landed, warehouse, settings, FULL)
    note_finished_areas(result, warehouse)
    return result


def update_recent_months(
    landed: Dataset, warehouse: Warehouse, settings: RunSettings
) -> DailyResult:
    """Run the incremental update: fill gaps in the previous and current month for every tracked area."""
    return backfill_missing_days(landed, warehouse, settings, INCREMENTAL)


def backfill_missing_days(
    landed: Dataset, warehouse: Warehouse, settings: RunSettings, mode: str
) -> DailyResult:
    """Append the missing days found in the landed pages and publish the fill report. The ledger is not updated.

    A page parsed by an earlier run is reparsed only while its month still has a gap.
    """
    months = get_months_to_check(mode, settings)
    area_names = get_allowlisted_areas(landed).select("area_name")
    if mode == FULL:
        area_names = area_names.join(
            warehouse.ledger(FINISHED_AREAS).names("area_name"),
            "area_name",
            "left_anti",
        )
    areas = Lookup.of(area_names, "area_name")
    stored = (
        warehouse.table(WEATHER_DAILY)
        .read(months)
        .filter(build_bounds_predicate(areas.rows, "area_name"))
    )
    gaps = Lookup.of(
        find_months_with_gaps(areas.rows, stored, months, settings.today),
        "area_name",
        "month_start",
    )

    job = JOB_NAMES[mode]
    processed_log = warehouse.receipts(
        job, "page_id", "area_name", "month_start", "fetched_at"
    )
    pages = areas.join(
        landed.pages("daily").filter(col("month_start").isin(months)),
        "page_id",
        "left_semi",
    )
    pages = processed_log.with_seen(pages)
    pages_to_parse = gaps.join(pages, "page_id", "left").filter(
        "not seen or missing_set is not null"
    )
    records = union_all(
        [daily_records(pages_to_parse, settings.today), get_failed_index_pages(landed)]
    )
    loaded = load_records(job, records, WEATHER_DAILY, warehouse, settings)

    published, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.publish(
            f"reports/{job}",
            build_fill_report(gaps.rows, landed.table(WEB_PAGES), loaded.rows),
        ),
        lambda: processed_log.add(pages.filter("not seen")),
    )
    return DailyResult(
        loaded.inserted, loaded.quarantined, loaded.rows, areas.rows, published.rows
    )


def note_finished_areas(result: DailyResult, warehouse: Warehouse) -> int:
    """Add the areas with no required page outstanding to the ledger, and return their count.

    Call this after the rows are written: a failure in between only causes those areas to be checked again,
    whereas the opposite order could lose their days permanently.
    """
    outstanding = result.report.filter(col("pages") == 0)
    return warehouse.ledger(FINISHED_AREAS).add(
        result.areas.join(outstanding, "area_name", "left_anti")
    )


def extract_days(
    warehouse: Warehouse, areas: DataFrame, first: date, last: date
) -> DataFrame:
    """Return each ``area_name``'s stored rows from ``first`` to ``last``, pruning most other months and areas."""
    return filter_daily_range(
        warehouse.table(WEATHER_DAILY).read(month_range(first, last)),
        areas,
        first,
        last,
    )


def publish_temperature_outliers(
    warehouse: Warehouse, threshold: float = OUTLIER_THRESHOLD_DEGREES
) -> DataFrame:
    """Publish and return the temperatures that deviate from their province's by more than ``threshold`` degrees.

    ``DAILY_SCREENED`` is overwritten with the first stored row for each area and day, with the outliers set to null.
    The source history is not modified, so a value that proves correct on review is not lost.
    """
    daily = checkpoint_as_table(
        keep_first(warehouse.table(WEATHER_DAILY).read(), WEATHER_DAILY.key, ["id"])
    )
    outliers = find_outliers(daily, warehouse.table(AREAS).read(), threshold)
    outliers = warehouse.publish("reports/suspect_temperatures", outliers).rows
    warehouse.table(DAILY_SCREENED).replace(mask_outliers(daily, outliers))
    return outliers
