"""Load, repair and export the hourly table."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, xxhash64

from skyledger.feeds import hourly_csv
from skyledger.feeds.archive import archive_records, with_city_codes
from skyledger.feeds.city_codes import match_cities
from skyledger.feeds.current import build_current_records
from skyledger.feeds.records import LANDING_ORDER
from skyledger.functions.times import truncate_to_month
from skyledger.jobs.arrivals import new_arrivals
from skyledger.jobs.loading import LoadResult, validate_and_quarantine, load_records
from skyledger.operators.coverage import collect_months
from skyledger.operators.frames import spread
from skyledger.operators.keys import keep_first, deduplicate_high_cardinality
from skyledger.operators.lookup import Lookup
from skyledger.operators.sieves import build_bounds_predicate
from skyledger.plans.current import check_allowlist, plan_poll_requests
from skyledger.schemas import (
    ARCHIVE_FILES,
    AREAS,
    CITY_CATALOG,
    CURRENT_REPLIES,
    HOURLY_FIELDS,
    WEATHER_HOURLY,
)
from skyledger.session import checkpoint
from skyledger.settings import RunSettings
from skyledger.sources.dataset import Dataset
from skyledger.sources.files import HOURLY_CSV, write_quoted_csv
from skyledger.sources.table import Table, WriteResult
from skyledger.sources.warehouse import Warehouse

HOURLY_DEDUPLICATED = replace(WEATHER_HOURLY, name="weather_hourly_deduplicated")


def load_archive(
    landed: Dataset, warehouse: Warehouse, settings: RunSettings
) -> LoadResult:
    """Append the archive observations that are not already in the hourly table from either feed.

    Pending files are selected from metadata alone: their id, their fetch time, and the size and modification time of
    the data file that stores them. A body is reread only if one of these changes, or when its city gets a code.
    """
    job = "archive_load_hourly"
    metadata_columns = ("version", "file_id", "city", "stored_in")
    processed_log = warehouse.receipts(job, "version", "has_code")
    versioned = landed.stamped(ARCHIVE_FILES).withColumn(
        "version", xxhash64("file_id", "city", "fetched_at", "stamp")
    )
    pending = with_city_codes(
        versioned.select(*metadata_columns), warehouse.table(AREAS).read()
    )
    # A file processed with a city code is skipped permanently; one processed without is skipped until it has a code.
    for has_code in (lit(True), col("code").isNotNull()):
        pending = (
            processed_log.with_seen(pending.withColumn("has_code", has_code))
            .filter("not seen")
            .drop("seen")
        )
    pending = Lookup.of(pending.distinct(), *metadata_columns)
    files = pending.join(
        spread(
            versioned.filter(build_bounds_predicate(pending.rows, "stored_in")),
            "file_id",
        ),
        None,
    )
    result = load_records(
        job,
        archive_records(files, settings.time_zone),
        WEATHER_HOURLY,
        warehouse,
        settings,
    )
    processed_log.add(pending.rows)
    return result


def ingest_current(
    landed: Dataset, warehouse: Warehouse, settings: RunSettings
) -> LoadResult:
    """Append the tracked cities' polled observations that are not stored yet, including late-arriving ones."""
    return _load_polls(landed, _get_tracked_locations(landed), warehouse, settings)


def ingest_new_polls(
    landed: Dataset, warehouse: Warehouse, settings: RunSettings
) -> LoadResult:
    """Run ``ingest_current`` on unprocessed files only. All files are reprocessed when the tracked cities change."""
    locations = checkpoint(_get_tracked_locations(landed))
    with new_arrivals(
        "current_ingest", landed, warehouse, CURRENT_REPLIES, steered_by=locations
    ) as unprocessed:
        return _load_polls(unprocessed, locations, warehouse, settings)


def merge_csv(
    lines: DataFrame, warehouse: Warehouse, settings: RunSettings
) -> LoadResult:
    """Append the lines of the unquoted CSV whose area and time are not yet in the hourly table."""
    return load_records(
        "hourly_csv_merge",
        hourly_csv.build_table_records(lines),
        WEATHER_HOURLY,
        warehouse,
        settings,
    )


def append_archive_to_csv(
    landed: Dataset,
    warehouse: Warehouse,
    settings: RunSettings,
    existing_lines: DataFrame | None = None,
) -> LoadResult:
    """Convert the archive to the warehouse's hourly CSV, skipping cities already in it or in ``existing_lines``.

    Each city is converted only once; use ``load_archive`` to pick up new months. Each part file is committed together
    with a cumulative index of cities, so earlier parts are never read.
    """

    def append_new_cities(csv_table: Table) -> LoadResult:
        existing = (
            csv_table.indexed()
            if existing_lines is None
            else csv_table.indexed().union(
                hourly_csv.get_distinct_areas(existing_lines)
            )
        )
        existing_cities = Lookup.of(existing.toDF("city").distinct(), "city")
        files = existing_cities.join(
            landed.bodies(ARCHIVE_FILES), "file_id", "left_anti"
        )
        records = archive_records(
            with_city_codes(files, warehouse.table(AREAS).read()), settings.time_zone
        )
        batch = validate_and_quarantine(
            "archive_append_csv", records, HOURLY_CSV, warehouse, settings
        )
        rows = keep_first(
            batch.rows.select(*LANDING_ORDER, *HOURLY_FIELDS),
            HOURLY_CSV.key,
            LANDING_ORDER,
        )
        written = csv_table.append(rows)
        return LoadResult(written.count, batch.quarantined, written.rows)

    return warehouse.table(HOURLY_CSV).changing(append_new_cities)


def export_quoted_csv(
    lines: DataFrame, path: str, warehouse: Warehouse, settings: RunSettings
) -> DataFrame:
    """Write the unquoted CSV as quoted CSV for bulk import to the new folder ``path``, and return the output lines."""
    batch = validate_and_quarantine(
        "hourly_csv_quoted_export",
        hourly_csv.build_export_records(lines),
        HOURLY_CSV,
        warehouse,
        settings,
    )
    return write_quoted_csv(batch.rows.select(*HOURLY_FIELDS), path)


def deduplicate(warehouse: Warehouse) -> WriteResult:
    """Overwrite ``HOURLY_DEDUPLICATED`` with the first stored row for each area and time."""
    rows = deduplicate_high_cardinality(
        warehouse.table(WEATHER_HOURLY).read(), WEATHER_HOURLY.key, ["id"]
    )
    return warehouse.table(HOURLY_DEDUPLICATED).replace(rows)


def backfill_codes(warehouse: Warehouse) -> DataFrame:
    """Backfill the missing city codes in the hourly table, and return the area names that still have none.

    Only the month partitions in which a code changes are rewritten, and they are replaced atomically. Rows appended
    concurrently by another job are left unchanged and get their code in the next run.
    """

    def fill_missing_codes(hourly_table: Table) -> DataFrame:
        missing_code_rows = hourly_table.read().filter(col("code").isNull())
        area_months = checkpoint(
            missing_code_rows.select(
                "area", truncate_to_month(col("obs_time")).alias("month_start")
            ).distinct()
        )
        matches = match_cities(area_months, "area", warehouse.table(AREAS).read())
        code_lookup = Lookup.of(matches.withColumnRenamed("code", "city_code"), "area")
        matched_area_months = code_lookup.join(area_months, "month_start").filter(
            col("city_code").isNotNull()
        )
        if months := collect_months(matched_area_months, "month_start"):
            rows = code_lookup.join(hourly_table.read(months), "id", "left")
            hourly_table.replace_months(
                rows.withColumn("code", coalesce("code", "city_code")),
                beside_appends=True,
            )
        return code_lookup.rows.filter(col("city_code").isNull()).drop("city_code")

    return warehouse.publish(
        "reports/uncoded_hourly_areas",
        warehouse.table(WEATHER_HOURLY).changing(fill_missing_codes),
    ).rows


def _get_tracked_locations(landed: Dataset) -> DataFrame:
    return plan_poll_requests(
        check_allowlist(landed.names("current_areas"), landed.table(CITY_CATALOG))
    )


def _load_polls(
    landed: Dataset, locations: DataFrame, warehouse: Warehouse, settings: RunSettings
) -> LoadResult:
    records = build_current_records(landed.bodies(CURRENT_REPLIES), locations)
    return load_records("current_ingest", records, WEATHER_HOURLY, warehouse, settings)
