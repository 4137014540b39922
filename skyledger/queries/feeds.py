"""Queries for planning, validating and loading the two hourly feeds and their CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, month, sha2, year

from skyledger.feeds import archive
from skyledger.feeds.hourly_csv import extract_data_lines
from skyledger.jobs import hourly, planning, raw
from skyledger.plans.current import lookup_cities
from skyledger.queries.trial import DEFAULT_SETTINGS, create_sandbox
from skyledger.schemas import ARCHIVE_FILES, CITY_CATALOG
from skyledger.settings import RunSettings
from skyledger.sources.dataset import Dataset, Source
from skyledger.streaming.inbox import split_into_deliveries


def archive_location_ids(spark: SparkSession, source: Source) -> DataFrame:
    """Return each archive city's provider location ID, or the reason its location page must be refetched."""
    return planning.resolve_locations(*create_sandbox(spark, source))


def archive_request_plan(
    spark: SparkSession, source: Source, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the archive months to download for each city, skipping those with a complete file."""
    return planning.plan_archive_months(*create_sandbox(spark, source), settings)


def archive_refetch_plan(
    spark: SparkSession, source: Source, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the months that are missing from the raw archive or were only fetched before month end.

    The plan is built without reading the stored payloads.
    """
    dataset, warehouse = create_sandbox(spark, source)
    raw.store_new_payloads(dataset, warehouse, settings)
    return planning.plan_archive_refetch(dataset, warehouse, settings)


def archive_store_payloads(
    spark: SparkSession, source: Source, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Merge the input files into the raw archive in two batches and return the resulting table."""
    dataset, warehouse = create_sandbox(spark, source)
    for batch_df in split_into_deliveries(dataset.table(ARCHIVE_FILES), "file_id", 2):
        raw.store_payloads(
            dataset.with_table(ARCHIVE_FILES, batch_df), warehouse, settings
        )
    stored_df = warehouse.table(raw.RAW_ARCHIVE).read()
    return stored_df.select(
        "city",
        year("month_start").alias("year"),
        month("month_start").alias("month"),
        "file_id",
        "complete",
        col("observation_count").alias("observations"),
        sha2("body", 256).alias("body_sha256"),
    )


def archive_field_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Count populated, null and missing values per month and JSON field in the raw archive."""
    return archive.profile_fields(Dataset.of(spark, source).bodies(ARCHIVE_FILES))


def archive_load_hourly(
    spark: SparkSession, source: Source, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Load the archive into the hourly table and return the appended rows."""
    return hourly.load_archive(*create_sandbox(spark, source), settings).rows


def archive_append_csv(
    spark: SparkSession, source: Source, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the rows appended to the hourly CSV for archive cities missing from the saved CSV files."""
    dataset, warehouse = create_sandbox(spark, source)
    return hourly.append_archive_to_csv(
        dataset, warehouse, settings, _read_csv_lines(dataset)
    ).rows


def hourly_csv_merge(
    spark: SparkSession, source: Source, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Merge the saved CSV files into the hourly table and return the inserted rows."""
    dataset, warehouse = create_sandbox(spark, source)
    return hourly.merge_csv(_read_csv_lines(dataset), warehouse, settings).rows


def hourly_csv_quoted_export(
    spark: SparkSession, source: Source, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Export the saved CSV lines for bulk import, with text fields quoted and numeric fields unquoted."""
    dataset, warehouse = create_sandbox(spark, source)
    return hourly.export_quoted_csv(
        _read_csv_lines(dataset),
        f"{warehouse.root}/exports/hourly_quoted",
        warehouse,
        settings,
    )


def city_lookup(spark: SparkSession, source: Source) -> DataFrame:
    """Return the catalog entries for each allowlisted city and whether the match is unique."""
    dataset = Dataset.of(spark, source)
    return lookup_cities(dataset.names("current_areas"), dataset.table(CITY_CATALOG))


def current_request_plan(
    spark: SparkSession, source: Source, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one current-conditions request per tracked city."""
    return planning.plan_current_polls(*create_sandbox(spark, source), settings)


def current_ingest(
    spark: SparkSession, source: Source, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Ingest the polled current conditions into the hourly table and return the inserted rows."""
    return hourly.ingest_current(*create_sandbox(spark, source), settings).rows


def _read_csv_lines(dataset: Dataset) -> DataFrame:
    return extract_data_lines(dataset.saved_files("hourly_csv"))
