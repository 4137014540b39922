"""Plan requests for hourly archive months and location pages."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    date_format,
    format_string,
    last_day,
    lit,
    month,
    when,
    year,
)

from skyledger.feeds.archive import is_complete, with_observations
from skyledger.functions.times import month_range
from skyledger.operators.coverage import build_month_grid
from skyledger.operators.keys import anti_join
from skyledger.settings import RunSettings

ENGLISH_UNITS = "e"


def plan_location_requests(locations_df: DataFrame) -> DataFrame:
    """Return a location page request, by slug, for each city without a ``location_id``."""
    return locations_df.filter(col("location_id").isNull()).select(
        "city", "slug", col("state").alias("reason")
    )


def plan_month_requests(
    locations_df: DataFrame, files_df: DataFrame, settings: RunSettings
) -> DataFrame:
    """Return a request for each city with a ``location_id`` and each started month that has no complete file.

    Error payloads and files fetched before the end of their month do not count as complete.
    """
    complete_df = with_observations(files_df.filter(is_complete())).filter(
        col("failure").isNull()
    )
    return _build_requests(
        anti_join(
            _expected_months(locations_df, settings),
            complete_df,
            ["city", "month_start"],
        )
    )


def plan_refetch_requests(
    locations_df: DataFrame, file_metadata_df: DataFrame, settings: RunSettings
) -> DataFrame:
    """Plan the same requests as ``plan_month_requests`` from file metadata alone, adding a ``reason``.

    ``file_metadata_df`` has each file's ``city``, ``month_start``, ``complete`` flag and nullable ``failure``.
    The reason is ``fetched_early`` if the month has a usable file, otherwise the failure, or ``absent`` if no
    file exists.
    """
    is_usable = col("failure").isNull()
    month_status_df = file_metadata_df.groupBy("city", "month_start").agg(
        bool_or(is_usable & col("complete")).alias("landed"),
        when(bool_or(is_usable), "fetched_early")
        .otherwise(F.min("failure"))
        .alias("reason"),
    )
    pending_df = (
        _expected_months(locations_df, settings)
        .join(month_status_df, ["city", "month_start"], "left")
        .filter("landed is not true")
    )
    return _build_requests(
        pending_df, coalesce("reason", lit("absent")).alias("reason")
    )


def _expected_months(locations_df: DataFrame, settings: RunSettings) -> DataFrame:
    end_date = min(
        date(settings.last_archive_year, 12, 1), settings.today - timedelta(days=1)
    )
    months = month_range(date(settings.first_archive_year, 1, 1), end_date)
    return build_month_grid(locations_df.filter(col("location_id").isNotNull()), months)


def _build_requests(months_df: DataFrame, *extra_cols: Column) -> DataFrame:
    month_start = col("month_start")
    return months_df.select(
        "city",
        "month_start",
        "location_id",
        lit(ENGLISH_UNITS).alias("units"),
        date_format(month_start, "yyyyMMdd").alias("start_date"),
        date_format(last_day(month_start), "yyyyMMdd").alias("end_date"),
        format_string("%d-%d.json", year(month_start), month(month_start)).alias(
            "file_name"
        ),
        *extra_cols,
    )
