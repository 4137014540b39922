"""Parse the HTML feeds: area index pages, monthly weather pages and city location pages."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    get,
    lit,
    max_by,
    min_by,
    nullif,
    posexplode,
    posexplode_outer,
    regexp_extract,
    split,
    struct,
    substring_index,
    to_json,
    try_element_at,
    when,
)

from skyledger.feeds.records import (
    answered,
    to_records,
    build_failed_response_records,
    transport_failure_reason,
)
from skyledger.functions.markup import extract_day_cells, extract_link_parts
from skyledger.functions.text import drop_last_character, parse_integer, strip
from skyledger.functions.times import truncate_to_month, parse_date
from skyledger.schemas import WEATHER_DAILY, WEB_PAGES
from skyledger.session import limit_arrow_batches

# Pattern for the weather station ID on a location page, and the suffix the archive provider appends to that ID.
STATION_ID_PATTERN = r'(?d)class="station-id">\((.+?)\)'
LOCATION_SUFFIX = ":9:CN"


def build_failed_page_records(pages: DataFrame) -> DataFrame:
    """Build a rejected record for each page with an HTTP error status or no response."""
    return build_failed_response_records(
        pages.withColumn("failure", transport_failure_reason()), WEB_PAGES
    )


def extract_index_links(pages: DataFrame) -> DataFrame:
    """Extract all area links from successfully fetched index pages, numbered in document order. Keeps duplicates."""
    limit_arrow_batches(pages.sparkSession)
    links = pages.filter(answered()).select(
        "page_id", posexplode(extract_link_parts(col("body"))).alias("index", "parts")
    )
    return links.select(
        "page_id",
        (col("index") + 1).alias("link_no"),
        strip(get("parts", 0)).alias("area_name"),
        try_element_at(split(strip(get("parts", 1)), "/"), lit(-2)).alias("slug"),
    )


def get_tracked_areas(index_pages: DataFrame, allowed_areas: DataFrame) -> DataFrame:
    """Return the ``allowed_areas`` listed on the index pages, each with its first non-null slug, if any."""
    link_order = when(col("slug").isNotNull(), struct("page_id", "link_no"))
    listed_areas = (
        extract_index_links(index_pages)
        .groupBy("area_name")
        .agg(min_by("slug", link_order).alias("slug"))
    )
    return listed_areas.join(allowed_areas, "area_name")


def parse_page_items(pages: DataFrame) -> DataFrame:
    """Parse successfully fetched monthly pages into one typed row per day. ``wdate`` is null for an invalid date."""
    return _explode_items_outer(pages.filter(answered())).filter(
        col("item_no").isNotNull()
    )


def is_in_requested_month() -> Column:
    """Check whether an item's date falls in the month its page was requested for."""
    return truncate_to_month(col("wdate")) == col("month_start")


def daily_records(pages: DataFrame, today: date) -> DataFrame:
    """Build records for the daily table. Failed pages and items without a valid date are rejected.

    Days outside the requested month and days after ``today``, which are forecasts, are filtered out.
    """
    is_item = col("item_no").isNotNull()
    reason = coalesce("failure", when(is_item & col("wdate").isNull(), "bad_date"))
    items = _explode_items_outer(pages).filter(
        reason.isNotNull() | (is_in_requested_month() & (col("wdate") <= today))
    )
    return to_records(
        items,
        WEB_PAGES,
        *WEATHER_DAILY.data_columns,
        position=col("item_no"),
        reason=reason,
        detail=when(is_item, to_json("cells")).otherwise(col("failed_body")),
    )


def with_location_ids(cities: DataFrame, pages: DataFrame) -> DataFrame:
    """Add the archive's ``location_id`` to each ``city``, using its latest location page that has a station ID.

    ``state`` is ``found``, ``no_id`` if none of its successfully fetched pages has an ID, or ``no_page``.
    """
    station_id = nullif(regexp_extract("body", STATION_ID_PATTERN, 1), lit(""))
    station_ids = pages.filter(answered()).select(
        col("area_name").alias("city"), "page_id", station_id.alias("station")
    )
    station_page_id = when(col("station").isNotNull(), col("page_id"))
    latest_locations = station_ids.groupBy("city").agg(
        concat(max_by("station", station_page_id), lit(LOCATION_SUFFIX)).alias(
            "location_id"
        ),
        F.max(station_page_id).alias("page_id"),
        when(count("station") > 0, "found").otherwise("no_id").alias("state"),
    )
    return cities.join(latest_locations, "city", "left").fillna("no_page", ["state"])


def _explode_items_outer(pages: DataFrame) -> DataFrame:
    """Explode each page into one row per item. A failed or empty page yields one row with a null ``item_no``."""
    limit_arrow_batches(pages.sparkSession)
    failure = transport_failure_reason()
    items = pages.select(
        "page_id",
        "area_name",
        "month_start",
        failure.alias("failure"),
        when(failure.isNotNull(), col("body")).alias("failed_body"),
        extract_day_cells(when(failure.isNull(), col("body"))).alias("days"),
    ).select("*", posexplode_outer("days").alias("index", "cells"))
    day, max_temp, min_temp, weather, wind = (
        strip(get("cells", index)) for index in range(5)
    )
    return items.withColumns(
        {
            "item_no": col("index") + 1,
            "wdate": parse_date(substring_index(day, " ", 1)),
            "max_temp": parse_integer(drop_last_character(max_temp)),
            "min_temp": parse_integer(drop_last_character(min_temp)),
            "weather": weather,
            "wind": wind,
        }
    ).drop("days", "index")
