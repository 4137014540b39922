"""Plan which cities to poll for current conditions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when, zeroifnull

from skyledger.operators.frames import union_all
from skyledger.operators.lookup import Lookup

RESPONSE_LANGUAGE = "en"


def check_allowlist(allowlist_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Count the catalog ``matches`` for each allowlisted ``name``, setting ``location_id`` if there is exactly one.

    ``state`` is ``missing``, ``single`` or ``multiple``. Counting per name prevents a missing city and a
    duplicated one from cancelling out.
    """
    name_counts_df = (
        _select_catalog_entries(catalog_df)
        .groupBy("name")
        .agg(count("*").alias("count"), F.min("location_id").alias("first"))
    )
    match_count = zeroifnull("count").cast("int")
    return allowlist_df.join(name_counts_df, "name", "left").select(
        "name",
        when(match_count == 1, col("first")).alias("location_id"),
        match_count.alias("matches"),
        when(match_count == 0, "missing")
        .when(match_count == 1, "single")
        .otherwise("multiple")
        .alias("state"),
    )


def lookup_cities(names_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Return all catalog entries for each ``name``, with its match count and state.

    An unmatched name produces one row with a null ``location_id``.
    """
    status_lookup = Lookup.of(
        check_allowlist(names_df, catalog_df).drop("location_id"), "name"
    )
    unmatched_df = status_lookup.rows.filter(col("matches") == 0)
    return union_all(
        [
            status_lookup.join(_select_catalog_entries(catalog_df), "location_id"),
            unmatched_df,
        ]
    )


def plan_poll_requests(checked_df: DataFrame) -> DataFrame:
    """Return a request for each city that ``check_allowlist`` matched to exactly one catalog entry."""
    return checked_df.filter(col("state") == "single").select(
        col("name").alias("area"), "location_id", lit(RESPONSE_LANGUAGE).alias("lang")
    )


def _select_catalog_entries(catalog_df: DataFrame) -> DataFrame:
    return catalog_df.select(col("location_name_zh").alias("name"), "location_id")
