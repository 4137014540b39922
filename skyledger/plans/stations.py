"""Plan search requests for railway stations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit

from skyledger.feeds.places import SEARCH_TYPES
from skyledger.operators.keys import anti_join

STATION_SUFFIX = "站"


def plan_searches(entries: DataFrame) -> DataFrame:
    """Build one search per work list entry, appending the 站 (station) suffix that the names omit."""
    return entries.select(
        concat("name", lit(STATION_SUFFIX)).alias("keywords"),
        "entry_id",
        col("detail").alias("city_name"),
        lit(SEARCH_TYPES).alias("types"),
    )


def plan_pending_searches(
    entries: DataFrame, stations: DataFrame, rejected_keywords: DataFrame
) -> DataFrame:
    """Return the planned searches whose ``keywords`` match neither a stored station nor ``rejected_keywords``."""
    processed_keywords = stations.select(
        col("station_name").alias("keywords")
    ).unionByName(rejected_keywords)
    return anti_join(plan_searches(entries), processed_keywords, ["keywords"])
