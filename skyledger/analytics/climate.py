"""Climate summaries of the daily history.

After deduplication an area has at most one row per date, so every window partition here is bounded
by the date range, regardless of how many rows are stored for the area.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    grouping,
    lit,
    max_by,
    month,
    row_number,
    stddev,
    struct,
    try_divide,
    unix_date,
    when,
    year,
)

from skyledger.analytics.first_rows import deduplicate_areas, deduplicate_daily
from skyledger.feeds.city_codes import filter_areas_by_level, resolve_city_codes
from skyledger.functions.times import truncate_to_month
from skyledger.operators.series import with_day_runs
from skyledger.schemas import CITY_LEVEL

RAIN, SNOW = "雨", "雪"
HOT_DAY_THRESHOLD = 35


def monthly_climate(daily: DataFrame) -> DataFrame:
    """Aggregate temperatures and rain and snow days by area and month, with the prior year's mean maximum."""
    weather = col("weather")
    flagged = daily.withColumns(
        {
            "rain": weather.contains(RAIN).cast("int"),
            "snow": weather.contains(SNOW).cast("int"),
        }
    )
    monthly_stats = (
        deduplicate_daily(flagged, "max_temp", "min_temp", "rain", "snow")
        .groupBy("area_name", truncate_to_month(col("wdate")).alias("month_start"))
        .agg(
            count("*").cast("int").alias("days"),
            avg("max_temp").alias("mean_max"),
            avg("min_temp").alias("mean_min"),
            F.max("max_temp").alias("highest"),
            F.min("min_temp").alias("lowest"),
            count_if(col("rain") == 1).cast("int").alias("rain_days"),
            count_if(col("snow") == 1).cast("int").alias("snow_days"),
        )
    )
    year_window = Window.partitionBy("area_name", month("month_start")).orderBy(
        year("month_start")
    )
    return monthly_stats.withColumn(
        "mean_max_last_year", F.max("mean_max").over(year_window.rangeBetween(-1, -1))
    )


def rollup_monthly_temperatures(daily: DataFrame, areas: DataFrame) -> DataFrame:
    """Roll up monthly temperatures to city, province and country level, weighting each daily row equally."""
    city_provinces = deduplicate_areas(
        filter_areas_by_level(areas, CITY_LEVEL), "pcode"
    )
    area_months = (
        deduplicate_daily(daily, "max_temp", "min_temp")
        .groupBy("area_name", truncate_to_month(col("wdate")).alias("month_start"))
        .agg(
            count("*").alias("days"),
            F.sum("max_temp").alias("max_sum"),
            count("max_temp").alias("max_count"),
            F.sum("min_temp").alias("min_sum"),
            count("min_temp").alias("min_count"),
            F.max("max_temp").alias("highest"),
            F.min("min_temp").alias("lowest"),
        )
    )
    with_codes = area_months.join(
        resolve_city_codes(daily, "area_name", areas).join(city_provinces, "code"),
        "area_name",
    )
    grouping_sets = [["month_start", "code"], ["month_start", "pcode"], ["month_start"]]
    scope = (
        when(grouping("code") == 0, "city")
        .when(grouping("pcode") == 0, "province")
        .otherwise("all")
    )
    totals = with_codes.groupingSets(grouping_sets, "month_start", "pcode", "code").agg(
        scope.alias("scope"),
        count_distinct("code").alias("cities"),
        F.sum("days").alias("area_days"),
        try_divide(F.sum("max_sum"), F.sum("max_count")).alias("mean_max"),
        try_divide(F.sum("min_sum"), F.sum("min_count")).alias("mean_min"),
        F.max("highest").alias("highest"),
        F.min("lowest").alias("lowest"),
    )
    metric_cols = ["cities", "area_days", "mean_max", "mean_min", "highest", "lowest"]
    return totals.select(
        "scope",
        coalesce("code", "pcode", lit("")).alias("code"),
        "month_start",
        *metric_cols,
    )


def compute_temperature_anomalies(daily: DataFrame) -> DataFrame:
    """Compute the z-score of each daily maximum within its area and calendar month, across all years."""
    month_window = Window.partitionBy("area_name", month("wdate"))
    return (
        deduplicate_daily(daily, "max_temp")
        .filter(col("max_temp").isNotNull())
        .withColumns(
            {
                "normal": avg("max_temp").over(month_window),
                "spread": stddev("max_temp").over(month_window),
            }
        )
        .withColumn(
            "z_score", try_divide(col("max_temp") - col("normal"), col("spread"))
        )
    )


def heat_waves(
    daily: DataFrame, threshold: int = HOT_DAY_THRESHOLD, min_days: int = 3
) -> DataFrame:
    """Find runs of at least ``min_days`` consecutive days with a maximum at or above ``threshold``."""
    hot_days = deduplicate_daily(daily, "max_temp").filter(col("max_temp") >= threshold)
    return (
        with_day_runs(hot_days, "area_name", "wdate")
        .groupBy("area_name", "run")
        .agg(
            F.min("wdate").alias("first_day"),
            F.max("wdate").alias("last_day"),
            count("*").cast("int").alias("days"),
            F.max("max_temp").alias("peak_temp"),
            max_by("wdate", struct("max_temp", -unix_date("wdate"))).alias("peak_day"),
        )
        .filter(col("days") >= min_days)
        .drop("run")
    )


def rank_extreme_days(daily: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each area's ``top_n`` hottest days by maximum and coldest by minimum, breaking ties by earliest date."""
    extremes = (
        deduplicate_daily(daily, "max_temp", "min_temp")
        .withColumnsRenamed({"max_temp": "hottest", "min_temp": "coldest"})
        .unpivot(["area_name", "wdate"], ["hottest", "coldest"], "kind", "temperature")
        .filter(col("temperature").isNotNull())
    )
    sort_key = col("temperature").cast("bigint") * when(
        col("kind") == "hottest", -1
    ).otherwise(1)
    rank = row_number().over(
        Window.partitionBy("area_name", "kind").orderBy(sort_key, "wdate")
    )
    ranked = extremes.select(
        "area_name", "kind", rank.alias("place"), "wdate", "temperature"
    )
    return ranked.filter(col("place") <= top_n)
