"""Queries on the stored hourly table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from skyledger.analytics import hourly, quality
from skyledger.jobs.hourly import backfill_codes, deduplicate
from skyledger.operators.coverage import collect_months
from skyledger.queries.trial import create_sandbox
from skyledger.schemas import WEATHER_HOURLY
from skyledger.sources.dataset import Dataset, Source


def hourly_repeated_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Return duplicate (area, obs_time) keys and whether their values conflict."""
    return quality.repeated_observations(_read_hourly(spark, source))


def hourly_keep_first(spark: SparkSession, source: Source) -> DataFrame:
    """Deduplicate the hourly table, keeping the first stored row per (area, obs_time)."""
    _, warehouse = create_sandbox(spark, source)
    return deduplicate(warehouse).rows.drop("flags")


def hourly_code_backfill(spark: SparkSession, source: Source) -> DataFrame:
    """Backfill city codes and return the current state of the rows whose code was null."""
    _, warehouse = create_sandbox(spark, source)
    table = warehouse.table(WEATHER_HOURLY)
    missing_code_df = table.read().filter(col("code").isNull())
    backfill_codes(warehouse)
    updated_df = table.read(collect_months(missing_code_df, "obs_time"))
    return updated_df.join(missing_code_df.hint("merge"), "id", "left_semi").select(
        "id", "area", "obs_time", "code"
    )


def hourly_quality_flags(spark: SparkSession, source: Source) -> DataFrame:
    """Flag physically impossible readings and isolated temperature spikes."""
    return quality.reading_flags(_read_hourly(spark, source))


def hourly_outages(spark: SparkSession, source: Source) -> DataFrame:
    """Find gaps longer than six hours in each area's time series."""
    return hourly.find_outages(_read_hourly(spark, source))


def hourly_feed_agreement(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each current-conditions observation with the archive observation nearest in time."""
    return hourly.compare_feeds(_read_hourly(spark, source))


def hourly_metric_units(spark: SparkSession, source: Source) -> DataFrame:
    """Return both feeds as a single time series in metric units."""
    return hourly.convert_to_metric(_read_hourly(spark, source))


def hourly_to_daily(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate observations by area, feed and day."""
    return hourly.summarize_by_day(_read_hourly(spark, source))


def hourly_regular_series(spark: SparkSession, source: Source) -> DataFrame:
    """Resample temperatures to hourly intervals without interpolating across outages."""
    return hourly.resample_hourly(_read_hourly(spark, source))


def hourly_rolling_day(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each area's rolling 24-hour minimum, maximum and mean temperature at every observation."""
    return hourly.compute_rolling_24h_stats(_read_hourly(spark, source))


def wind_rose(spark: SparkSession, source: Source) -> DataFrame:
    """Compute wind frequency and mean speed per area for each of eight compass sectors."""
    return hourly.wind_rose(_read_hourly(spark, source))


def _read_hourly(spark: SparkSession, source: Source) -> DataFrame:
    return Dataset.of(spark, source).table(WEATHER_HOURLY)
