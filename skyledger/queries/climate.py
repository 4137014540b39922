"""Climate summaries, estimates and models."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skyledger.analytics import climate, sketches
from skyledger.models import (
    feels_like,
    forecast,
    phrases,
    seasonal,
    similar_areas,
    zones,
)
from skyledger.schemas import AREAS, WEATHER_DAILY, WEATHER_HOURLY
from skyledger.sources.dataset import Dataset, Source


def monthly_climate(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate temperatures and rain and snow days per area and month, with the prior year's mean maximum."""
    return climate.monthly_climate(_read_daily(spark, source))


def province_climate_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up monthly temperatures to city, province and national level."""
    return climate.rollup_monthly_temperatures(
        _read_daily(spark, source), Dataset.of(spark, source).table(AREAS)
    )


def daily_temperature_anomalies(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the z-score of each daily maximum relative to its area and calendar month."""
    return climate.compute_temperature_anomalies(_read_daily(spark, source))


def heat_waves(spark: SparkSession, source: Source) -> DataFrame:
    """Find each area's periods of three or more consecutive days that reach 35 °C."""
    return climate.heat_waves(_read_daily(spark, source))


def daily_record_days(spark: SparkSession, source: Source) -> DataFrame:
    """Return each area's five hottest and five coldest days."""
    return climate.rank_extreme_days(_read_daily(spark, source))


def approx_temperature_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the lower, median and upper percentiles of hourly temperature per area and month."""
    return sketches.estimate_temperature_quantiles(_read_hourly(spark, source))


def approx_monthly_distincts(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct counts of areas and observations, per month and overall."""
    return sketches.estimate_monthly_distinct_counts(_read_hourly(spark, source))


def approx_similar_areas(
    spark: SparkSession, source: Source, exact: bool = False
) -> DataFrame:
    """Find three areas with similar daily maxima for each area, to use as donors when imputing long gaps."""
    return (similar_areas.nearest_areas if exact else similar_areas.similar_areas)(
        _read_daily(spark, source)
    )


def seasonal_temperature_fit(spark: SparkSession, source: Source) -> DataFrame:
    """Fit an annual temperature curve per area, giving a smooth baseline for any day."""
    return seasonal.fit_seasonal_curves(_read_daily(spark, source))


def max_temperature_forecast(
    spark: SparkSession, source: Source, training_end: date = date(2013, 1, 1)
) -> DataFrame:
    """Backtest three-day forecasts of the daily maximum against actual values after the training period."""
    return forecast.backtest_forecast(_read_daily(spark, source), training_end)


def feels_like_imputation(spark: SparkSession, source: Source) -> DataFrame:
    """Impute missing feels-like temperatures, and predict on held-out days for validation."""
    return feels_like.impute_feels_like(_read_hourly(spark, source))


def climate_zones(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster the areas into four climate zones by annual temperature profile."""
    return zones.assign_climate_zones(_read_daily(spark, source))


def weather_phrase_alignment(spark: SparkSession, source: Source) -> DataFrame:
    """Map each English phrase in the two hourly feeds to the corresponding Chinese term in the daily feed."""
    dataset = Dataset.of(spark, source)
    return phrases.align_phrases(
        dataset.table(WEATHER_DAILY),
        dataset.table(WEATHER_HOURLY),
        dataset.table(AREAS),
    )


def _read_daily(spark: SparkSession, source: Source) -> DataFrame:
    return Dataset.of(spark, source).table(WEATHER_DAILY)


def _read_hourly(spark: SparkSession, source: Source) -> DataFrame:
    return Dataset.of(spark, source).table(WEATHER_HOURLY)
