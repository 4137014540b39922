"""Impute missing feels-like temperatures in the hourly feeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    dayofmonth,
    exp,
    greatest,
    least,
    lit,
    signum,
    when,
)

from skyledger.analytics.first_rows import deduplicate_hourly
from skyledger.models.regression import fit_linear

# Readings outside these ranges are sensor faults: they are excluded from training and clipped for prediction.
VALID_RANGES = {"temperature": (-60, 55), "humidity": (0, 100), "wind_speed": (0, 150)}
HOLDOUT_INTERVAL_DAYS = 5


def impute_feels_like(hourly: DataFrame) -> DataFrame:
    """Predict ``feels_like`` for rows where it is null (``imputed``) and for a validation set (``held_out``).

    Every fifth day of the month is held out in full to avoid data leakage between adjacent hours.
    """
    complete_rows = deduplicate_hourly(hourly, "feels_like", *VALID_RANGES).dropna(
        subset=list(VALID_RANGES)
    )
    role = (
        when(col("feels_like").isNull(), "imputed")
        .when(dayofmonth("obs_time") % HOLDOUT_INTERVAL_DAYS == 0, "held_out")
        .otherwise("training")
    )
    features = _build_comfort_features()
    examples = complete_rows.withColumns({"role": role, **features})
    training = examples.filter(col("role") == "training")
    for name, (low, high) in VALID_RANGES.items():
        training = training.filter(col(name).between(low, high))
    predicted_offset = fit_linear(
        training, list(features), col("feels_like").cast("double") - col("temperature")
    )
    return examples.filter(col("role") != "training").select(
        "area",
        "obs_time",
        "role",
        "feels_like",
        (_clip_to_valid_range("temperature") + predicted_offset).alias("predicted"),
    )


def _build_comfort_features() -> dict[str, Column]:
    """Build features from the terms of the standard apparent-temperature, wind-chill and heat-index formulas."""
    temperature, humidity, wind_speed = map(_clip_to_valid_range, VALID_RANGES)
    cold_degrees = greatest(10 - temperature, lit(0))
    heat_degrees = greatest(temperature - 26, lit(0))
    return {
        "air": temperature,
        "damp": humidity,
        "breeze": wind_speed,
        "vapour_pressure": humidity
        / 100
        * 6.105
        * exp(17.27 * temperature / (237.7 + temperature)),
        "chill": signum(cold_degrees) * F.pow(wind_speed, 0.16),
        "deep_chill": cold_degrees * F.pow(wind_speed, 0.16),
        "heat": heat_degrees,
        "humid_heat": heat_degrees * humidity / 100,
    }


def _clip_to_valid_range(name: str) -> Column:
    low, high = VALID_RANGES[name]
    return least(greatest(col(name), lit(low)), lit(high))
