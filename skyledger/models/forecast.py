"""Forecast the daily maximum temperature a few days ahead."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, cos, sin, unix_date

from skyledger.models.regression import fit_linear
from skyledger.models.seasonal import get_daily_maxima, year_angle
from skyledger.session import checkpoint

TRAILING_DAYS = (7, 21, 60)


def backtest_forecast(
    daily: DataFrame, training_end: date, horizon: int = 3
) -> DataFrame:
    """Train on the days before ``training_end`` and forecast later days ``horizon`` days ahead.

    ``baseline`` is the maximum on the day the forecast is issued. A single model for all areas predicts the
    change from the baseline using its deviation from the area's trailing means and seasonal features, so an
    area needs no history of its own in the training period. Forecasts issued before the last training day
    are excluded to avoid look-ahead bias.
    """
    area_window = Window.partitionBy("area_name").orderBy(unix_date("wdate"))
    baseline = F.max("max_temp").over(area_window.rangeBetween(-horizon, -horizon))
    angle = year_angle(col("wdate"))
    features = {
        "season_cos": cos(angle),
        "season_sin": sin(angle),
        **{
            f"below_mean_{days}": avg("max_temp").over(
                area_window.rangeBetween(1 - horizon - days, -horizon)
            )
            - baseline
            for days in TRAILING_DAYS
        },
    }
    with_features = get_daily_maxima(daily).withColumns(
        {"baseline": baseline, **features}
    )
    examples = checkpoint(with_features.filter(col("baseline").isNotNull()))
    training = examples.filter(col("wdate") < training_end)
    predicted_change = fit_linear(
        training, list(features), col("max_temp").cast("double") - col("baseline")
    )
    return examples.filter(
        col("wdate") >= training_end + timedelta(days=horizon - 1)
    ).select(
        "area_name",
        "wdate",
        col("max_temp").alias("actual"),
        "baseline",
        (col("baseline") + predicted_change).alias("predicted"),
    )
