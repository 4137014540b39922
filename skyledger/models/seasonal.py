"""Fit an annual temperature curve per area: max_temp = base + cos_coef * cos(x) + sin_coef * sin(x)."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, cos, count, covar_pop, datediff, lit, sin

from skyledger.analytics.first_rows import deduplicate_daily
from skyledger.settings import HISTORY_START

DAYS_PER_YEAR = 365.25


def get_daily_maxima(daily: DataFrame) -> DataFrame:
    """Return deduplicated ``area_name``, ``wdate`` and ``max_temp`` rows where ``max_temp`` is not null."""
    return deduplicate_daily(daily, "max_temp").filter(col("max_temp").isNotNull())


def year_angle(day: Column) -> Column:
    """Convert a date to the curve's angle x in radians: 0 at ``HISTORY_START``, increasing by 2 * pi per year."""
    return datediff(day, lit(HISTORY_START)) * (2 * math.pi / DAYS_PER_YEAR)


def seasonal_normal(day: Column) -> Column:
    """Evaluate the seasonal curve on ``day`` using the row's coefficient columns."""
    return (
        col("base")
        + col("cos_coef") * cos(year_angle(day))
        + col("sin_coef") * sin(year_angle(day))
    )


def fit_seasonal_curves(daily: DataFrame, min_days: int = 365) -> DataFrame:
    """Return the least-squares coefficients and RMSE for each area with at least ``min_days`` days of data."""
    return fit_curves(get_daily_maxima(daily)).filter(col("days") >= min_days)


def fit_curves(maxima: DataFrame, **aggregates: Column) -> DataFrame:
    """Fit the curves for all areas in a single aggregation, which also computes any additional ``aggregates``.

    With two predictors, the normal equations have a closed-form solution in terms of the covariances.
    """
    angle = year_angle(col("wdate"))
    terms = maxima.withColumns(
        {"c": cos(angle), "s": sin(angle), "y": col("max_temp").cast("double")}
    )
    moments = terms.groupBy("area_name").agg(
        count("*").cast("int").alias("days"),
        *(avg(term).alias(f"mean_{term}") for term in "csy"),
        *(
            covar_pop(*pair).alias(pair)
            for pair in ("cc", "ss", "cs", "cy", "sy", "yy")
        ),
        *(agg_expr.alias(name) for name, agg_expr in aggregates.items()),
    )
    coefficients = moments.selectExpr(
        "*",
        "try_divide(cy * ss - sy * cs, cc * ss - cs * cs) as cos_coef",
        "try_divide(sy * cc - cy * cs, cc * ss - cs * cs) as sin_coef",
    )
    return coefficients.selectExpr(
        "area_name",
        "days",
        "mean_y - cos_coef * mean_c - sin_coef * mean_s as base",
        "cos_coef",
        "sin_coef",
        "sqrt(greatest(yy - cos_coef * cy - sin_coef * sy, 0)) as rmse",
        *aggregates,
    )
