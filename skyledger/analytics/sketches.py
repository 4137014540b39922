"""Approximate aggregations using mergeable sketches, which shuffle a few kilobytes per group instead of raw rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_format,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    xxhash64,
    zeroifnull,
)

from skyledger.functions.times import truncate_to_month

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
# The relative rank error of a quantile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000
# 2^14 registers give distinct counts a standard error below 1%.
HLL_PRECISION_BITS = 14


def estimate_temperature_quantiles(hourly: DataFrame) -> DataFrame:
    """Compute the exact reading count and approximate temperature ``QUANTILES`` per area and month."""
    monthly_stats = (
        hourly.filter(col("temperature").isNotNull())
        .groupBy("area", truncate_to_month(col("obs_time")).alias("month_start"))
        .agg(
            count("*").alias("reading_count"),
            percentile_approx(
                "temperature", list(QUANTILES.values()), PERCENTILE_ACCURACY
            ).alias("quantiles"),
        )
    )
    quantile_cols = {
        name: get("quantiles", index) for index, name in enumerate(QUANTILES)
    }
    return monthly_stats.withColumns(quantile_cols).drop("quantiles")


def estimate_monthly_distinct_counts(hourly: DataFrame) -> DataFrame:
    """Count rows and estimate distinct areas and keys per month, merging the monthly sketches for period ``all``."""
    hash_cols = {
        "distinct_areas": xxhash64("area"),
        "distinct_keys": xxhash64("area", "obs_time"),
    }
    monthly_sketches = hourly.groupBy(
        truncate_to_month(col("obs_time")).alias("month_start")
    ).agg(
        count("*").alias("stored_rows"),
        *(
            hll_sketch_agg(value, HLL_PRECISION_BITS).alias(name)
            for name, value in hash_cols.items()
        ),
    )
    agg_exprs = [
        zeroifnull(F.sum("stored_rows")).alias("stored_rows"),
        *(
            zeroifnull(hll_sketch_estimate(hll_union_agg(name))).alias(name)
            for name in hash_cols
        ),
    ]
    by_month = monthly_sketches.groupBy(
        date_format("month_start", "yyyy-MM").alias("period")
    ).agg(*agg_exprs)
    return by_month.union(monthly_sketches.agg(lit("all"), *agg_exprs))
