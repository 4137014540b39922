"""Detect daily temperatures that are outliers within their province, such as values that lost a digit in parsing.

Areas in a province differ in climate but share warm and cold spells. The expected value is therefore the area's
monthly baseline plus the province's typical deviation from baseline on that day. Both are medians, so they are
robust to the outliers themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, collect_set, count, median, when

from skyledger.analytics.daily_gaps import MEASURES
from skyledger.analytics.first_rows import deduplicate_areas
from skyledger.feeds.city_codes import filter_areas_by_level, resolve_city_codes
from skyledger.functions.times import truncate_to_month
from skyledger.operators.lookup import Lookup
from skyledger.schemas import CITY_LEVEL
from skyledger.session import checkpoint_as_table

OUTLIER_THRESHOLD_DEGREES = 8.0
MIN_AREAS = 3


def find_outliers(
    days: DataFrame,
    areas: DataFrame,
    threshold: float = OUTLIER_THRESHOLD_DEGREES,
    min_areas: int = MIN_AREAS,
) -> DataFrame:
    """Find measures in the deduplicated ``days`` whose ``stored_value`` is more than ``threshold`` from ``expected``.

    A value is checked only if at least ``min_areas`` areas in its province, including its own, have a value that day;
    ``compared`` holds that count. Areas without a city code are neither checked nor used for comparison.
    """
    cities = deduplicate_areas(filter_areas_by_level(areas, CITY_LEVEL), "pcode")
    province_lookup = Lookup.of(
        resolve_city_codes(days, "area_name", areas).join(cities, "code").drop("code"),
        "area_name",
    )
    with_province = province_lookup.join(
        days.select("area_name", "wdate", *MEASURES), "wdate"
    )
    month_window = Window.partitionBy("area_name", truncate_to_month(col("wdate")))
    with_baselines = with_province.withColumns(
        {f"{name}_level": median(name).over(month_window) for name in MEASURES}
    )
    stack_args = ", ".join(f"'{name}', {name}, {name}_level" for name in MEASURES)
    unpivoted = checkpoint_as_table(with_baselines).selectExpr(
        "pcode",
        "area_name",
        "wdate",
        f"stack({len(MEASURES)}, {stack_args}) as (measure, stored_value, level)",
    )
    # Median is partially aggregated as counts per distinct value, so each task shuffles little even for large provinces.
    province_stats = unpivoted.groupBy("pcode", "wdate", "measure").agg(
        median(col("stored_value") - col("level")).alias("departure"),
        count("stored_value").cast("int").alias("compared"),
    )
    stats_lookup = Lookup.of(
        province_stats.filter(col("compared") >= min_areas), "pcode", "wdate", "measure"
    )
    with_expected = stats_lookup.join(unpivoted, "area_name").withColumn(
        "expected", col("level") + col("departure")
    )
    outliers = with_expected.filter(
        F.abs(col("stored_value") - col("expected")) > threshold
    )
    return outliers.select(
        "area_name", "wdate", "measure", "stored_value", "expected", "compared"
    )


def mask_outliers(days: DataFrame, outliers: DataFrame) -> DataFrame:
    """Null out the values flagged by ``find_outliers`` in the deduplicated ``days``, leaving the rest unchanged."""
    outlier_measures = outliers.groupBy("area_name", "wdate").agg(
        collect_set("measure").alias("suspect")
    )
    flagged = Lookup.of(outlier_measures, "area_name", "wdate").join(days, None, "left")
    masked_cols = {
        name: when(array_contains("suspect", name), None).otherwise(col(name))
        for name in MEASURES
    }
    return flagged.withColumns(masked_cols).select(*days.columns)
