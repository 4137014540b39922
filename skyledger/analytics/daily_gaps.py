"""Coverage reports, gap detection and imputation for the daily history.

``coverage`` and ``gaps`` are the results of ``plans.daily.compute_area_coverage`` and ``find_months_with_gaps``.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    avg,
    bit_count,
    bitwise_not,
    col,
    count,
    date_add,
    datediff,
    dayofmonth,
    explode,
    greatest,
    inline,
    last_day,
    lead,
    lit,
    sequence,
    size,
    struct,
    when,
    zeroifnull,
)

from skyledger.analytics.first_rows import deduplicate_daily
from skyledger.feeds.pages import parse_page_items, is_in_requested_month
from skyledger.feeds.records import answered
from skyledger.operators.coverage import aggregate_days_by_month, bitmask_to_dates
from skyledger.operators.frames import union_all
from skyledger.operators.keys import keep_first
from skyledger.operators.lookup import Lookup
from skyledger.operators.series import with_day_runs
from skyledger.operators.sieves import build_bounds_predicate
from skyledger.session import checkpoint

MEASURES = ("max_temp", "min_temp")
_AREA_MONTH_KEYS = ["area_name", "month_start"]


def filter_daily_range(
    daily: DataFrame, areas: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return the stored rows of the distinct ``areas`` from ``start_date`` to ``end_date``, inclusive.

    The date range and area name bounds are pushed down to the scan, which skips non-matching row groups.
    """
    area_lookup = Lookup.of(areas, "area_name")
    in_range = daily.filter(
        col("wdate").between(start_date, end_date)
        & build_bounds_predicate(area_lookup.rows, "area_name")
    )
    return area_lookup.join(in_range, "id", "left_semi").select(*daily.columns)


def missing_days(coverage: DataFrame) -> DataFrame:
    """Return one row per area and missing day."""
    days = bitmask_to_dates(col("missing_set"), col("month_start"))
    return coverage.filter(col("missing_set") != 0).select(
        "area_name", explode(days).alias("wdate"), "month_start"
    )


def build_coverage_report(coverage: DataFrame) -> DataFrame:
    """Count stored and missing days per area and month, and flag months with duplicates."""
    days_in_month = dayofmonth(last_day("month_start"))
    stored_days = bit_count("stored_set")
    return coverage.withColumn(
        "missing", bitmask_to_dates(col("missing_set"), col("month_start"))
    ).select(
        *_AREA_MONTH_KEYS,
        days_in_month.alias("days_in_month"),
        "stored_rows",
        stored_days.alias("stored_days"),
        (stored_days == days_in_month).alias("complete"),
        (col("stored_rows") > stored_days).alias("has_duplicates"),
        size("missing").alias("missing_days"),
        array_min("missing").alias("first_missing"),
        array_max("missing").alias("last_missing"),
    )


def find_gap_ranges(coverage: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Find runs of consecutive missing days. ``kind`` indicates which ends of the date range a run touches."""
    runs = (
        with_day_runs(missing_days(coverage), "area_name", "wdate")
        .groupBy("area_name", "run")
        .agg(
            F.min("wdate").alias("first_day"),
            F.max("wdate").alias("last_day"),
            count("*").cast("int").alias("days"),
        )
    )
    is_leading = col("first_day") == start_date
    is_trailing = col("last_day") == end_date
    kind = (
        when(is_leading & is_trailing, "all")
        .when(is_leading, "leading")
        .when(is_trailing, "trailing")
        .otherwise("inner")
    )
    return runs.withColumn("kind", kind).drop("run")


def build_fill_report(
    gaps: DataFrame, pages: DataFrame, fill_rows: DataFrame
) -> DataFrame:
    """Per month with gaps, count the fetched pages and the days needed, filled by ``fill_rows`` and still missing."""
    page_counts = (
        pages.filter((col("kind") == "daily") & answered())
        .groupBy(_AREA_MONTH_KEYS)
        .agg(count("*").alias("pages"))
    )
    fill_coverage = aggregate_days_by_month(fill_rows, "area_name", "wdate").selectExpr(
        *_AREA_MONTH_KEYS, "stored_set as supplied_set"
    )
    missing_count = bit_count("missing_set")
    filled_count = bit_count(col("missing_set").bitwiseAND(zeroifnull("supplied_set")))
    return (
        gaps.join(page_counts, _AREA_MONTH_KEYS, "left")
        .join(fill_coverage, _AREA_MONTH_KEYS, "left")
        .select(
            *_AREA_MONTH_KEYS,
            missing_count.alias("wanted"),
            zeroifnull("pages").alias("pages"),
            filled_count.alias("filled"),
            (missing_count - filled_count).alias("missed"),
        )
    )


def preview_fill_report(gaps: DataFrame, pages: DataFrame) -> DataFrame:
    """Build the fill report for a dry run of loading the monthly ``pages``, parsing only those for months with gaps."""
    gap_lookup = Lookup.of(gaps, *_AREA_MONTH_KEYS)
    items = parse_page_items(gap_lookup.join(pages, "page_id", "left_semi"))
    return build_fill_report(
        gap_lookup.rows, pages, items.filter(is_in_requested_month())
    )


def find_page_revisions(pages: DataFrame, daily: DataFrame) -> DataFrame:
    """Find stored temperatures that are null or different where the day's latest landed page has a value."""
    key_cols = ["area_name", "wdate"]
    items = parse_page_items(pages).filter(is_in_requested_month())
    latest_items = keep_first(
        items, key_cols, [bitwise_not("page_id"), "item_no"], [*MEASURES, "page_id"]
    )
    joined = (
        deduplicate_daily(daily, *MEASURES)
        .alias("stored")
        .join(latest_items.alias("shown"), key_cols)
    )
    measure_structs = [
        struct(
            lit(name).alias("measure"),
            col(f"stored.{name}").alias("stored_value"),
            col(f"shown.{name}").alias("page_value"),
        )
        for name in MEASURES
    ]
    compared = joined.select(*key_cols, inline(array(*measure_structs)), "page_id")
    return compared.filter(
        col("page_value").isNotNull()
        & ~col("page_value").eqNullSafe(col("stored_value"))
    )


def interpolate_short_gaps(daily: DataFrame, max_gap_days: int = 7) -> DataFrame:
    """Linearly interpolate each measure across gaps of at most ``max_gap_days`` days between two known values."""
    unpivoted = deduplicate_daily(daily, *MEASURES).unpivot(
        ["area_name", "wdate"], list(MEASURES), "measure", "value"
    )
    date_window = Window.partitionBy("area_name", "measure").orderBy("wdate")
    intervals = unpivoted.filter(col("value").isNotNull()).select(
        "area_name",
        "measure",
        col("wdate").alias("day_before"),
        lead("wdate").over(date_window).alias("day_after"),
        col("value").cast("double").alias("before"),
        lead("value").over(date_window).alias("after"),
    )
    span = datediff("day_after", "day_before")
    offset = col("offset")
    gap_days = intervals.filter(span.between(2, max_gap_days + 1)).withColumn(
        "offset", explode(sequence(lit(1), span - 1))
    )
    return gap_days.select(
        "area_name",
        date_add("day_before", offset).alias("wdate"),
        "measure",
        (col("before") + (col("after") - col("before")) * offset / span).alias(
            "estimate"
        ),
        "day_before",
        "day_after",
    )


def impute_from_donor_areas(
    missing: DataFrame, daily: DataFrame, donors: DataFrame
) -> DataFrame:
    """Impute each area's ``missing`` days from a small set of ``donors`` (``area_name``, ``other_area``).

    Each donor with a valid maximum and minimum for the day contributes their midpoint and range, both adjusted
    by the area's mean difference from that donor. The estimate is the mean of these contributions, with the range
    clamped to at least 0. Unlike interpolation, this tracks the actual weather across gaps of any length.

    Every missing day gets a ``state``: ``estimated`` (``stand_ins`` is the number of donors used), ``no_offer``
    if no donor can provide an estimate for the day, or ``no_stand_in`` if the area has no donors.
    """
    max_temp, min_temp = (col(name).cast("double") for name in MEASURES)
    valid_days = deduplicate_daily(daily, *MEASURES).filter(max_temp >= min_temp)
    observed = valid_days.select(
        "area_name",
        "wdate",
        ((max_temp + min_temp) / 2).alias("middle"),
        (max_temp - min_temp).alias("spread"),
    )
    target_days = checkpoint(missing.select("area_name", "wdate"))
    donor_pairs = checkpoint(donors["area_name", "other_area"])
    donor_values = observed.toDF("other_area", "wdate", "other_middle", "other_spread")
    paired = (
        union_all([observed, target_days.withColumn("wanted", lit(True))])
        .join(donor_pairs, "area_name")
        .join(donor_values.hint("merge"), ["other_area", "wdate"])
    )

    def adjust_donor_value(name: str) -> Column:
        donor_value = col(f"other_{name}")
        return donor_value + avg(col(name) - donor_value).over(
            Window.partitionBy("area_name", "other_area")
        )

    estimates = (
        paired.withColumns(
            {name: adjust_donor_value(name) for name in ("middle", "spread")}
        )
        .filter("wanted and middle is not null")
        .groupBy("area_name", "wdate")
        .agg(
            count("*").cast("int").alias("offers"),
            avg("middle").alias("middle"),
            greatest(avg("spread"), lit(0)).alias("spread"),
        )
    )
    areas_with_donors = donor_pairs.select(
        "area_name", lit(True).alias("served")
    ).distinct()
    state = (
        when(col("offers") > 0, "estimated")
        .when(col("served"), "no_offer")
        .otherwise("no_stand_in")
    )
    return (
        target_days.join(estimates, ["area_name", "wdate"], "left")
        .join(areas_with_donors, "area_name", "left")
        .select(
            "area_name",
            "wdate",
            state.alias("state"),
            zeroifnull("offers").alias("stand_ins"),
            (col("middle") + col("spread") / 2).alias("max_temp"),
            (col("middle") - col("spread") / 2).alias("min_temp"),
        )
    )
