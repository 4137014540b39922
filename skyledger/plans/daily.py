"""Plan requests for monthly history pages."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_count,
    col,
    explode,
    format_string,
    lit,
    when,
    year,
)

from skyledger.functions.times import add_months, month_range
from skyledger.operators.coverage import compute_month_coverage, build_month_grid
from skyledger.settings import RunSettings

FULL, INCREMENTAL = "full", "incremental"
MODES = (FULL, INCREMENTAL)


def get_months_to_check(mode: str, settings: RunSettings) -> list[date]:
    """Return all history months for a full run, or the previous, current and next month for an incremental run."""
    if mode == FULL:
        return month_range(settings.history_start, settings.today)
    if mode == INCREMENTAL:
        return month_range(
            add_months(settings.today, -1), add_months(settings.today, 1)
        )
    raise ValueError(f"unknown mode {mode!r}; expected one of {MODES}")


def compute_area_coverage(
    areas: DataFrame, daily: DataFrame, months: Sequence[date], today: date
) -> DataFrame:
    """Compute the stored and missing days per ``area_name`` for each of the given months."""
    date_filter = (
        (col("wdate") >= min(months)) & (col("wdate") < add_months(max(months), 1))
        if months
        else "false"
    )
    return compute_month_coverage(
        build_month_grid(areas, months),
        daily.filter(date_filter),
        "area_name",
        "wdate",
        today,
    )


def find_months_with_gaps(
    areas: DataFrame, daily: DataFrame, months: Sequence[date], today: date
) -> DataFrame:
    """Return the rows of ``compute_area_coverage`` that have at least one missing day."""
    return compute_area_coverage(areas, daily, months, today).filter(
        col("missing_set") != 0
    )


def plan_page_requests(
    areas: DataFrame,
    finished_areas: DataFrame,
    daily: DataFrame,
    modes: Sequence[str],
    settings: RunSettings,
) -> DataFrame:
    """Build one request per mode, area and month with missing days, for areas that have a ``slug``.

    A full run skips ``finished_areas``.
    """
    months_by_mode = {mode: get_months_to_check(mode, settings) for mode in modes}
    areas_with_slug = areas.filter(col("slug").isNotNull()).join(
        finished_areas.withColumn("done", lit(True)), "area_name", "left"
    )
    gaps = find_months_with_gaps(
        areas_with_slug,
        daily,
        sorted(set().union(*months_by_mode.values())),
        settings.today,
    )
    month = col("month_start")
    mode_exprs = [
        when(
            month.isin(months_by_mode[mode]) & (col("done").isNull() | (mode != FULL)),
            mode,
        )
        for mode in months_by_mode
    ]
    return gaps.select(
        explode(array_compact(array(*mode_exprs))).alias("mode"),
        "area_name",
        "month_start",
        format_string("%s/%04d%02d.html", "slug", year(month), F.month(month)).alias(
            "path"
        ),
        bit_count("missing_set").alias("missing_days"),
    )
