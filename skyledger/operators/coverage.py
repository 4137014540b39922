"""Track stored and missing days in a keyed daily series.

Each month is encoded as a bitmask, with day 1 as the least significant bit. Regardless of size or
duplicates, a series is aggregated to one row per key and month before the shuffle, and the calendar
is never exploded into days for comparison.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    bitwise_not,
    call_function,
    col,
    collect_set,
    count,
    date_add,
    datediff,
    dayofmonth,
    explode,
    greatest,
    last_day,
    least,
    lit,
    sequence,
    transform,
)

from skyledger.functions.times import truncate_to_month


def day_bit(day: Column) -> Column:
    """Return a bitmask with only this day of the month set. Combine masks with ``bit_or``."""
    return _power_of_two(dayofmonth(day) - 1)


def bitmask_to_dates(day_mask: Column, month_start: Column) -> Column:
    """Convert a day bitmask to an ascending array of dates."""
    offsets = F.filter(
        sequence(lit(0), lit(30)), lambda offset: bit_get(day_mask, offset) == 1
    )
    return transform(offsets, lambda offset: date_add(month_start, offset))


def build_month_grid(keys_df: DataFrame, months: Sequence[date]) -> DataFrame:
    """Repeat each row of ``keys_df`` once per month, adding ``month_start``."""
    month_starts = lit([month.isoformat() for month in months]).cast("array<date>")
    return keys_df.withColumn("month_start", explode(month_starts))


def collect_months(df: DataFrame, time_col: str) -> list[date]:
    """Collect the sorted, distinct month start dates. The result size is bounded by the date range."""
    return sorted(df.agg(collect_set(truncate_to_month(col(time_col)))).first()[0])


def aggregate_days_by_month(df: DataFrame, key_col: str, day_col: str) -> DataFrame:
    """Return the row count (``stored_rows``) and day bitmask (``stored_set``) per key and ``month_start``."""
    return df.groupBy(
        key_col, truncate_to_month(col(day_col)).alias("month_start")
    ).agg(
        count("*").alias("stored_rows"),
        bit_or(day_bit(col(day_col))).alias("stored_set"),
    )


def compute_month_coverage(
    grid_df: DataFrame, df: DataFrame, key_col: str, day_col: str, today: date
) -> DataFrame:
    """Add ``stored_rows``, ``stored_set`` and ``missing_set`` to each key and month of the grid.

    A day is missing if it is on or before ``today`` and has no row in ``df``.
    """
    month_start = col("month_start")
    expected_days = greatest(
        datediff(least(last_day(month_start), lit(today)), month_start) + 1, lit(0)
    )
    return (
        grid_df.join(
            aggregate_days_by_month(df, key_col, day_col),
            [key_col, "month_start"],
            "left",
        )
        .fillna(0, ["stored_rows", "stored_set"])
        .withColumn(
            "missing_set",
            (_power_of_two(expected_days) - 1).bitwiseAND(bitwise_not("stored_set")),
        )
    )


def _power_of_two(exponent: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("bigint"), exponent)
