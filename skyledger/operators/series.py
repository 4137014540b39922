"""Time series windows that keep partitions small under key skew."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from skyledger.functions.times import timedelta_to_micros, floor_to_interval, to_micros

# Slice length as a multiple of the overlap. Longer slices mean fewer replicated rows but larger tasks.
SLICE_LENGTH = 8


def build_overlapping_slices(
    df: DataFrame,
    key_col: str,
    time_col: str,
    overlap: timedelta,
    look_back: bool = True,
) -> tuple[DataFrame, WindowSpec]:
    """Split each key's series into time slices, returning the sliced rows and a time-ordered window per slice.

    Rows near a boundary are replicated into the adjacent slice, so each row's window includes all later rows
    within ``overlap`` and, with ``look_back``, all earlier ones. Adds ``clock``, the time in microseconds,
    and ``own``, which is false for replicas. Filter on ``own`` after applying the window functions.
    """
    slice_duration = SLICE_LENGTH * overlap
    time_micros = col("clock")
    upper_bound = (
        time_micros + timedelta_to_micros(overlap) if look_back else time_micros
    )
    slice_starts = sequence(
        floor_to_interval(time_micros - timedelta_to_micros(overlap), slice_duration),
        upper_bound,
        lit(timedelta_to_micros(slice_duration)),
    )
    sliced_df = (
        df.withColumn("clock", to_micros(col(time_col)))
        .withColumn("_slice", explode(slice_starts))
        .withColumn(
            "own", col("_slice") == floor_to_interval(time_micros, slice_duration)
        )
    )
    return sliced_df, Window.partitionBy(key_col, "_slice").orderBy("clock")


def compute_rolling_statistics(
    df: DataFrame, key_col: str, time_col: str, value_col: str, duration: timedelta
) -> DataFrame:
    """Compute the rolling ``count``, ``min``, ``max`` and ``mean`` per key over (time - duration, time].

    A sliding window frame is rescanned for every row. Instead, time is split into blocks of one duration, so
    each window is a prefix of the row's block plus a suffix of the previous block. Both are running
    aggregates, which keeps the cost linear regardless of how dense the series is.
    """
    time_micros = col("_clock")
    block_offset = col("_carried")
    blocks_df = df.select(
        key_col,
        time_col,
        value_col,
        to_micros(col(time_col)).alias("_clock"),
        explode(lit([0, 1])).alias("_carried"),
    ).select(
        key_col,
        time_col,
        value_col,
        block_offset,
        (
            floor_to_interval(time_micros, duration)
            + block_offset * timedelta_to_micros(duration)
        ).alias("_block"),
        # A replica from the previous block sorts just before the rows that are exactly one duration later.
        (
            pmod(time_micros, lit(timedelta_to_micros(duration))) * 2 - block_offset
        ).alias("_place"),
    )
    block_window = Window.partitionBy(key_col, "_block")
    parts = (
        (
            "head",
            when(block_offset == 0, col(value_col)),
            block_window.orderBy("_place"),
        ),
        (
            "tail",
            when(block_offset == 1, col(value_col)),
            block_window.orderBy(desc("_place")),
        ),
    )
    agg_funcs = {"count": F.count, "min": F.min, "max": F.max, "sum": F.sum}
    running_df = blocks_df.withColumns(
        {
            f"{part}_{name}": agg_func(values).over(window)
            for part, values, window in parts
            for name, agg_func in agg_funcs.items()
        }
    )
    count = col("head_count") + col("tail_count")
    return running_df.filter(block_offset == 0).select(
        key_col,
        time_col,
        count.alias("count"),
        least("head_min", "tail_min").alias("min"),
        greatest("head_max", "tail_max").alias("max"),
        try_divide(zeroifnull("head_sum") + zeroifnull("tail_sum"), count).alias(
            "mean"
        ),
    )


def with_day_runs(daily_df: DataFrame, key_col: str, day_col: str) -> DataFrame:
    """Add ``run``, an id shared by a key's rows on consecutive dates (gaps and islands).

    The input must have one row per key and day, so each window partition is bounded by the date range.
    """
    return daily_df.withColumn(
        "run",
        unix_date(day_col)
        - row_number().over(Window.partitionBy(key_col).orderBy(day_col)),
    )
