"""Time series analytics on the hourly table.

The data can be heavily skewed by area, so no window here spans all of an area's raw observations:
each one either covers a time slice or runs over pre-aggregated rows.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bitwise_not,
    col,
    count,
    desc,
    explode,
    get,
    lag,
    last,
    lead,
    least,
    lit,
    max_by,
    min_by,
    rint,
    sequence,
    struct,
    try_divide,
    try_subtract,
    when,
)

from skyledger.analytics.first_rows import deduplicate_hourly
from skyledger.functions.times import (
    from_micros,
    timedelta_to_micros,
    truncate_to_month,
    floor_to_interval,
    to_micros,
)
from skyledger.functions.units import (
    HECTOPASCALS_PER_INCH_OF_MERCURY,
    MILLIMETRES_PER_INCH,
)
from skyledger.operators.keys import keep_first
from skyledger.operators.lookup import Lookup
from skyledger.operators.series import (
    build_overlapping_slices,
    compute_rolling_statistics,
)
from skyledger.schemas import ARCHIVE_SOURCE, CURRENT_SOURCE

HOUR = timedelta(hours=1)
# A longer gap between consecutive observations counts as an outage.
MAX_OBSERVATION_GAP = timedelta(hours=6)
COMPASS_POINTS = ("N", "NE", "E", "SE", "S", "SW", "W", "NW")


def convert_to_metric(hourly: DataFrame) -> DataFrame:
    """Return both feeds as one series, converting the archive's inches to millimetres and hectopascals."""

    def to_metric(name: str, factor: float) -> Column:
        return when(col("source") == ARCHIVE_SOURCE, col(name) * factor).otherwise(
            col(name)
        )

    converted_cols = {
        "precip_mm": to_metric("precip", MILLIMETRES_PER_INCH),
        "pressure_hpa": to_metric("pressure", HECTOPASCALS_PER_INCH_OF_MERCURY),
    }
    deduplicated = deduplicate_hourly(
        hourly, "source", "temperature", "wind_speed", "precip", "pressure"
    )
    return deduplicated.withColumns(converted_cols).drop("precip", "pressure")


def summarize_by_day(hourly: DataFrame) -> DataFrame:
    """Aggregate by area, source and day. Sources are kept separate because their precipitation units differ."""
    group_cols = ["area", "source", "wdate"]
    # Pre-aggregate by weather so that ``min_by`` finds the most frequent value; ``mode`` would keep a map per group.
    stats_by_weather = (
        deduplicate_hourly(
            hourly,
            "source",
            "temperature",
            "humidity",
            "wind_speed",
            "precip",
            "weather",
        )
        .withColumn("wdate", col("obs_time").cast("date"))
        .repartition("area", "wdate")
        .groupBy(*group_cols, "weather")
        .agg(
            count("*").alias("rows"),
            F.max("temperature").alias("max_temp"),
            F.min("temperature").alias("min_temp"),
            F.max("wind_speed").alias("max_wind_speed"),
            *(
                F.sum(name).alias(f"{name}_sum")
                for name in ("temperature", "humidity", "precip")
            ),
            *(
                count(name).alias(f"{name}_count")
                for name in ("temperature", "humidity")
            ),
        )
    )
    mode_sort_key = struct(col("weather").isNull(), -col("rows"), "weather")
    return stats_by_weather.groupBy(*group_cols).agg(
        F.sum("rows").alias("observations"),
        F.max("max_temp").alias("max_temp"),
        F.min("min_temp").alias("min_temp"),
        try_divide(F.sum("temperature_sum"), F.sum("temperature_count")).alias(
            "mean_temp"
        ),
        try_divide(F.sum("humidity_sum"), F.sum("humidity_count")).alias(
            "mean_humidity"
        ),
        F.max("max_wind_speed").alias("max_wind_speed"),
        F.sum("precip_sum").alias("precip_sum"),
        min_by("weather", mode_sort_key).alias("weather"),
    )


def get_latest_per_area(hourly: DataFrame) -> DataFrame:
    """Return the latest row for each area, breaking ties by lowest id. Also supports streaming DataFrames."""
    row = struct(*(name for name in hourly.columns if name != "area"))
    latest_row = max_by(row, struct("obs_time", bitwise_not("id")))
    return (
        hourly.groupBy("area")
        .agg(latest_row.alias("newest"))
        .select("area", "newest.*")
    )


def find_outages(
    hourly: DataFrame, max_gap: timedelta = MAX_OBSERVATION_GAP
) -> DataFrame:
    """Find gaps longer than ``max_gap`` between consecutive observations of an area."""
    # An outage cannot fit inside a time bucket of that length, so only each bucket's first and last timestamps matter.
    buckets = hourly.groupBy(
        "area", floor_to_interval(to_micros(col("obs_time")), max_gap).alias("slot")
    ).agg(F.min("obs_time").alias("first_after"), F.max("obs_time").alias("last"))
    with_previous = buckets.withColumn(
        "last_before", lag("last").over(Window.partitionBy("area").orderBy("slot"))
    )
    gap = col("first_after") - col("last_before")
    return with_previous.filter(gap > lit(max_gap)).select(
        "area", "last_before", "first_after", gap.cast("bigint").alias("gap_seconds")
    )


def resample_hourly(
    hourly: DataFrame, max_gap: timedelta = MAX_OBSERVATION_GAP
) -> DataFrame:
    """Resample temperatures to full hours, interpolating linearly except across gaps longer than ``max_gap``."""
    readings = deduplicate_hourly(hourly, "temperature").filter(
        col("temperature").isNotNull()
    )
    sliced, time_window = build_overlapping_slices(
        readings, "area", "obs_time", max_gap, look_back=False
    )
    with_next = sliced.withColumns(
        {
            "next_clock": lead("clock").over(time_window),
            "next_temperature": lead("temperature").over(time_window),
        }
    )
    obs_micros = col("clock")
    next_micros = col("next_clock")
    hour = col("hour")
    # Each reading generates the full hours from its own timestamp (inclusive) to the next reading's (exclusive).
    first_hour = floor_to_interval(obs_micros + (timedelta_to_micros(HOUR) - 1), HOUR)
    end_micros = when(
        next_micros - obs_micros <= timedelta_to_micros(max_gap), next_micros - 1
    ).otherwise(obs_micros)
    hours = with_next.filter(col("own") & (first_hour <= end_micros)).withColumn(
        "hour",
        explode(sequence(first_hour, end_micros, lit(timedelta_to_micros(HOUR)))),
    )
    start_temp = col("temperature").cast("double")
    interpolated_temp = start_temp + (col("next_temperature") - start_temp) * (
        hour - obs_micros
    ) / (next_micros - obs_micros)
    return hours.select(
        "area",
        from_micros(hour).alias("hour_time"),
        when(hour == obs_micros, start_temp)
        .otherwise(interpolated_temp)
        .alias("temperature"),
        (hour != obs_micros).alias("interpolated"),
    )


def compute_rolling_24h_stats(hourly: DataFrame) -> DataFrame:
    """For each observation, compute the count, min, max and mean of its area's temperatures in the last 24 hours."""
    deduplicated = deduplicate_hourly(hourly, "temperature")
    return compute_rolling_statistics(
        deduplicated, "area", "obs_time", "temperature", timedelta(hours=24)
    ).withColumnsRenamed(
        {
            "count": "reading_count",
            "min": "min_temp",
            "max": "max_temp",
            "mean": "mean_temp",
        }
    )


def compare_feeds(
    hourly: DataFrame, tolerance: timedelta = timedelta(minutes=90)
) -> DataFrame:
    """Diff each current-conditions row against the area's archive row nearest in time, taking the earlier on ties."""
    measures = ("temperature", "humidity", "wind_speed")
    obs_time = col("obs_time")
    # Most archive rows fall in months with no current-conditions data, so filter them out before the shuffle.
    candidate_month = explode(
        array(
            truncate_to_month(obs_time - lit(tolerance)),
            truncate_to_month(obs_time),
            truncate_to_month(obs_time + lit(tolerance)),
        )
    )
    polled_months = (
        hourly.filter(col("source") == CURRENT_SOURCE)
        .select("area", candidate_month.alias("month"))
        .distinct()
    )
    feed_rows = hourly.filter(
        col("source").isin(ARCHIVE_SOURCE, CURRENT_SOURCE)
    ).withColumn("month", truncate_to_month(obs_time))
    candidates = Lookup.of(polled_months, "area", "month").join(
        feed_rows, "id", "left_semi"
    )
    deduplicated = keep_first(
        candidates, ["area", "source", "obs_time"], ["id"], measures
    )
    sliced, time_window = build_overlapping_slices(
        deduplicated, "area", "obs_time", tolerance
    )
    archive_row = when(
        col("source") == ARCHIVE_SOURCE, struct("clock", "obs_time", *measures)
    )
    with_neighbors = sliced.withColumns(
        {
            "before": last(archive_row, ignorenulls=True).over(time_window),
            "after": last(archive_row, ignorenulls=True).over(
                time_window.orderBy(desc("clock"))
            ),
        }
    ).filter(col("own") & (col("source") == CURRENT_SOURCE))
    gap_before = col("clock") - col("before.clock")
    gap_after = col("after.clock") - col("clock")
    min_gap = least(gap_before, gap_after, lit(timedelta_to_micros(tolerance)))
    nearest_match = when(gap_before == min_gap, col("before")).when(
        gap_after == min_gap, col("after")
    )
    return with_neighbors.withColumn("partner", nearest_match).select(
        "area",
        "obs_time",
        col("partner.obs_time").alias("archive_time"),
        *(
            try_subtract(name, f"partner.{name}").alias(f"{name}_diff")
            for name in measures
        ),
    )


def wind_rose(hourly: DataFrame) -> DataFrame:
    """Compute wind frequency and mean speed per area for eight compass sectors and calm conditions."""
    speed = col("wind_speed")
    direction = col("wind_dir")
    compass_point = get(
        lit(list(COMPASS_POINTS)),
        (rint(direction / (360 / len(COMPASS_POINTS))) % len(COMPASS_POINTS)).cast(
            "int"
        ),
    )
    sector = when(speed == 0, "CALM").when(
        (speed > 0) & direction.between(0, 360), compass_point
    )
    sector_stats = (
        deduplicate_hourly(hourly, "wind_speed", "wind_dir")
        .withColumn("sector", sector)
        .filter(col("sector").isNotNull())
        .groupBy("area", "sector")
        .agg(count("*").alias("observations"), avg(speed).alias("mean_speed"))
    )
    return sector_stats.withColumn(
        "share",
        col("observations") / F.sum("observations").over(Window.partitionBy("area")),
    )
