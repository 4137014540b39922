"""Streams that maintain summary tables. Results are independent of arrival order, batching and restarts.

Aggregates with a fixed size per key are kept in Spark's state store. Distinct counts would need
unbounded state, since rows can arrive arbitrarily late. Those streams instead append the few columns
they need to a log table and reaggregate only the groups that a batch affects. Both kinds append
only the summary rows that changed.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    lag,
    lit,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from skyledger.analytics.hourly import get_latest_per_area
from skyledger.feeds.archive import extract_observation_times
from skyledger.feeds.current import with_parsed_reply
from skyledger.feeds.places import search_outcomes, with_candidates
from skyledger.functions.times import truncate_to_month, slot_start
from skyledger.operators.coverage import day_bit
from skyledger.operators.frames import spread
from skyledger.operators.lookup import Lookup
from skyledger.schemas import (
    ARCHIVE_FILES,
    CURRENT_REPLIES,
    PLACE_REPLIES,
    WEATHER_HOURLY,
    TableSpec,
)
from skyledger.settings import RunSettings
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming.inbox import StreamInput

BURST_GAP = timedelta(minutes=90)
BURST_MIN_FAILURES = 3

LATEST_CONDITIONS = TableSpec(
    "monitors/latest_conditions",
    {
        name: WEATHER_HOURLY.columns[name]
        for name in (
            "area",
            "id",
            "obs_time",
            "temperature",
            "humidity",
            "wind_speed",
            "weather",
            "source",
        )
    },
    key=("area",),
    newest_wins=True,
)
SEARCH_OUTCOMES = TableSpec(
    "monitors/search_outcomes",
    {
        "keywords": "string",
        "replies": "bigint",
        "failures": "bigint",
        "deciding_reply_id": "bigint",
        "outcome": "string",
        "picked_name": "string",
    },
    key=("keywords",),
    newest_wins=True,
)
POLL_HEALTH = TableSpec(
    "monitors/poll_health",
    {
        "hour_start": "timestamp_ntz",
        "replies": "bigint",
        "failures": "bigint",
        "failure_rate": "double",
        "locations_reached": "bigint",
    },
    key=("hour_start",),
    time_column="hour_start",
    newest_wins=True,
)
FAILURE_SLOTS = TableSpec(
    "monitors/failure_slots",
    {
        "location_id": "string",
        "slot_start": "timestamp_ntz",
        "first_failure": "timestamp_ntz",
        "last_failure": "timestamp_ntz",
        "failures": "bigint",
    },
    key=("location_id", "slot_start"),
    time_column="slot_start",
    newest_wins=True,
)
ARCHIVE_COVERAGE = TableSpec(
    "monitors/archive_coverage",
    {
        "city": "string",
        "month_start": "date",
        "observations": "bigint",
        "days": "int",
        "first_time": "timestamp_ntz",
        "last_time": "timestamp_ntz",
        "files": "bigint",
    },
    key=("city", "month_start"),
    time_column="month_start",
    newest_wins=True,
)


def track_latest_conditions(
    source: StreamInput, warehouse: Warehouse
) -> StreamingQuery:
    """Upsert the latest hourly record for each area into ``LATEST_CONDITIONS``."""
    latest_df = get_latest_per_area(
        source.read(WEATHER_HOURLY, stateful=True).select(*LATEST_CONDITIONS.columns)
    )
    return source.start(
        latest_df,
        lambda updates_df, _: warehouse.table(LATEST_CONDITIONS).upsert(updates_df),
    )


def track_search_outcomes(source: StreamInput, warehouse: Warehouse) -> StreamingQuery:
    """Upsert each station search's outcome into ``SEARCH_OUTCOMES``, so that only unresolved searches are retried."""
    outcomes_df = search_outcomes(
        with_candidates(source.read(PLACE_REPLIES, stateful=True))
    )
    summary_df = outcomes_df.withColumn("picked_name", col("pick.name")).select(
        *SEARCH_OUTCOMES.columns
    )
    return source.start(
        summary_df,
        lambda updates_df, _: warehouse.table(SEARCH_OUTCOMES).upsert(updates_df),
    )


def track_poll_health(source: StreamInput, warehouse: Warehouse) -> StreamingQuery:
    """Maintain hourly counts of responses, failures and successfully polled locations in ``POLL_HEALTH``."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        polls_df = with_parsed_reply(spread(batch_df, "reply_id")).select(
            slot_start(col("fetched_at"), timedelta(hours=1)).alias("hour_start"),
            "reply_id",
            when(col("failure").isNull(), col("location_id")).alias("reached"),
        )
        _append_and_reaggregate(
            polls_df, _aggregate_hourly_health, POLL_HEALTH, warehouse
        )

    return source.start(source.read(CURRENT_REPLIES), process_batch)


def track_failures(source: StreamInput, warehouse: Warehouse) -> StreamingQuery:
    """Maintain failed poll counts per location and time slot in ``FAILURE_SLOTS``; see ``find_failure_bursts``."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        failed_df = with_parsed_reply(spread(batch_df, "reply_id")).filter(
            col("failure").isNotNull()
        )
        slot = slot_start(col("fetched_at"), BURST_GAP).alias("slot_start")
        _append_and_reaggregate(
            failed_df.select("location_id", slot, "reply_id", "fetched_at"),
            _aggregate_failure_slots,
            FAILURE_SLOTS,
            warehouse,
        )

    return source.start(source.read(CURRENT_REPLIES), process_batch)


def find_failure_bursts(
    slots_df: DataFrame, min_failures: int = BURST_MIN_FAILURES
) -> DataFrame:
    """Sessionize each location's failures into bursts, grouping failures less than ``BURST_GAP`` apart.

    The slot length equals the gap, so a slot never spans two bursts, and each location has at most
    16 slots per day regardless of polling frequency.
    """
    window = Window.partitionBy("location_id").orderBy("slot_start")
    is_new_burst = col("first_failure") - lag("last_failure").over(window) >= lit(
        BURST_GAP
    )
    return (
        slots_df.withColumn("after_pause", is_new_burst)
        .withColumn("burst", count_if("after_pause").over(window))
        .groupBy("location_id", "burst")
        .agg(
            F.min("first_failure").alias("first_failure"),
            F.max("last_failure").alias("last_failure"),
            F.sum("failures").alias("failures"),
        )
        .filter(col("failures") >= min_failures)
        .drop("burst")
    )


def track_archive_coverage(
    source: StreamInput, warehouse: Warehouse, settings: RunSettings
) -> StreamingQuery:
    """Maintain the count of distinct downloaded observations per city and month in ``ARCHIVE_COVERAGE``."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        times_df = extract_observation_times(
            spread(batch_df, "file_id"), settings.time_zone
        )
        with_month_df = times_df.withColumn(
            "month_start", truncate_to_month(col("obs_time"))
        )
        _append_and_reaggregate(
            with_month_df, _aggregate_monthly_coverage, ARCHIVE_COVERAGE, warehouse
        )

    return source.start(source.read(ARCHIVE_FILES), process_batch)


def _append_and_reaggregate(
    facts_df: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
    summary_spec: TableSpec,
    warehouse: Warehouse,
) -> None:
    """Append ``facts_df``, which includes the summary key, to a log table and recompute the affected summary rows.

    ``aggregate`` must ignore duplicate rows, which makes replaying a batch idempotent.
    """
    log_table = warehouse.table(
        TableSpec(
            f"{summary_spec.name}_log",
            dict(facts_df.dtypes),
            time_column=summary_spec.time_column,
        )
    )
    write_result = log_table.append(facts_df)
    if write_result.count:
        affected_keys = Lookup.of(
            write_result.rows.select(*summary_spec.key).distinct(), *summary_spec.key
        )
        # Safe to collect: the values are hours, slots or months, so their cardinality is low.
        times = affected_keys.rows.agg(collect_set(summary_spec.time_column)).first()[0]
        non_key_column = next(
            name for name in facts_df.columns if name not in summary_spec.key
        )
        warehouse.table(summary_spec).upsert(
            aggregate(
                affected_keys.join(
                    log_table.read_at(times), non_key_column, "left_semi"
                )
            )
        )


def _aggregate_hourly_health(polls: DataFrame) -> DataFrame:
    by_hour = polls.distinct().groupBy("hour_start")
    counts_df = by_hour.agg(
        count("*").alias("replies"),
        count_if(col("reached").isNull()).alias("failures"),
        count_distinct("reached").alias("locations_reached"),
    )
    return counts_df.withColumn("failure_rate", col("failures") / col("replies"))


def _aggregate_failure_slots(failures: DataFrame) -> DataFrame:
    return failures.groupBy(*FAILURE_SLOTS.key).agg(
        F.min("fetched_at").alias("first_failure"),
        F.max("fetched_at").alias("last_failure"),
        count_distinct("reply_id").alias("failures"),
    )


def _aggregate_monthly_coverage(times: DataFrame) -> DataFrame:
    return times.groupBy(*ARCHIVE_COVERAGE.key).agg(
        count_distinct("obs_time").alias("observations"),
        bit_count(bit_or(day_bit(col("obs_time")))).alias("days"),
        F.min("obs_time").alias("first_time"),
        F.max("obs_time").alias("last_time"),
        count_distinct("file_id").alias("files"),
    )
