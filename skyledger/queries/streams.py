"""Queries that replay a table through a streaming job, restart the job midway, and return its output."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from skyledger.queries.trial import DEFAULT_SETTINGS, create_sandbox
from skyledger.schemas import (
    ARCHIVE_FILES,
    CURRENT_REPLIES,
    PLACE_REPLIES,
    WEATHER_DAILY,
    WEATHER_HOURLY,
    WEB_PAGES,
    TableSpec,
)
from skyledger.session import new_scratch_path
from skyledger.settings import RunSettings
from skyledger.sources.dataset import Dataset, Source
from skyledger.streaming import loads, monitors
from skyledger.streaming.inbox import StreamInput, replay_table


def stream_daily_fill(
    spark: SparkSession, source: Source, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Stream the monthly pages into the daily table and return the appended rows."""
    dataset, warehouse = create_sandbox(spark, source)
    _replay_table(
        dataset,
        WEB_PAGES,
        lambda stream_input: loads.fill_daily(stream_input, warehouse, settings),
    )
    return warehouse.table(WEATHER_DAILY).appended().select(*WEATHER_DAILY.data_columns)


def stream_archive_load(
    spark: SparkSession, source: Source, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Stream the archive files into the hourly table and return the appended rows."""
    dataset, warehouse = create_sandbox(spark, source)
    _replay_table(
        dataset,
        ARCHIVE_FILES,
        lambda stream_input: loads.load_archive_files(
            stream_input, warehouse, settings
        ),
    )
    return (
        warehouse.table(WEATHER_HOURLY).appended().select(*WEATHER_HOURLY.data_columns)
    )


def stream_current_ingest(
    spark: SparkSession, source: Source, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Stream the poll responses, including late arrivals, into the hourly table and return the appended rows."""
    dataset, warehouse = create_sandbox(spark, source)
    _replay_table(
        dataset,
        CURRENT_REPLIES,
        lambda stream_input: loads.ingest_polls(
            stream_input, dataset, warehouse, settings
        ),
    )
    return (
        warehouse.table(WEATHER_HOURLY).appended().select(*WEATHER_HOURLY.data_columns)
    )


def stream_current_bounded_state(spark: SparkSession, source: Source) -> DataFrame:
    """Deduplicate each location's polled observations, retaining only one day of streaming state."""
    dataset, warehouse = create_sandbox(spark, source)
    _replay_table(
        dataset,
        CURRENT_REPLIES,
        lambda stream_input: loads.deduplicate_recent_polls(stream_input, warehouse),
    )
    return warehouse.table(loads.RECENT_POLLS).read()


def stream_archive_coverage(
    spark: SparkSession, source: Source, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count downloaded observations per city and month without double-counting refetches."""
    dataset, warehouse = create_sandbox(spark, source)
    _replay_table(
        dataset,
        ARCHIVE_FILES,
        lambda stream_input: monitors.track_archive_coverage(
            stream_input, warehouse, settings
        ),
    )
    return warehouse.table(monitors.ARCHIVE_COVERAGE).read()


def stream_station_outcomes(spark: SparkSession, source: Source) -> DataFrame:
    """Return the outcome of each station search, which tells the fetcher which names to retry."""
    dataset, warehouse = create_sandbox(spark, source)
    _replay_table(
        dataset,
        PLACE_REPLIES,
        lambda stream_input: monitors.track_search_outcomes(stream_input, warehouse),
    )
    return warehouse.table(monitors.SEARCH_OUTCOMES).read()


def stream_latest_conditions(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest observation for each area."""
    dataset, warehouse = create_sandbox(spark, source)
    _replay_table(
        dataset,
        WEATHER_HOURLY,
        lambda stream_input: monitors.track_latest_conditions(stream_input, warehouse),
    )
    return warehouse.table(monitors.LATEST_CONDITIONS).read()


def stream_poll_health(spark: SparkSession, source: Source) -> DataFrame:
    """Return hourly counts of poll responses, failures and successfully polled locations."""
    dataset, warehouse = create_sandbox(spark, source)
    _replay_table(
        dataset,
        CURRENT_REPLIES,
        lambda stream_input: monitors.track_poll_health(stream_input, warehouse),
    )
    return warehouse.table(monitors.POLL_HEALTH).read()


def stream_failure_bursts(spark: SparkSession, source: Source) -> DataFrame:
    """Find bursts of three or more failed polls per location, such as those caused by an exhausted quota."""
    dataset, warehouse = create_sandbox(spark, source)
    _replay_table(
        dataset,
        CURRENT_REPLIES,
        lambda stream_input: monitors.track_failures(stream_input, warehouse),
    )
    return monitors.find_failure_bursts(warehouse.table(monitors.FAILURE_SLOTS).read())


def _replay_table(
    dataset: Dataset, spec: TableSpec, start: Callable[[StreamInput], StreamingQuery]
) -> None:
    root = new_scratch_path(dataset.spark, "stream")
    stream_input = StreamInput(
        dataset.spark, f"{root}/landing", f"{root}/progress", logged=True
    )
    replay_table(
        dataset.table(spec), spec.id_column, stream_input, lambda: start(stream_input)
    )
