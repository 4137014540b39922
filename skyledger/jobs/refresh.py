"""Run the load jobs in dependency order."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Collection
from functools import partial
from typing import NamedTuple

from skyledger.jobs import areas, daily, hourly, stations
from skyledger.jobs.arrivals import new_arrivals
from skyledger.jobs.loading import LoadResult
from skyledger.schemas import (
    AREAS,
    SAVED_FILES,
    STATIONS,
    WEATHER_DAILY,
    WEATHER_HOURLY,
    TableSpec,
)
from skyledger.session import run_concurrently
from skyledger.settings import RunSettings
from skyledger.sources.dataset import Dataset
from skyledger.sources.warehouse import Warehouse


class LoadJob(NamedTuple):
    """A load job, its target table and its ``lane`` (execution group). Jobs in different lanes are independent.

    The landed tables in ``read_once`` are read incrementally through ``new_arrivals``.
    """

    run: Callable[[Dataset, Warehouse, RunSettings], LoadResult]
    target: TableSpec
    lane: str
    read_once: tuple[TableSpec, ...] = ()


# Areas load first because the archive needs their codes. On a duplicate key, the earlier job takes precedence.
LOADS = {
    "area_tree_load": LoadJob(areas.load_area_trees, AREAS, "hourly", (SAVED_FILES,)),
    "daily_full_backfill": LoadJob(daily.backfill_history, WEATHER_DAILY, "daily"),
    "daily_incremental_update": LoadJob(
        daily.update_recent_months, WEATHER_DAILY, "daily"
    ),
    "archive_load_hourly": LoadJob(hourly.load_archive, WEATHER_HOURLY, "hourly"),
    "current_ingest": LoadJob(hourly.ingest_new_polls, WEATHER_HOURLY, "hourly"),
    "station_dump_load": LoadJob(
        stations.load_dumps, STATIONS, "stations", (SAVED_FILES,)
    ),
    "station_geocode": LoadJob(stations.geocode_stations, STATIONS, "stations"),
}


class LoadSummary(NamedTuple):
    """Row counts of a load's target table, read from storage before and after the load."""

    job: str
    target: str
    rows_before: int
    rows_after: int
    appended: int


def refresh(
    landed: Dataset,
    warehouse: Warehouse,
    settings: RunSettings,
    jobs: Collection[str] = tuple(LOADS),
) -> list[LoadSummary]:
    """Run the named load jobs, all by default. Rerunning after an interruption produces the same tables.

    Each job sees what earlier jobs in ``LOADS`` wrote to its tables. Lanes run concurrently.
    """
    if unknown_jobs := set(jobs) - set(LOADS):
        raise ValueError(
            f"unknown jobs {sorted(unknown_jobs)}; expected some of {list(LOADS)}"
        )
    jobs_by_lane = defaultdict(list)
    for job, load in LOADS.items():
        if job in jobs:
            jobs_by_lane[load.lane].append(job)
    tasks = [
        partial(_run_sequentially, lane_jobs, landed, warehouse, settings)
        for lane_jobs in jobs_by_lane.values()
    ]
    summaries = {
        summary.job: summary
        for lane_summaries in run_concurrently(warehouse.spark, *tasks)
        for summary in lane_summaries
    }
    return [summaries[job] for job in LOADS if job in jobs]


def _run_sequentially(
    jobs: list[str], landed: Dataset, warehouse: Warehouse, settings: RunSettings
) -> list[LoadSummary]:
    summaries, row_counts = [], {}
    for job in jobs:
        run, target, _, incremental_feeds = LOADS[job]
        table = warehouse.table(target)
        rows_before = (
            row_counts[target.name]
            if target.name in row_counts
            else table.read().count()
        )
        with new_arrivals(job, landed, warehouse, *incremental_feeds) as unprocessed:
            run(unprocessed, warehouse, settings)
        rows_after = row_counts[target.name] = table.read().count()
        summaries.append(
            LoadSummary(
                job, target.name, rows_before, rows_after, rows_after - rows_before
            )
        )
    return summaries
