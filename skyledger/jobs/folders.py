"""Sync the hourly table with the download folder of monthly archive files."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_distinct, expr, lit, when

from skyledger.feeds.archive import archive_records, is_complete, with_city_codes
from skyledger.feeds.records import LANDING_ORDER
from skyledger.functions.times import from_epoch_seconds
from skyledger.jobs.loading import (
    ValidatedBatch,
    LoadResult,
    validate_and_quarantine,
    append_new,
)
from skyledger.operators.frames import spread
from skyledger.operators.keys import keep_first
from skyledger.schemas import AREAS, WEATHER_HOURLY
from skyledger.settings import RunSettings
from skyledger.sources.file_catalog import ScanResult, encode_version_id
from skyledger.sources.files import parse_archive_path
from skyledger.sources.folders import list_subfolder_files
from skyledger.sources.warehouse import Warehouse

JOB_NAME = "archive_folder_sync"
ARCHIVE_CATALOG = "archive"
# When several files in a run contain the same observation, the file for the earliest month takes precedence.
DEDUP_ORDER = ("file_month", *LANDING_ORDER)


@dataclass(frozen=True)
class FolderResult(LoadResult):
    """A load result with a ``report`` that has one row per file in the folder.

    Besides the file's ``path``, ``city``, ``month_start``, stable ``file_id``, ``version`` and ``change``, it has:

    * ``state``: ``unreadable``, ``no_observations``, ``uncoded`` or ``loaded``;
    * ``appended``: the number of rows this run appended from the file;
    * ``quarantined``: the number of the file's versions in quarantine.
    """

    report: DataFrame


def sync_archive_folder(
    root: str, warehouse: Warehouse, settings: RunSettings
) -> FolderResult:
    """Append the new observations from new or changed ``<root>/<city>/<year>-<month>.json`` files.

    Changes are detected with the warehouse's file catalog, so a run over an unchanged folder opens no files. The
    exception is a file that lacked a city code, which is loaded as soon as its city has one. Each rejected version
    of a file is quarantined once, with its path. The job is safe to rerun after an interruption at any point.
    """
    catalog = warehouse.file_catalog(ARCHIVE_CATALOG)
    path_columns = parse_archive_path()
    files = catalog.with_ids(
        _list_json_files(warehouse.spark, root), path_columns["month_start"]
    ).withColumns(path_columns)
    files_with_codes = with_city_codes(files, warehouse.table(AREAS).read())
    scan = catalog.scan(
        files_with_codes, again=(col("outcome") == "uncoded") & col("code").isNotNull()
    )

    batch = validate_and_quarantine(
        JOB_NAME,
        _build_records(scan.due, settings),
        WEATHER_HOURLY,
        warehouse,
        settings,
    )
    written = append_new(batch, warehouse.table(WEATHER_HOURLY), DEDUP_ORDER, settings)
    report = _build_report(
        scan, batch, written.rows, warehouse.quarantine(JOB_NAME).read()
    )
    report = warehouse.publish(f"reports/{JOB_NAME}", report).rows
    catalog.settle(
        report.join(scan.due, "file_id", "left_semi").selectExpr(
            "file_id", "version", "state as outcome"
        )
    )
    return FolderResult(
        written.count,
        batch.quarantined,
        written.rows.select(*WEATHER_HOURLY.data_columns),
        report,
    )


def get_folder_inventory(
    root: str, warehouse: Warehouse, settings: RunSettings
) -> DataFrame:
    """Return the file metadata that ``plan_refetch_requests`` needs, using only the folder listing and the catalog.

    A file's modification time is used as its fetch time. A file whose current version has not been synced yet is
    assumed to be valid, so that it is not requested again straight after its download.
    """
    files = warehouse.file_catalog(ARCHIVE_CATALOG).with_outcomes(
        _list_json_files(warehouse.spark, root)
    )
    fetched_at = from_epoch_seconds(expr("modified div 1000000000"), settings.time_zone)
    failure = when(col("outcome").isin("unreadable", "no_observations"), col("outcome"))
    inventory = files.withColumns({**parse_archive_path(), "fetched_at": fetched_at})
    return inventory.select(
        "city", "month_start", is_complete().alias("complete"), failure.alias("failure")
    )


def _list_json_files(spark: SparkSession, root: str) -> DataFrame:
    return list_subfolder_files(spark, root).filter(
        col("path").rlike(r"/[^./][^/]*\.json\z")
    )


def _build_records(pending_files: DataFrame, settings: RunSettings) -> DataFrame:
    """Parse each file version as a separate landed row. Files whose name is not a valid month sort last."""
    versions = pending_files.withColumns(
        {
            "file_id": encode_version_id(),
            "file_month": coalesce("month_start", lit(date.max)),
        }
    )
    records = archive_records(
        spread(versions, "file_id"), settings.time_zone, "file_month", "path"
    )
    return records.withColumn("path", when(col("reason").isNotNull(), col("path")))


def _build_report(
    scan: ScanResult, batch: ValidatedBatch, inserted: DataFrame, quarantined: DataFrame
) -> DataFrame:
    key = list(WEATHER_HOURLY.key)
    reason = col("reason")
    state = (
        when(reason.isNull(), "loaded")
        .when(reason.endswith("_city"), "uncoded")
        .when(reason == "no_observations", "no_observations")
        .otherwise("unreadable")
    )
    rejected_files = batch.bad.filter("position = 0").select("record_id", "reason")
    states = scan.due.select(encode_version_id().alias("record_id")).join(
        rejected_files, "record_id", "left"
    )
    row_sources = keep_first(batch.rows, key, DEDUP_ORDER, ["record_id"]).join(
        inserted.hint("merge"), key, "left_semi"
    )
    quarantine_counts = (
        quarantined.filter("position = 0")
        .groupBy("path")
        .agg(count_distinct("record_id").alias("quarantined"))
    )
    return (
        scan.files.withColumn("record_id", encode_version_id())
        .join(states.select("record_id", state.alias("new_state")), "record_id", "left")
        .join(
            row_sources.groupBy("record_id").agg(count("*").alias("appended")),
            "record_id",
            "left",
        )
        .join(quarantine_counts, "path", "left")
        .withColumn("state", coalesce("new_state", "outcome"))
        .select(
            "path",
            "city",
            "month_start",
            "file_id",
            "version",
            "change",
            "state",
            "appended",
            "quarantined",
        )
        .fillna(0, ["appended", "quarantined"])
    )
