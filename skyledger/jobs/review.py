"""Trace quarantined records back to the source files that need a manual fix."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, when

from skyledger.jobs import folders
from skyledger.operators.frames import union_all
from skyledger.operators.lookup import Lookup
from skyledger.schemas import ARCHIVE_FILES, SAVED_FILES
from skyledger.sources.file_catalog import decode_version_id
from skyledger.sources.files import decode_file_id
from skyledger.sources.warehouse import Warehouse

CATALOGS = (folders.ARCHIVE_CATALOG, "area_tree", "station_dump", "hourly_csv")


def review_quarantine(warehouse: Warehouse) -> DataFrame:
    """Publish every quarantined record, without its raw text, with the ``path`` and ``line`` of its source file.

    Both are null for rows from a landed table, and ``line`` is null for files that are read whole. ``standing`` is
    the resolution status, set only for files in a download folder and current as of its last sync:

    * ``superseded``: the file has a newer version, which is validated separately;
    * ``loaded_since``: this version was rejected, then loaded once its city got a code;
    * ``open``: the error is unresolved.
    """
    job = col("job")
    feed = col("feed")
    record_id = col("record_id")
    catalog = (
        when(feed == ARCHIVE_FILES.name, folders.ARCHIVE_CATALOG)
        .when(job == "area_tree_load", "area_tree")
        .when(job == "station_dump_load", "station_dump")
        .when(feed == SAVED_FILES.name, "hourly_csv")
    )
    (synced_file_id, version), (standalone_file_id, line) = decode_version_id(
        record_id
    ), decode_file_id(record_id)
    file_id = when(job == folders.JOB_NAME, synced_file_id).otherwise(
        standalone_file_id
    )
    records = (
        warehouse.quarantined()
        .drop("path", "detail")
        .withColumns({"catalog": catalog, "file_id": file_id})
    )

    catalog_entries = union_all(
        warehouse.file_catalog(name).read().withColumn("catalog", lit(name))
        for name in CATALOGS
    )
    file_lookup = Lookup.of(
        catalog_entries.select("catalog", "file_id", "path", "version", "outcome"),
        "catalog",
        "file_id",
    )
    line = when(col("catalog") == "hourly_csv", col("position")).otherwise(line)
    resolution_status = (
        when(version < col("version"), "superseded")
        .when(expr("position = 0 and outcome = 'loaded'"), "loaded_since")
        .otherwise("open")
    )
    report = file_lookup.join(records, "position", "left").select(
        *("job", "feed", "record_id", "position", "reason", "digest", "path"),
        when(col("path").isNotNull(), line).alias("line"),
        when(job == folders.JOB_NAME, resolution_status).alias("standing"),
    )
    return warehouse.publish("reports/quarantine_review", report).rows
