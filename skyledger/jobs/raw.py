"""Manage raw responses: archive valid payloads and quarantine failed ones."""

from __future__ import annotations

from datetime import date

from pyspark.sql.functions import coalesce, col, lit, size, when

from skyledger.feeds.archive import is_complete, with_observations
from skyledger.feeds.current import with_parsed_reply
from skyledger.feeds.pages import build_failed_page_records
from skyledger.feeds.places import with_candidates
from skyledger.feeds.records import to_records, build_failed_response_records
from skyledger.functions.times import truncate_to_month
from skyledger.jobs.arrivals import new_arrivals
from skyledger.jobs.loading import validate_and_quarantine, quarantine
from skyledger.operators.coverage import collect_months
from skyledger.operators.frames import union_all
from skyledger.operators.keys import keep_first
from skyledger.operators.lookup import Lookup
from skyledger.schemas import (
    ARCHIVE_FILES,
    CURRENT_REPLIES,
    PLACE_REPLIES,
    WEB_PAGES,
    TableSpec,
)
from skyledger.settings import RunSettings
from skyledger.sources.dataset import Dataset
from skyledger.sources.table import Table, WriteResult
from skyledger.sources.warehouse import Warehouse

# The schema is a superset of ``archive_files``, so the hourly jobs can also run on this table.
RAW_ARCHIVE = TableSpec(
    "raw_archive",
    {**ARCHIVE_FILES.columns, "complete": "boolean", "observation_count": "int"},
    key=("city", "month_start"),
    time_column="month_start",
)


def store_payloads(
    landed: Dataset, warehouse: Warehouse, settings: RunSettings
) -> list[date]:
    """Upsert archive files into the raw archive, and return the months that changed.

    The archive keeps one valid payload per city and month, preferring complete payloads and then the lowest
    id. Deduplication uses metadata only, and bodies are joined in only for the selected payloads. The merge is
    retried if another job modifies one of the same months concurrently.
    """
    metadata_columns = {
        "city": col("city"),
        "month_start": truncate_to_month(col("month_start")),
        "file_id": col("file_id"),
        "complete": is_complete(),
        "observation_count": size("observations"),
    }
    records = to_records(
        with_observations(landed.bodies(ARCHIVE_FILES)),
        ARCHIVE_FILES,
        *(column.alias(name) for name, column in metadata_columns.items()),
        reason=coalesce("failure", when(col("month_start").isNull(), "no_month")),
        detail=col("body"),
    )
    batch = validate_and_quarantine(
        "archive_store_payloads", records, RAW_ARCHIVE, warehouse, settings
    )

    def upsert_payloads(archive_table: Table) -> list[date]:
        incoming = batch.rows.select(*metadata_columns, lit(True).alias("is_new"))
        existing = archive_table.read(batch.months).select(
            *metadata_columns, lit(False).alias("is_new")
        )
        deduplicated = keep_first(
            existing.union(incoming),
            RAW_ARCHIVE.key,
            [~col("complete"), "file_id", "is_new"],
        )
        updates = Lookup.of(deduplicated.filter("is_new").drop("is_new"), "file_id")
        if months := collect_months(updates.rows, "month_start"):
            payloads = landed.table(ARCHIVE_FILES).select(
                "file_id", "body", "fetched_at"
            )
            archive_table.upsert(updates.join(payloads, None), months)
        return months

    return warehouse.table(RAW_ARCHIVE).changing(upsert_payloads)


def store_new_payloads(
    landed: Dataset, warehouse: Warehouse, settings: RunSettings
) -> list[date]:
    """Run ``store_payloads`` on unprocessed files only."""
    with new_arrivals(
        "archive_store_payloads", landed, warehouse, ARCHIVE_FILES
    ) as unprocessed:
        return store_payloads(unprocessed, warehouse, settings)


def quarantine_failures(landed: Dataset, warehouse: Warehouse) -> WriteResult:
    """Quarantine every failed response from the four feeds, with its body and failure reason."""
    failures = [
        build_failed_page_records(landed.table(WEB_PAGES)),
        build_failed_response_records(
            with_observations(landed.bodies(ARCHIVE_FILES)), ARCHIVE_FILES
        ),
        build_failed_response_records(
            with_parsed_reply(landed.bodies(CURRENT_REPLIES)), CURRENT_REPLIES
        ),
        build_failed_response_records(
            with_candidates(landed.bodies(PLACE_REPLIES)), PLACE_REPLIES
        ),
    ]
    return quarantine("response_quarantine", union_all(failures), warehouse)


def quarantine_new_failures(landed: Dataset, warehouse: Warehouse) -> WriteResult:
    """Run ``quarantine_failures`` on unprocessed files only."""
    feeds = (WEB_PAGES, ARCHIVE_FILES, CURRENT_REPLIES, PLACE_REPLIES)
    with new_arrivals("response_quarantine", landed, warehouse, *feeds) as unprocessed:
        return quarantine_failures(unprocessed, warehouse)
