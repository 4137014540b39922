"""Steps shared by all loads: parse once, quarantine invalid records, and append the new valid ones."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count_if,
    lit,
    when,
    xxhash64,
)

from skyledger.feeds.records import LANDING_ORDER, filter_valid_records, rejected
from skyledger.functions.times import truncate_to_month
from skyledger.operators.conform import conform
from skyledger.operators.frames import empty_dataframe, union_all
from skyledger.operators.keys import anti_join, keep_first
from skyledger.operators.lookup import Lookup, fits_broadcast, estimate_row_bytes
from skyledger.operators.sieves import BloomFilter
from skyledger.schemas import QUARANTINE, TableSpec
from skyledger.session import checkpoint_and_measure
from skyledger.settings import RunSettings
from skyledger.sources.table import Table, WriteResult
from skyledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class BadInputError(ValueError):
    """Raised in strict mode for input that would otherwise be quarantined. Nothing was written."""


@dataclass(frozen=True)
class LoadResult:
    """The counts of ``inserted`` rows and newly ``quarantined`` records for a load, and the inserted ``rows``."""

    inserted: int
    quarantined: int
    rows: DataFrame


@dataclass(frozen=True)
class ValidatedBatch:
    """The valid records of a load, with their validation results.

    Attributes:
        months: the months the valid records fall in, if the table has a time column.
        count: the number of valid records.
        small: whether their keys are small enough to broadcast.
        bad: the invalid records from the same load.
        quarantined: the number of invalid records that were not already in quarantine.
    """

    rows: DataFrame
    months: list[date] | None
    count: int
    small: bool
    bad: DataFrame
    quarantined: int


def load_records(
    job: str,
    records: DataFrame,
    spec: TableSpec,
    warehouse: Warehouse,
    settings: RunSettings,
    order: Sequence[str] = LANDING_ORDER,
) -> LoadResult:
    """Append the first valid record, by ``order``, for each key that is not yet in the table.

    The load is idempotent: existing rows are never updated, so a rerun or restart adds only what is still missing.
    In tables without a time column, new ids are assigned in ``order``.
    """
    batch = validate_and_quarantine(job, records, spec, warehouse, settings)
    written = append_new(batch, warehouse.table(spec), order, settings)
    log.info(
        "%s: inserted %d rows into %s, quarantined %d",
        job,
        written.count,
        spec.name,
        batch.quarantined,
    )
    return LoadResult(
        written.count, batch.quarantined, written.rows.select(*spec.data_columns)
    )


def validate_and_quarantine(
    job: str,
    records: DataFrame,
    spec: TableSpec,
    warehouse: Warehouse,
    settings: RunSettings,
) -> ValidatedBatch:
    """Quarantine the invalid records destined for a table, and return the valid ones.

    The records are checkpointed first, so no body is parsed twice, even if an executor is lost.
    The quarantine is written before the target table, because a restarted job may skip input whose rows
    are already stored.
    """
    invalid_id = when(col("reason").isNotNull(), col("record_id"))
    key_bytes = estimate_row_bytes(records.select(*spec.key))
    metric_exprs = {
        "first_bad": F.min(invalid_id),
        "last_bad": F.max(invalid_id),
        "key_bytes": F.sum(key_bytes),
    }
    metric_exprs["count"] = count_if(col("reason").isNull())
    if spec.time_column:
        metric_exprs["months"] = collect_set(
            when(col("reason").isNull(), truncate_to_month(col(spec.time_column)))
        )
    records, metrics = checkpoint_and_measure(records, **metric_exprs)
    quarantined_count = 0
    if metrics["first_bad"] is not None:
        raise_if_strict(job, records, settings)
        in_invalid_id_range = col("record_id").between(
            metrics["first_bad"], metrics["last_bad"]
        )
        quarantined_count = quarantine(
            job, records, warehouse, in_invalid_id_range
        ).count
    can_broadcast = fits_broadcast(warehouse.spark, metrics["key_bytes"])
    return ValidatedBatch(
        filter_valid_records(records),
        metrics.get("months"),
        metrics["count"],
        can_broadcast,
        rejected(records),
        quarantined_count,
    )


def raise_if_strict(job: str, records: DataFrame, settings: RunSettings) -> None:
    """In strict mode, raise ``BadInputError`` if any record is invalid."""
    if settings.strict and (
        invalid := rejected(records).select("feed", *LANDING_ORDER, "reason").first()
    ):
        raise BadInputError(
            f"{job}: {invalid.reason} in {invalid.feed} {invalid.record_id} at position {invalid.position}"
        )


def quarantine(
    job: str,
    records: DataFrame,
    warehouse: Warehouse,
    pruning_predicate: Column | None = None,
) -> WriteResult:
    """Quarantine each invalid record once across redeliveries and reruns, and again if its text changes."""
    invalid = rejected(records).withColumns(
        {"job": lit(job), "digest": xxhash64("detail")}
    )
    aligned = union_all([empty_dataframe(warehouse.spark, QUARANTINE.columns), invalid])
    deduplicated = aligned.select(*QUARANTINE.columns).dropDuplicates(
        list(QUARANTINE.key)
    )
    return warehouse.quarantine(job).changing(
        lambda table: table.insert_absent(deduplicated, pruning_predicate)
    )


def append_new(
    batch: ValidatedBatch, table: Table, order: Sequence[str], settings: RunSettings
) -> WriteResult:
    """Deduplicate the batch and append its new keys. Retries only if another job replaces rows concurrently."""
    spec = table.spec
    id_order = () if spec.time_column else order
    value_columns = [name for name in spec.data_columns if name not in spec.key]
    deduplicated = keep_first(batch.rows, spec.key, order, [*value_columns, *id_order])

    def append_missing_rows(snapshot: Table) -> WriteResult:
        new_rows = anti_join(
            deduplicated,
            prefilter_stored_rows(snapshot.read(batch.months), batch, spec),
            spec.key,
        )
        return snapshot.append_new_keys(
            conform(new_rows, spec, settings.now()), id_order
        )

    return table.changing(append_missing_rows)


def prefilter_stored_rows(
    stored: DataFrame, batch: ValidatedBatch, spec: TableSpec
) -> DataFrame:
    """Filter the stored rows during the scan to avoid shuffling a table far larger than the batch.

    Uses a broadcast semi-join if the batch's keys are small enough. Otherwise applies a Bloom filter on the keys and
    a semi-join on the batch's areas and months, each only if it fits its size limit.
    """
    keys = batch.rows.select(*spec.key)
    if batch.small:
        return stored.join(broadcast(keys), list(spec.key), "left_semi")
    if bloom_filter := BloomFilter.of(keys, batch.count):
        stored = bloom_filter.sift(stored)
    if spec.time_column:
        month = truncate_to_month(col(spec.time_column)).alias("_month")
        area_columns = [name for name in spec.key if name != spec.time_column]
        area_months = Lookup.of(
            batch.rows.select(*area_columns, month).distinct(), *area_columns, "_month"
        )
        if area_months.small:
            return area_months.join(
                stored.select("*", month), spec.time_column, "left_semi"
            )
    return stored
