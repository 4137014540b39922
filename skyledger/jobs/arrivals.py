"""Incremental file processing: read only the landed files added or changed since a job's last successful run.

Landed tables only grow, so parsing a whole table gets more expensive every day. New files are detected from the
listing alone, by path, size and modification time; the other files are not opened.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, lit, struct, to_json, xxhash64, zeroifnull

from skyledger.operators.frames import union_all
from skyledger.operators.sieves import build_bounds_predicate
from skyledger.schemas import TableSpec
from skyledger.session import checkpoint
from skyledger.sources.dataset import Dataset
from skyledger.sources.warehouse import Warehouse


@contextmanager
def new_arrivals(
    job: str,
    landed: Dataset,
    warehouse: Warehouse,
    *feeds: TableSpec,
    steered_by: DataFrame | None = None,
) -> Iterator[Dataset]:
    """Yield the landed dataset with the ``feeds`` tables filtered to the files that ``job`` has not processed.

    The files are marked as processed when the block exits without an error. The job must be idempotent: rows are
    redelivered after an interrupted run, when a file is rewritten, or when their file sorts between a large number
    of new files.

    If the result for a row depends on a reference list, checkpoint that list and pass it as ``steered_by``. A file
    then counts as processed only for the same set of reference rows. A table overridden with a DataFrame has no
    files and is passed through unfiltered.
    """
    processed_log = warehouse.receipts(f"{job}_files", "stored_in", "stamp", "steering")
    pending_files = []
    reference_hash = lit(
        0 if steered_by is None else _compute_row_set_hash(steered_by)
    ).cast("bigint")
    for feed in feeds:
        if feed.name not in landed.swapped:
            files = processed_log.with_seen(
                landed.stored_files(feed).withColumn("steering", reference_hash)
            )
            pending_files.append(checkpoint(files.filter("not seen")))
            rows = landed.stamped(feed).filter(
                build_bounds_predicate(pending_files[-1], "stored_in")
            )
            landed = landed.with_table(feed, rows.select(*feed.columns))
    yield landed
    if pending_files:
        processed_log.add(union_all(pending_files))


def _compute_row_set_hash(df: DataFrame) -> int:
    """Return a hash of the rows that ignores row order and duplicates."""
    return (
        df.distinct()
        .agg(zeroifnull(bit_xor(xxhash64(to_json(struct("*"))))))
        .first()[0]
    )
