"""The common record schema that every feed produces for the load step.

A *record* is one parsed row, either valid or rejected. In addition to its data columns it has:

* ``feed`` and ``record_id``: the source landing table and the ID of the source row;
* ``position``: its 1-based position in the source body, or 0 if it refers to the whole body;
* ``reason``: the rejection reason, or null for a valid record;
* ``detail``: the offending text of a rejected record.

Keeping valid and rejected records in one DataFrame lets a load parse each body only once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when, zeroifnull

from skyledger.schemas import TableSpec

LANDING_ORDER = ("record_id", "position")


def to_records(
    df: DataFrame,
    feed: TableSpec,
    *data_columns: str | Column,
    reason: Column,
    detail: Column,
    position: Column | None = None,
) -> DataFrame:
    """Project ``df`` onto the record schema. It must include the ID column of the landing table ``feed``."""
    return df.withColumn("reason", reason).select(
        lit(feed.name).alias("feed"),
        col(feed.id_column).alias("record_id"),
        (lit(0) if position is None else zeroifnull(position))
        .cast("bigint")
        .alias("position"),
        "reason",
        when(col("reason").isNotNull(), detail).alias("detail"),
        *data_columns,
    )


def filter_valid_records(records: DataFrame) -> DataFrame:
    return records.filter(col("reason").isNull())


def rejected(records: DataFrame) -> DataFrame:
    return records.filter(col("reason").isNotNull())


def answered() -> Column:
    """Check whether a response has a non-error HTTP status."""
    return col("status") < 400


def transport_failure_reason() -> Column:
    """Return ``http_error`` or ``no_answer`` for a response without a usable body, otherwise null."""
    status = col("status")
    return when(status >= 400, "http_error").when(
        status.isNull() | col("body").isNull(), "no_answer"
    )


def build_failed_response_records(responses: DataFrame, feed: TableSpec) -> DataFrame:
    """Build a rejected record for each response that has a ``failure``, with the full body as its ``detail``."""
    return rejected(
        to_records(responses, feed, reason=col("failure"), detail=col("body"))
    )
