"""Assign global row numbers without a single-partition sort."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    shiftright,
    split,
)

from skyledger.session import checkpoint

# Number of low bits in which ``monotonically_increasing_id`` stores the row index within a partition.
_ROW_BITS = 33


def with_row_numbers(
    df: DataFrame, col_name: str, *order_by: str | Column
) -> DataFrame:
    """Add consecutive, zero-based row numbers as ``col_name``. ``order_by`` must not have ties."""
    sorted_df = checkpoint(
        df.orderBy(*order_by).withColumn(col_name, monotonically_increasing_id())
    )
    partition_id = shiftright(col_name, _ROW_BITS).cast("int")
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    cumulative_sizes = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=0,
    )
    offsets = split(lit(",".join(map(str, cumulative_sizes))), ",").cast(
        "array<bigint>"
    )
    return sorted_df.withColumn(
        col_name, offsets[partition_id] + col(col_name) % 2**_ROW_BITS
    )
