"""Deduplication and anti-joins by key."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, count, min_by, struct
from pyspark.sql.types import NumericType

from skyledger.session import checkpoint_and_measure

TASK_ROWS_SETTING = "spark.skyledger.rowsPerTask"
DEFAULT_TASK_ROWS = 500_000
# Number of rows sampled per task's worth of input to detect hot keys.
_SAMPLES_PER_TASK = 200


def keep_first(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[str | Column],
    value_cols: Sequence[str] | None = None,
) -> DataFrame:
    """Deduplicate by key, keeping the first row according to ``order_by``.

    Returns the key columns and ``value_cols`` (by default all other columns). Rows that tie on ``order_by``
    must be exact duplicates. Implemented as an aggregation, so each task shuffles only one row per key.
    """
    if value_cols is None:
        value_cols = [name for name in df.columns if name not in key_cols]
    if not value_cols:
        return df.select(*key_cols).distinct()
    grouped = df.groupBy(*key_cols)
    if len(order_by) == 1 and all(
        isinstance(df.schema[name].dataType, NumericType) for name in value_cols
    ):
        # Fixed-width buffers let Spark use hash aggregation instead of sort aggregation.
        return grouped.agg(
            *(min_by(name, order_by[0]).alias(name) for name in value_cols)
        )
    sort_key = order_by[0] if len(order_by) == 1 else struct(*order_by)
    return grouped.agg(min_by(struct(*value_cols), sort_key).alias("_first")).select(
        *key_cols, "_first.*"
    )


def deduplicate_high_cardinality(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str] | None = None,
) -> DataFrame:
    """Apply ``keep_first`` to a stored table with mostly unique keys, keeping task size bounded.

    One input split can decompress to millions of rows, which a partial aggregation would buffer without
    reducing. To avoid this, the rows are counted eagerly and repartitioned by key based on that count.
    """
    rows_per_task = int(
        df.sparkSession.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS))
    )
    if (num_tasks := math.ceil(df.count() / rows_per_task)) > 1:
        projected_df = (
            df
            if value_cols is None
            else df.select(*dict.fromkeys([*key_cols, *order_by, *value_cols]))
        )
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        df = _deduplicate_hot_keys(
            projected_df, list(key_cols), order_by, rows_per_task
        ).repartition(max(num_tasks, parallelism), *key_cols)
    return keep_first(df, key_cols, order_by, value_cols)


def anti_join(
    df: DataFrame, existing_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in ``existing_df``. Existing keys are deduplicated before the shuffle."""
    # Force a sort-merge join: keys compress so well that file-based size estimates would broadcast millions of them.
    return df.join(
        existing_df.select(*key_cols).distinct().hint("merge"),
        list(key_cols),
        "left_anti",
    )


def count_by_key(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the row count per key as ``copies``."""
    return df.groupBy(*key_cols).agg(count("*").alias("copies"))


def _deduplicate_hot_keys(
    df: DataFrame, key_cols: list[str], order_by: Sequence[str], rows_per_task: int
) -> DataFrame:
    """Deduplicate keys estimated to exceed half a task, using map-side aggregation. Other rows are unchanged."""
    fraction = min(1.0, _SAMPLES_PER_TASK / rows_per_task)
    sample_counts_df = count_by_key(
        df.select(key_cols).sample(fraction, seed=0), key_cols
    )
    hot_keys_df = sample_counts_df.filter(
        col("copies") > fraction * rows_per_task / 2
    ).select(key_cols)
    hot_keys_df, metrics = checkpoint_and_measure(hot_keys_df, keys=count("*"))
    if not metrics["keys"]:
        return df
    hot_rows_df, other_rows_df = (
        df.join(broadcast(hot_keys_df), key_cols, how)
        for how in ("left_semi", "left_anti")
    )
    return other_rows_df.unionByName(keep_first(hot_rows_df, key_cols, order_by))
