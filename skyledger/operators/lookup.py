"""Join a large, possibly skewed table to a lookup table, choosing the strategy from the lookup's measured size."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    explode,
    isnull,
    lit,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from skyledger.session import checkpoint, checkpoint_and_measure

BROADCAST_LIMIT_SETTING = "spark.skyledger.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 32 * 1024 * 1024
HOT_KEY_SETTING = "spark.skyledger.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 1_000_000
# Maximum number of keys to salt. Any key beyond this limit holds less than 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 100_000


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table with few rows per key, reusable across joins.

    If it fits within the broadcast limit it is broadcast, which avoids shuffling the other side.
    Otherwise it is joined with ``salted_join``.
    """

    rows: DataFrame
    key: tuple[str, ...]
    small: bool

    @classmethod
    def of(cls, df: DataFrame, *key_cols: str) -> Lookup:
        """Build a lookup by eagerly checkpointing ``df`` and measuring its size."""
        checkpointed_df, metrics = checkpoint_and_measure(
            df, size=F.sum(estimate_row_bytes(df))
        )
        return cls(
            checkpointed_df, key_cols, fits_broadcast(df.sparkSession, metrics["size"])
        )

    def join(
        self, facts_df: DataFrame, salt_by: str | None, how: str = "inner"
    ) -> DataFrame:
        """Join ``facts_df`` (the left side) on the key; ``how`` is inner, left, left_semi or left_anti.

        ``salt_by`` is a column of ``facts_df`` that varies within a key, such as a row id. Pass None to
        skip hot key detection when ``facts_df`` has only a few rows per key.
        """
        if self.small:
            return facts_df.join(broadcast(self.rows), list(self.key), how)
        if salt_by is None:
            return facts_df.join(self.rows.hint("merge"), list(self.key), how)
        return salted_join(facts_df, self.rows, self.key, salt_by, how)


def salted_join(
    facts_df: DataFrame,
    lookup_df: DataFrame,
    key_cols: Sequence[str],
    salt_by: str,
    how: str,
) -> DataFrame:
    """Run a shuffle join, salting each hot key of ``facts_df`` in proportion to its row count.

    Only the ``lookup_df`` rows with a hot key are replicated. AQE skew handling is not sufficient:
    it does not split partitions of a join that has an aggregation on one side.
    """
    key_cols = list(key_cols)
    rows_per_task = int(
        facts_df.sparkSession.conf.get(HOT_KEY_SETTING, str(DEFAULT_HOT_KEY_ROWS))
    )
    salt_counts_df = facts_df.groupBy(key_cols).agg(
        ceil(count("*") / rows_per_task).alias("_shares")
    )
    hot_keys_df = broadcast(
        checkpoint(
            salt_counts_df.filter("_shares > 1")
            .orderBy(desc("_shares"))
            .limit(MAX_HOT_KEYS)
        )
    )
    num_salts = coalesce("_shares", lit(1))
    salt_hash = xxhash64(salt_by)
    # Null keys never match, so those rows can go to any partition.
    has_null_key = array_contains(array(*(isnull(name) for name in key_cols)), True)
    salt = when(has_null_key, salt_hash).otherwise(pmod(salt_hash, num_salts))
    salted_df = facts_df.join(hot_keys_df, key_cols, "left").withColumn("_salt", salt)
    replicated_df = lookup_df.join(hot_keys_df, key_cols, "left").withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return (
        salted_df.drop("_shares")
        .join(replicated_df.drop("_shares").hint("merge"), [*key_cols, "_salt"], how)
        .drop("_salt")
    )


def estimate_row_bytes(df: DataFrame) -> Column:
    """Return a deliberately high estimate of each row's broadcast size in bytes."""
    variable_width_types = (StringType, BinaryType, ArrayType, MapType, StructType)
    string_cols = [
        col(field.name).cast("string")
        for field in df.schema
        if isinstance(field.dataType, variable_width_types)
    ]
    return octet_length(concat_ws("", *string_cols)) + 16 * (len(df.columns) + 1)


def fits_broadcast(spark: SparkSession, size_bytes: int | None) -> bool:
    return (size_bytes or 0) <= broadcast_limit(spark)


def broadcast_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))
