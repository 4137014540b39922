"""DataFrame helpers that control query planning and evaluation."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode


def empty_dataframe(spark: SparkSession, column_types: Mapping[str, str]) -> DataFrame:
    """Create a typed, empty DataFrame that Catalyst can prune from unions and joins."""
    null_exprs = ", ".join(
        f"cast(null as {dtype}) as `{name}`" for name, dtype in column_types.items()
    )
    return spark.sql(f"select {null_exprs} where false")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def with_column_evaluated_once(df: DataFrame, col_name: str, expr: Column) -> DataFrame:
    """Add an expensive column so that it is evaluated once per row.

    After ``withColumn``, Catalyst inlines the expression into every filter that references the column.
    Wrapping it in a generator prevents this.
    """
    return df.select("*", explode(array(expr)).alias(col_name))


def spread(df: DataFrame, id_col: str) -> DataFrame:
    """Repartition a small scan across all cores to parallelize expensive parsing.

    Raw bodies compress so well that a single row group can take minutes to parse. Streams and scans with
    more partitions than cores are returned unchanged, so large inputs are never shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.rdd.getNumPartitions() > parallelism:
        return df
    return df.repartition(parallelism, id_col)
