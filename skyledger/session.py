"""Spark session setup, and checkpointing to a shared directory so intermediate results survive executor loss."""

from __future__ import annotations

import atexit
import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Spark's default limit is much higher, and both the JVM and Python hold multiple copies of each batch.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, applying ``SESSION_DEFAULTS`` and then ``settings`` over the spark-submit config."""
    builder = SparkSession.builder.appName("skyledger").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to about ``BATCH_BYTES``, unless the session already sets a limit."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def checkpoint_root(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Where the setting is missing, a local session gets a temporary folder that lasts as long as the
    process. A cluster gets an error, because its executors could not share such a folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(
            spark.conf.get("spark.checkpoint.dir", None)
            or _get_local_temp_dir(sc.master)
        )
    return sc.getCheckpointDir()


def _get_local_temp_dir(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="skyledger-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    return temp_dir.name


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{checkpoint_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to truncate the lineage."""
    checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_as_table(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet and read them back. Use this instead of ``checkpoint`` for iterative joins.

    A checkpoint keeps its plan's size estimate. Every join multiplies those estimates, so after a dozen
    iterations planning is dominated by numbers with millions of digits. A Parquet table reports its actual size.
    """
    path = new_scratch_path(rows.sparkSession, "table")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def checkpoint_and_measure(
    rows: DataFrame,
    checkpoint_fn: Callable[[DataFrame], DataFrame] = checkpoint,
    /,
    **aggregates: Column,
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``rows`` and compute the aggregates as observed metrics in the same pass."""
    observation = Observation()
    saved_df = checkpoint_fn(
        rows.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )
    )
    return saved_df, observation.get


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """Run independent steps in parallel threads and return their results in order.

    If a step fails, the others run to completion before the error is raised.
    """
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
