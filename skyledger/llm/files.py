"""Helpers for reading and writing binary files directly from Spark tasks, on any filesystem pyarrow supports."""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from skyledger.sources.filesystem import literal, qualified
from skyledger.sources.folders import resolve

TASKS_PER_CORE = 4


def list_files(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Recursively list the ``path`` and ``size`` of files under ``folder`` whose names match a glob pattern."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter=pattern, recursiveFileLookup=True
    )
    return reader.load(literal(folder)).select("path", col("length").alias("size"))


def repartition_file_tasks(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition rows that reference files or file splits across all cores.

    The rows themselves are tiny, so size-based partitioning would put them all in one task.
    """
    return df.repartition(
        TASKS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism, *keys
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify a path so that tasks resolve it as Spark does. Tasks treat a path without a scheme as local."""
    return (
        path
        if path.startswith("file:")
        else qualified(spark, path).removeprefix("file:")
    )


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, fs_path = resolve(path)
    return filesystem.open_input_file(fs_path)


def create_file(folder: str, extension: str) -> tuple[str, pa.NativeFile]:
    """Create a file and return its path and output stream. Unique names keep task attempts from colliding."""
    path = f"{folder}/part-{uuid.uuid4().hex}{extension}"
    filesystem, fs_path = resolve(path)
    filesystem.create_dir(fs_path.rpartition("/")[0])
    return path, filesystem.open_output_stream(
        fs_path, compression=None, buffer_size=1 << 20
    )


def commit_manifest(written_files: DataFrame, folder: str) -> DataFrame:
    """Run the file-writing tasks and save the file metadata they return as the manifest.

    Spark commits the output of only one attempt per task, so the manifest covers each record exactly once, even if
    lost executors left orphaned files. Fails if ``folder`` already has a manifest.
    """
    written_files.write.parquet(f"{folder}/manifest")
    return read_manifest(written_files.sparkSession, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest of a completed write to ``folder``: ``path``, ``size`` and any writer-specific columns."""
    return spark.read.parquet(literal(f"{folder}/manifest"))
