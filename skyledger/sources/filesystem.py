"""File operations missing from the DataFrame API, for any file system that Spark supports."""

from __future__ import annotations

import os
import re
import uuid
from contextlib import closing
from pathlib import Path

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Hadoop option for a conditional write, which an object store accepts only if the object does not exist.
CREATE_IF_ABSENT = "fs.option.create.conditional.overwrite"


def exists(spark: SparkSession, path: str) -> bool:
    fs, location = _resolve(spark, path)
    return fs.exists(location)


def find(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the paths under ``folder`` that match a glob pattern, or an empty list if the folder does not exist."""
    fs, location = _resolve(spark, f"{literal(folder)}/{pattern}")
    return sorted(
        status.getPath().toString() for status in fs.globStatus(location) or ()
    )


def literal(path: str) -> str:
    """Escape glob characters in a path, since Spark's readers treat every path as a glob pattern."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path)


def qualified(spark: SparkSession, path: str) -> str:
    """Qualify a path with Spark's default scheme and working directory, so it resolves the same way on every node."""
    fs, location = _resolve(spark, path)
    return fs.makeQualified(location).toString()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file, failing if it already exists."""
    fs, location = _resolve(spark, path)
    fs.create(location, False).close()


def read_text(spark: SparkSession, path: str) -> str:
    """Return the content of a small UTF-8 file."""
    fs, location = _resolve(spark, path)
    with closing(fs.open(location)) as stream:
        return stream.readAllBytes().decode()


def publish_text(spark: SparkSession, path: str, text: str) -> bool:
    """Atomically write a small file if it does not exist, and return whether it was created.

    The existence check and the create are a single storage operation, so exactly one concurrent caller succeeds.
    """
    fs, location = _resolve(spark, path)
    fs.mkdirs(location.getParent())
    # Resolve the parent directory, because a mount table can hide the underlying file system.
    fs, location = _resolve(
        spark, f"{fs.resolvePath(location.getParent())}/{location.getName()}"
    )
    if fs.getScheme() == "file":
        return _publish_by_link(Path(location.toUri().getPath()), text.encode())
    if fs.hasPathCapability(location, CREATE_IF_ABSENT):
        return _publish_by_conditional_write(fs, location, text.encode())
    return _publish_by_rename(fs, location, text.encode())


def _publish_by_link(path: Path, content: bytes) -> bool:
    """Publish by hard-linking a temp file. A POSIX rename overwrites an existing target, whereas a hard link fails."""
    temp_path = path.with_name(f"{path.name}.{uuid.uuid4().hex}.draft")
    with temp_path.open("xb") as stream:
        stream.write(content)
        stream.flush()
        os.fsync(stream.fileno())
    try:
        path.hardlink_to(temp_path)
    except FileExistsError:
        return False
    finally:
        temp_path.unlink()
    return True


def _publish_by_conditional_write(fs, location, content: bytes) -> bool:
    """Publish with a conditional write, committed on close. On error, compare content to see whose write succeeded."""
    try:
        with closing(
            fs.createFile(location).must(CREATE_IF_ABSENT, True).build()
        ) as stream:
            stream.write(content)
    except Py4JJavaError:
        if not fs.exists(location):
            raise
        with closing(fs.open(location)) as stream:
            return stream.readAllBytes() == content
    return True


def _publish_by_rename(fs, location, content: bytes) -> bool:
    """Publish by renaming a temp file. On HDFS and stores that follow its contract, this fails if the target exists."""
    temp_path = location.suffix(f".{uuid.uuid4().hex}.draft")
    with closing(fs.create(temp_path, False)) as stream:
        stream.write(content)
    if fs.rename(temp_path, location):
        return True
    fs.delete(temp_path, False)
    return False


def _resolve(spark: SparkSession, path: str):
    sc = spark.sparkContext
    location = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(path)
    return location.getFileSystem(sc._jsc.hadoopConfiguration()), location
