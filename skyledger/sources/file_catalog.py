"""A persistent catalog of a directory's files, with a stable id and the last seen version of each.

An id only identifies a file and implies no precedence. Each job decides which of two files takes priority.

Ids and version numbers are committed before a job uses them, and outcomes only after its rows are stored. A job
interrupted in between reprocesses the same files with the same ids and versions, so retries create no duplicates.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    make_valid_utf8,
    sha2,
    shiftleft,
    shiftright,
    when,
    zeroifnull,
)

from skyledger.operators.frames import union_all
from skyledger.operators.keys import anti_join
from skyledger.operators.numbering import with_row_numbers
from skyledger.schemas import TableSpec
from skyledger.session import checkpoint_as_table
from skyledger.sources import folders
from skyledger.sources.table import Table

_FILE_IDS = TableSpec("ids", {"path": "string", "file_id": "bigint"}, key=("path",))
_VERSION_FIELDS = {
    "version": "int",
    "size": "bigint",
    "modified": "bigint",
    "sha256": "string",
    "outcome": "string",
}
_FILE_VERSIONS = TableSpec(
    "versions",
    {"file_id": "bigint", **_VERSION_FIELDS},
    key=("file_id",),
    newest_wins=True,
)
# The number of low bits in a version id that hold the file's version number.
_VERSION_BITS = 24


@dataclass(frozen=True)
class ScanResult:
    """The result of a directory scan.

    Attributes:
        files: all files, with their 1-based ``version`` and that version's ``outcome`` from an earlier run, if any.
            ``change`` is ``unchanged`` for files with an outcome, and ``new`` or ``changed`` for the others.
        due: the files to process, with their ``body``.
    """

    files: DataFrame
    due: DataFrame


def encode_version_id() -> Column:
    """Pack ``file_id`` and ``version`` into a single id."""
    return shiftleft("file_id", _VERSION_BITS) + col("version")


def decode_version_id(version_id: Column) -> tuple[Column, Column]:
    """Unpack an id from ``encode_version_id`` into its ``file_id`` and ``version``."""
    return shiftright(version_id, _VERSION_BITS), version_id % (1 << _VERSION_BITS)


@dataclass(frozen=True)
class FileCatalog:
    """The catalog stored in ``folder``. Files are keyed by relative ``path``, so their directory can be moved."""

    spark: SparkSession
    folder: str

    def read(self) -> DataFrame:
        """Return every file ever seen, including deleted ones, with the metadata of its latest version."""
        return (
            self._table(_FILE_IDS)
            .read()
            .join(self._table(_FILE_VERSIONS).read(), "file_id", "left")
        )

    def with_ids(self, files_df: DataFrame, *order_by: Column) -> DataFrame:
        """Add the ``file_id`` of each distinct ``path``. New paths get the next ids, by ``order_by`` and then path."""
        files_df = checkpoint_as_table(files_df)

        def register_new_paths(ids_table: Table) -> None:
            new_paths_df = anti_join(
                files_df.select("path"), ids_table.read(), _FILE_IDS.key
            )
            numbered_df = with_row_numbers(new_paths_df, "file_id", *order_by, "path")
            existing_count = sum(part.rows for part in ids_table.manifest.parts)
            ids_table.append(
                numbered_df.withColumn("file_id", col("file_id") + (existing_count + 1))
            )

        self._table(_FILE_IDS).changing(register_new_paths)
        return files_df.join(self._table(_FILE_IDS).read().hint("merge"), "path")

    def with_outcomes(self, files_df: DataFrame) -> DataFrame:
        """Add the ``outcome`` of each file whose size and modification time match the catalog. Nothing is written."""
        join_keys = ["path", "size", "modified"]
        return files_df.join(
            self.read().select(*join_keys, "outcome").hint("merge"), join_keys, "left"
        )

    def scan(self, files_df: DataFrame, again: Column | None = None) -> ScanResult:
        """Compare a file listing returned by ``with_ids`` with the catalog, and record the new versions.

        A file is read only if it is new, has no outcome, or its size or modification time changed. If its content hash
        is unchanged, so is its version. ``again`` is a predicate on the listing's columns and ``outcome`` that selects
        additional files to reprocess.
        If two concurrent scans both read files, the slower one retries, so no version number is assigned twice.
        """
        return self._table(_FILE_VERSIONS).changing(
            lambda table: _detect_changes(files_df, table, again)
        )

    def settle(self, outcomes_df: DataFrame) -> None:
        """Record the ``outcome`` of each ``file_id`` and ``version``. Call only after all their output is stored."""

        def record_outcomes(versions_table: Table) -> None:
            updated_df = (
                versions_table.read()
                .drop("outcome")
                .join(outcomes_df, ["file_id", "version"])
            )
            versions_table.append(updated_df.select(*_FILE_VERSIONS.columns))

        self._table(_FILE_VERSIONS).changing(record_outcomes)

    def _table(self, spec: TableSpec) -> Table:
        return Table(self.spark, f"{self.folder}/{spec.name}", spec)


def _detect_changes(
    files_df: DataFrame, versions_table: Table, again: Column | None
) -> ScanResult:
    known_df = versions_table.read().withColumnsRenamed(
        {name: f"known_{name}" for name in ("size", "modified", "sha256")}
    )
    is_pending = col("outcome").isNull() | (
        lit(False) if again is None else again.eqNullSafe(True)
    )
    needs_read = is_pending | expr(
        "not (size <=> known_size and modified <=> known_modified)"
    )
    joined_df = checkpoint_as_table(files_df.join(known_df, "file_id", "left"))

    hashed_df = folders.read_contents(joined_df.filter(needs_read)).withColumn(
        "sha256", sha2("content", 256)
    )
    hash_matches = col("sha256") == col("known_sha256")
    derived_columns = {
        "version": when(hash_matches, col("version")).otherwise(
            zeroifnull("version") + 1
        ),
        "outcome": when(hash_matches, col("outcome")),
        "body": make_valid_utf8(col("content").cast("string")),
    }
    loaded_df = checkpoint_as_table(
        hashed_df.withColumns(derived_columns).drop("content")
    )
    versions_table.append(loaded_df.select(*_FILE_VERSIONS.columns).hint("rebalance"))

    change = expr(
        "case when outcome is not null then 'unchanged' when version = 1 then 'new' else 'changed' end"
    )
    all_files_df = union_all([joined_df.filter(~needs_read), loaded_df])
    output_columns = [*files_df.columns, "version", "outcome"]
    return ScanResult(
        all_files_df.select(*output_columns, change.alias("change")),
        loaded_df.filter(is_pending).select(*output_columns, "body"),
    )
