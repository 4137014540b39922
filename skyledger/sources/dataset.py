"""Read-only access to a directory of Parquet tables: landed responses, name lists and exported tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64

from skyledger.operators.frames import empty_dataframe, spread, union_all
from skyledger.operators.keys import keep_first
from skyledger.schemas import NAME_LISTS, SAVED_FILES, WEB_PAGES, TableSpec
from skyledger.sources import filesystem


@dataclass(frozen=True)
class Dataset:
    """The tables at ``<root>/<name>.parquet``, each a file or a directory, read with their declared schemas.

    Any table or name list can be overridden with a DataFrame, such as one from ``sources.files``.
    """

    spark: SparkSession
    root: str
    swapped: Mapping[str, DataFrame] = field(default_factory=dict)

    @classmethod
    def of(cls, spark: SparkSession, source: Source) -> Dataset:
        return source if isinstance(source, Dataset) else cls(spark, str(source))

    def path(self, spec: TableSpec) -> str:
        return f"{self.root}/{spec.name}.parquet"

    def has(self, spec: TableSpec) -> bool:
        return spec.name in self.swapped or filesystem.exists(
            self.spark, self.path(spec)
        )

    def table(self, spec: TableSpec) -> DataFrame:
        if spec.name in self.swapped:
            return self.swapped[spec.name]
        return self.spark.read.schema(spec.ddl).parquet(self.path(spec))

    def bodies(self, spec: TableSpec, kind: str | None = None) -> DataFrame:
        """Read a table of raw bodies, optionally filtered by ``kind``, and partition it for parsing."""
        df = self.table(spec)
        return spread(df.filter(col("kind") == kind) if kind else df, spec.id_column)

    def stamped(self, spec: TableSpec) -> DataFrame:
        """Read a table of raw bodies with ``file_fingerprint_columns``. Rows with no source file use a body hash."""
        df = self.table(spec)
        if spec.name not in self.swapped:
            return df.select("*", *file_fingerprint_columns())
        body_fingerprint = {"stored_in": lit(""), "stamp": xxhash64("body")}
        return df if "stamp" in df.columns else df.withColumns(body_fingerprint)

    def stored_files(self, spec: TableSpec) -> DataFrame:
        """Return the ``file_fingerprint_columns`` of each file in a table without opening any of them."""
        return self.spark.read.load(self.path(spec), "binaryFile").select(
            *file_fingerprint_columns()
        )

    def pages(self, kind: str) -> DataFrame:
        """Return the landed HTML pages of kind ``index``, ``daily`` or ``location``."""
        return self.bodies(WEB_PAGES, kind)

    def saved_files(self, kind: str) -> DataFrame:
        """Return the saved files of kind ``area_tree``, ``station_dump`` or ``hourly_csv``, one row per file."""
        return self.bodies(SAVED_FILES, kind)

    def names(self, list_name: str, column: str = "name") -> DataFrame:
        """Return the distinct names in a list."""
        return self._list(list_name).select(col("name").alias(column)).distinct()

    def entries(self, list_name: str) -> DataFrame:
        """Deduplicate a list by name, returning the ``name``, ``entry_id`` and ``detail`` of each first entry."""
        return keep_first(
            self._list(list_name), ["name"], ["entry_id"], ["entry_id", "detail"]
        )

    def with_table(self, spec: TableSpec, df: DataFrame) -> Dataset:
        """Return a copy of this dataset with one table overridden by ``df``."""
        return replace(self, swapped={**self.swapped, spec.name: df})

    def with_list(self, list_name: str, entries_df: DataFrame) -> Dataset:
        """Override one list with ``entries_df``, which has ``name`` and, where needed, ``entry_id`` and ``detail``."""
        lists_df = (
            self.table(NAME_LISTS)
            if self.has(NAME_LISTS)
            else empty_dataframe(self.spark, NAME_LISTS.columns)
        )
        other_df = lists_df.filter(col("list_name") != list_name)
        return self.with_table(
            NAME_LISTS,
            union_all([other_df, entries_df.withColumn("list_name", lit(list_name))]),
        )

    def _list(self, list_name: str) -> DataFrame:
        return self.table(NAME_LISTS).filter(col("list_name") == list_name)


def file_fingerprint_columns() -> tuple[Column, Column]:
    """Return columns for a row's source file: its path (``stored_in``) and a hash of its size and mtime (``stamp``).

    Both come from the directory listing, so a filter on ``stored_in`` prunes all other files without opening them.
    """
    fingerprint = xxhash64("_metadata.file_size", "_metadata.file_modification_time")
    return col("_metadata.file_path").alias("stored_in"), fingerprint.alias("stamp")


# A dataset or the path of its root directory.
Source = str | Dataset
