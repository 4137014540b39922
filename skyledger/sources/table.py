"""A file-based table with atomic commits, so a job can safely fail at any point.

Each write goes to its own directory, ``<table>/write=<name>/[year=<y>/month=<m>/]``, and becomes visible only once a
new manifest lists it. Files are never overwritten or deleted, so a failed job leaves the table unchanged and readers
never see a partial write. Small appends are compacted as they accumulate, so performance does not degrade over time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection, Sequence
from contextlib import suppress
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    max_by,
    monotonically_increasing_id,
    struct,
)

from skyledger.operators.frames import empty_dataframe, union_all
from skyledger.operators.keys import anti_join, keep_first
from skyledger.operators.lookup import Lookup
from skyledger.schemas import TableSpec
from skyledger.sources import filesystem
from skyledger.sources.manifest import ConcurrentWriteError, Manifest, Part

# Maximum number of times a transaction is retried after a commit conflict.
MAX_RETRIES = 8


@dataclass(frozen=True)
class WriteResult:
    """The number of rows written, and a DataFrame that reads them back from the written files."""

    count: int
    rows: DataFrame


@dataclass(frozen=True)
class Table:
    """A table stored under ``path``. It reads as empty until the first write.

    If ``origin`` is set, the table starts as a shallow clone of it: the origin rows are read in place
    rather than copied, and all changes are written to ``path`` only.
    """

    spark: SparkSession
    path: str
    spec: TableSpec
    origin: DataFrame | None = None
    manifest: Manifest | None = None

    def pinned(self) -> Table:
        """Return a snapshot pinned to the current version. Writing through it fails if another write commits first.

        Use the same snapshot for any reads that the write depends on.
        """
        return (
            self
            if self.manifest
            else replace(self, manifest=Manifest.newest(self.spark, self.path))
        )

    def changing[T](self, transaction: Callable[[Table], T]) -> T:
        """Run a read-modify-write ``transaction`` on the latest snapshot, retrying on commit conflicts."""
        for _ in range(MAX_RETRIES):
            with suppress(ConcurrentWriteError):
                return transaction(self._newest())
        return transaction(self._newest())

    def read(self, months: Collection[date] | None = None) -> DataFrame:
        """Read a snapshot that is isolated from later writes. If ``months`` is given, scan only those partitions."""
        manifest = self.pinned().manifest
        if months is None or not self.spec.time_column:
            return self._visible(
                self._with_origin(self._scan(manifest.parts), manifest)
            )
        month_keys = set(map(_to_month_key, months))
        parts = [part.within(month_keys) for part in manifest.parts]
        return self._visible(
            self._with_origin(self._scan(parts), manifest).filter(self._within(months))
        )

    def read_at(self, times: Collection[date]) -> DataFrame:
        """Read the rows matching a small set of ``times``, skipping parts whose time range contains none of them."""
        manifest = self.pinned().manifest
        iso_times = [time.isoformat() for time in times]
        parts = [
            part
            for part in manifest.parts
            if any(part.span[0] <= ts <= part.span[1] for ts in iso_times)
        ]
        time_column = self.spec.time_column
        time_type = self.spec.columns[self.spec.time_column]
        df = replace(self, manifest=replace(manifest, parts=parts)).read(times)
        return df.filter(
            col(time_column).isin([lit(ts).cast(time_type) for ts in iso_times])
        )

    def appended(self) -> DataFrame:
        """Return all rows appended since the table was cloned or last overwritten."""
        return self._visible(
            self._scan([part for part in self.pinned().manifest.parts if part.appended])
        )

    def indexed(self) -> DataFrame:
        """Return the distinct ``indexed_column`` values, reading only the index if the last write was an append."""
        table = self.pinned()
        column = self.spec.indexed_column
        parts = table.manifest.parts
        if not parts or not parts[-1].indexed:
            return table.read().select(column).distinct()
        reader = self.spark.read.schema(f"`{column}` {self.spec.columns[column]}")
        return reader.parquet(filesystem.literal(self._index_folder(parts[-1])))

    def append(
        self, rows: DataFrame, order: Sequence[str] = (), once: str = ""
    ) -> WriteResult:
        """Append rows. If the table has an id column, assign ids above the current maximum, increasing in ``order``.

        ``once`` is an idempotency key: an append that repeats the previous key, such as a replayed batch, is ignored.
        """
        table = self.pinned()
        manifest = table.manifest
        part, last_id = table._write(table._numbered(rows, order))
        if not part.rows or (once and once == manifest.last_label):
            return self._written([])
        part = replace(part, appended=True, indexed=bool(self.spec.indexed_column))
        if part.indexed:
            index_df = table.indexed().union(rows.select(self.spec.indexed_column))
            index_df.distinct().write.parquet(self._index_folder(part))
        table = table._commit(
            parts=[*manifest.parts, part],
            last_id=last_id,
            last_label=once or manifest.last_label,
        )
        if not part.indexed:
            table._merge_small_parts()
        return self._written([part])

    def append_new_keys(
        self, rows: DataFrame, order: Sequence[str] = ()
    ) -> WriteResult:
        """Append rows with unique keys that are absent from this ``pinned`` snapshot, tolerating concurrent appends.

        A load that restarted on every conflict could be starved by a stream. Instead, the written files are kept
        and deduplicated only against the concurrently appended rows, which take precedence on matching keys.
        """
        if self.manifest is None or self.spec.indexed_column:
            raise ValueError(
                "look the keys up in a pinned table without an index, and append through the same one"
            )
        part, last_id = self._write(self._numbered(rows, order))
        if not part.rows:
            return self._written([])
        parts = [replace(part, appended=True)]
        try:
            table = self._commit(parts=[*self.manifest.parts, *parts], last_id=last_id)
        except ConcurrentWriteError:
            table, parts = self._catch_up(self._with_reserved_ids(parts[0], last_id))
        table._merge_small_parts()
        return self._written(parts)

    def insert_absent(
        self, rows: DataFrame, key_filter: Column | None = None
    ) -> WriteResult:
        """Insert the rows whose key is not yet in the table. ``rows`` must be unique by key.

        ``key_filter`` is a predicate on the key that all of ``rows`` satisfy. It prunes the scan of existing rows.
        """
        table = self.pinned()
        existing_df = (
            table.read() if key_filter is None else table.read().filter(key_filter)
        )
        return table.append(anti_join(rows, existing_df, self.spec.key))

    def replace(self, rows: DataFrame) -> WriteResult:
        """Overwrite the whole table with ``rows``."""
        table = self.pinned()
        part, _ = table._write(self._arranged(rows, whole_months=True))
        table._commit(parts=[part], replaced_all=True, last_id=None)
        return self._written([part])

    def replace_months(
        self, rows: DataFrame, beside_appends: bool = False
    ) -> WriteResult:
        """Overwrite the month partitions of this ``pinned`` snapshot that appear in ``rows``.

        Only writes to the same months conflict. Set ``beside_appends`` if each row was updated independently of the
        others: concurrently appended rows are then preserved, so a stream cannot starve the job.
        """
        if self.manifest is None:
            raise ValueError(
                "read the months through a pinned table, and replace them through the same one"
            )
        part, _ = self._write(self._arranged(rows, whole_months=True))
        if part.rows:
            self.manifest.commit_months(self.spark, self.path, part, beside_appends)
        return self._written([part])

    def upsert(
        self, rows: DataFrame, months: Collection[date] | None = None
    ) -> WriteResult:
        """Upsert ``rows``, which must be unique by key.

        For a ``newest_wins`` table this is a plain append. Otherwise, if ``months`` is given, it must cover all
        of ``rows``, and only those partitions are rewritten.
        """
        if self.spec.newest_wins:
            return self.append(rows)
        table = self.pinned()
        union_df = union_all(
            [
                rows.withColumn("_age", lit(0)),
                table.read(months).withColumn("_age", lit(1)),
            ]
        )
        merged_df = keep_first(union_df, self.spec.key, ["_age"])
        return (
            table.replace_months(merged_df)
            if self.spec.time_column
            else table.replace(merged_df)
        )

    def compact(self) -> WriteResult:
        """Rewrite the table into a single directory. Older directories and the origin are no longer read afterwards."""
        table = self.pinned()
        return table.replace(table.read())

    def live_folders(self) -> list[str]:
        """Return the directories in the manifest, oldest first. Any others are superseded or uncommitted."""
        return [
            f"{self.path}/write={part.name}" for part in self.pinned().manifest.parts
        ]

    @property
    def _folders(self) -> tuple[str, ...]:
        return ("year", "month") if self.spec.time_column else ()

    @property
    def _folder_values(self) -> list[str]:
        return [
            f"{unit}(`{self.spec.time_column}`) as {unit}" for unit in self._folders
        ]

    def _index_folder(self, part: Part) -> str:
        return f"{self.path}/_index/{part.name}"

    def _arranged(
        self, rows: DataFrame, order: Sequence[str] = (), whole_months: bool = False
    ) -> DataFrame:
        """Repartition rows for writing, so that small months are coalesced and large ones are split.

        With ``whole_months``, a clustered table is range-partitioned by key so its files' key ranges do not overlap.
        """
        rows = rows.selectExpr("*", *self._folder_values)
        if order:
            return rows.orderBy(*order)
        if whole_months and self.spec.clustered:
            return rows.repartitionByRange(
                *self._folders, *self.spec.key, *filter(None, [self.spec.id_column])
            )
        return rows.hint("rebalance", *self._folders) if self._folders else rows

    def _numbered(self, rows: DataFrame, order: Sequence[str]) -> DataFrame:
        rows = self._arranged(rows, order)
        id_col = self.spec.id_column
        return (
            rows.withColumn(
                id_col, monotonically_increasing_id() + (self._last_id() + 1)
            )
            if id_col
            else rows
        )

    def _write(self, rows: DataFrame) -> tuple[Part, int | None]:
        """Write an uncommitted part and return it with its maximum id. Part names sort in version order."""
        name = f"{self.manifest.version + 1:010d}-{uuid.uuid4().hex[:12]}"
        observation = Observation()
        metric_exprs = ["count(*) as rows"]
        if time_column := self.spec.time_column:
            metric_exprs += ["collect_set(year * 100 + month) as months"]
            metric_exprs += [
                f"string({agg}(`{time_column}`)) as {agg}" for agg in ("min", "max")
            ]
        if self.spec.id_column:
            metric_exprs += [f"max(`{self.spec.id_column}`) as last_id"]
        cast_exprs = [
            f"cast(`{column}` as {dtype}) as `{column}`"
            for column, dtype in self.spec.columns.items()
        ]
        observed_df = rows.selectExpr(*cast_exprs, *self._folders).observe(
            observation, *map(expr, metric_exprs)
        )
        if self.spec.clustered:
            observed_df = observed_df.sortWithinPartitions(
                *self._folders, *self.spec.key
            )
        part_path = f"{self.path}/write={name}"
        observed_df.write.save(
            part_path,
            self.spec.file_format,
            partitionBy=self._folders,
            **self.spec.file_options,
        )
        metrics = observation.get
        time_range = [
            (metrics.get(agg) or "").replace(" ", "T") for agg in ("min", "max")
        ]
        return Part(
            name, metrics["rows"], sorted(metrics.get("months", ())), time_range
        ), metrics.get("last_id")

    def _newest(self) -> Table:
        return replace(self, manifest=None).pinned()

    def _commit(self, **changes) -> Table:
        return replace(
            self, manifest=self.manifest.commit(self.spark, self.path, **changes)
        )

    def _with_reserved_ids(self, part: Part, last_id: int | None) -> Part:
        """Copy the part to a reserved id range, without a shuffle, because a concurrent append used the same ids."""
        if not (id_col := self.spec.id_column):
            return part
        table = self._reserve_ids(last_id - self._last_id())
        id_offset = table.manifest.last_id - last_id
        new_part, _ = table._write(
            self._scan([part]).withColumn(id_col, col(id_col) + id_offset)
        )
        return replace(new_part, appended=True)

    def _reserve_ids(self, count: int) -> Table:
        while True:
            with suppress(ConcurrentWriteError):
                table = self._newest()
                return table._commit(last_id=table._last_id() + count)

    def _catch_up(self, part: Part) -> tuple[Table, list[Part]]:
        """Rebase the part onto concurrent appends and commit. Each retry checks only appends since the last attempt."""
        table, parts = self, [part]
        while True:
            previous_manifest, table = table.manifest, table._newest()
            new_parts = table.manifest.appended_since(previous_manifest)
            parts = [
                deduped
                for p in parts
                for deduped in table._without_keys_of(p, new_parts)
                if deduped.rows
            ]
            with suppress(ConcurrentWriteError):
                return (
                    table._commit(parts=[*table.manifest.parts, *parts])
                    if parts
                    else table
                ), parts

    def _without_keys_of(self, part: Part, other_parts: Sequence[Part]) -> list[Part]:
        """Anti-join ``part`` with ``other_parts``. Only shared months are read, and rewritten only on a key match."""
        other_parts = [other.within(part.months) for other in other_parts]
        shared_months = {month for other in other_parts for month in other.months}
        if not (shared_months if self._folders else other_parts):
            return [part]
        existing_keys = Lookup.of(
            self._scan(other_parts).select(*self.spec.key).distinct(), *self.spec.key
        )
        overlap_df = self._scan([part.within(shared_months)])
        if not (
            duplicate_count := existing_keys.join(overlap_df, None, "left_semi").count()
        ):
            return [part]
        deduped, _ = self._write(existing_keys.join(overlap_df, None, "left_anti"))
        unchanged = replace(
            part.within(set(part.months) - shared_months),
            rows=part.rows - duplicate_count - deduped.rows,
        )
        return [unchanged, replace(deduped, appended=True)]

    def _merge_small_parts(self) -> None:
        """Compact small parts. This changes no data, so on a commit conflict it is deferred to the next append."""
        if small_parts := self.manifest.parts_to_merge():
            df = self._visible(self._scan(small_parts))
            time_column = self.spec.time_column
            df = self._arranged(df) if time_column else df.hint("rebalance")
            sort_by_time = time_column and not self.spec.clustered
            merged_part, _ = self._write(
                df.sortWithinPartitions(*self._folders, time_column)
                if sort_by_time
                else df
            )
            with suppress(ConcurrentWriteError):
                self._commit(
                    parts=[
                        *self.manifest.parts[: -len(small_parts)],
                        replace(merged_part, appended=True),
                    ]
                )

    def _scan(self, parts: Collection[Part]) -> DataFrame:
        columns = {
            **self.spec.columns,
            "write": "string",
            **dict.fromkeys(self._folders, "int"),
        }
        root = filesystem.literal(self.path)
        if self._folders:
            partitions = (
                (part.name, *divmod(month, 100))
                for part in parts
                for month in part.months
            )
            paths = [
                f"{root}/write={name}/year={year}/month={month}"
                for name, year, month in partitions
            ]
        else:
            paths = [f"{root}/write={part.name}" for part in parts]
        if not paths:
            return empty_dataframe(self.spark, columns)
        schema = ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())
        reader = self.spark.read.options(basePath=self.path, **self.spec.file_options)
        return reader.load(paths, self.spec.file_format, schema)

    def _with_origin(self, rows: DataFrame, manifest: Manifest) -> DataFrame:
        if self.origin is None or manifest.replaced_all:
            return rows
        origin_df = self.origin.selectExpr("*", "'' as write", *self._folder_values)
        if manifest.replaced_months:
            origin_df = origin_df.filter(
                ~expr("year * 100 + month").isin(manifest.replaced_months)
            )
        return union_all([rows, origin_df])

    def _visible(self, rows: DataFrame) -> DataFrame:
        if self.spec.newest_wins:
            latest_record = max_by(struct(*self.spec.columns), "write")
            return (
                rows.groupBy(*self.spec.key)
                .agg(latest_record.alias("_newest"))
                .select("_newest.*")
            )
        return rows.drop("write", *self._folders)

    def _written(self, parts: list[Part]) -> WriteResult:
        return WriteResult(
            sum(part.rows for part in parts),
            self._scan(parts).drop("write", *self._folders),
        )

    def _within(self, months: Collection[date]) -> str:
        """Build a SQL month filter. It prunes this table's partitions and pushes a time range down to the origin."""
        if not months:
            return "false"
        time_column = self.spec.time_column
        time_type = self.spec.columns[self.spec.time_column]
        return f"""
            year * 100 + month in ({", ".join(map(str, sorted(set(map(_to_month_key, months)))))})
            and `{time_column}` >= cast(trunc(date '{min(months)}', 'month') as {time_type})
            and `{time_column}` < cast(last_day(date '{max(months)}') + 1 as {time_type})"""

    def _last_id(self) -> int:
        if self.manifest.last_id is not None:
            return self.manifest.last_id
        return self.read().agg(F.max(self.spec.id_column)).first()[0] or 0


def _to_month_key(day: date) -> int:
    return day.year * 100 + day.month
