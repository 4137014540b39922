"""Access to all job outputs, stored under a single root directory."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators.frames import empty_dataframe, union_all
from skyledger.operators.keys import keep_first
from skyledger.schemas import (
    CATALOG_SEED,
    CITY_CATALOG,
    LEDGERS,
    NAME_LISTS,
    QUARANTINE,
    STATION_SEED,
    STORED_TABLES,
    TableSpec,
)
from skyledger.sources import filesystem
from skyledger.sources.dataset import Dataset
from skyledger.sources.file_catalog import FileCatalog
from skyledger.sources.ledger import Ledger, ProcessedRowLog
from skyledger.sources.table import Table, WriteResult


@dataclass(frozen=True)
class Warehouse:
    """The stored tables, ledgers, quarantine, request tables and reports under ``root``.

    If ``origin`` is set, the warehouse starts as a shallow clone of that dataset's tables and ledgers and
    never writes to it. This supports both migrating existing tables and doing dry runs against them.
    """

    spark: SparkSession
    root: str
    origin: Dataset | None = None

    def table(self, spec: TableSpec) -> Table:
        origin_df = (
            self.origin.table(spec) if self.origin and self.origin.has(spec) else None
        )
        return Table(self.spark, f"{self.root}/{spec.name}", spec, origin_df)

    def ledger(self, name: str) -> Ledger:
        origin_df = (
            self.origin.names(name)
            if self.origin and self.origin.has(NAME_LISTS)
            else None
        )
        return Ledger(self.spark, f"{self.root}/ledgers/{name}", origin_df)

    def receipts(self, job: str, *key_columns: str) -> ProcessedRowLog:
        """Return the log of landed rows that a job has processed, identified by ``key_columns``."""
        return ProcessedRowLog(self.spark, f"{self.root}/receipts/{job}", key_columns)

    def file_catalog(self, name: str) -> FileCatalog:
        """Return the catalog that tracks one type of raw file."""
        return FileCatalog(self.spark, f"{self.root}/files/{name}")

    def quarantine(self, job: str) -> Table:
        """Return a job's quarantine table. Each job has its own, so different jobs can run concurrently."""
        return Table(self.spark, f"{self.root}/{QUARANTINE.name}/{job}", QUARANTINE)

    def quarantined(self) -> DataFrame:
        """Return the rejected records of all jobs, with the job name and rejection reason."""
        jobs = [
            path.rpartition("/")[2]
            for path in filesystem.find(self.spark, self.root, f"{QUARANTINE.name}/*")
        ]
        return union_all(
            [
                empty_dataframe(self.spark, QUARANTINE.columns),
                *(self.quarantine(job).read() for job in jobs),
            ]
        )

    def over(self, dataset: Dataset) -> Dataset:
        """Overlay this warehouse's current tables and ledgers on the landed ``dataset``, for querying."""
        for spec in STORED_TABLES:
            dataset = dataset.with_table(spec, self.table(spec).read())
        for name in LEDGERS:
            dataset = dataset.with_list(name, self.ledger(name).names())
        return dataset

    def seeded(self, dataset: Dataset) -> Dataset:
        """Overlay the imported city catalog and station list, if any, on the landed ``dataset``."""
        catalog = self.table(CATALOG_SEED).pinned()
        stations = self.table(STATION_SEED).pinned()
        if catalog.manifest.parts:
            locations_df = keep_first(
                catalog.read().dropna(subset="location_id"),
                ["location_id"],
                ["record_no"],
            )
            dataset = dataset.with_table(
                CITY_CATALOG, locations_df.select(*CITY_CATALOG.columns)
            )
        if stations.manifest.parts:
            entries_df = stations.read().selectExpr(
                "record_no as entry_id", "station_name as name", "city_name as detail"
            )
            dataset = dataset.with_list(
                "station_list", entries_df.dropna(subset="name")
            )
        return dataset

    def publish(self, name: str, df: DataFrame) -> WriteResult:
        """Write a new version of a request table or report. With concurrent writers, the last to commit wins."""
        target = Table(
            self.spark, f"{self.root}/{name}", TableSpec(name, dict(df.dtypes))
        )
        return target.changing(lambda table: table.replace(df))

    def published(self, name: str) -> DataFrame:
        """Read the latest version of a request table or report."""
        paths = Table(
            self.spark, f"{self.root}/{name}", TableSpec(name, {})
        ).live_folders()
        if not paths:
            raise FileNotFoundError(f"{name} has not been published in {self.root}")
        return self.spark.read.parquet(filesystem.literal(paths[-1]))
