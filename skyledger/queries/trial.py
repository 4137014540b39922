"""Sandbox setup and default settings for built-in queries that run jobs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import SparkSession

from skyledger.session import new_scratch_path
from skyledger.settings import RunSettings
from skyledger.sources.dataset import Dataset, Source
from skyledger.sources.warehouse import Warehouse

# Date-dependent queries accept a third argument that overrides these settings.
DEFAULT_SETTINGS = RunSettings(today=date(2013, 3, 15))


def create_sandbox(spark: SparkSession, source: Source) -> tuple[Dataset, Warehouse]:
    """Return the source dataset and a new scratch warehouse seeded with its tables and ledgers."""
    dataset = Dataset.of(spark, source)
    return dataset, Warehouse(
        spark, new_scratch_path(spark, "warehouse"), origin=dataset
    )
