"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from collections.abc import Callable
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from skyledger.session import build_session
from skyledger.sources.dataset import Dataset
from skyledger.sources.warehouse import Warehouse
from tests.inputs import arrow_table, write_tables
from tests.support import shuffled_joins


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    temp_dir = tmp_path_factory.getbasetemp()
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"-Duser.timezone=UTC -Dderby.stream.error.file={temp_dir / 'derby.log'}",
            # Use a time zone with DST, far from the data's, to catch results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample() -> str:
    """The folder of the sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture
def frame(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a factory that builds a DataFrame from a DDL schema and row tuples."""
    return lambda schema, rows: spark.createDataFrame(arrow_table(schema, rows), schema)


@pytest.fixture
def land(spark: SparkSession, tmp_path: Path) -> Callable[..., Dataset]:
    """Return a factory that writes a dataset from row lists keyed by table name. Omitted tables are empty."""
    counter = count()

    def write_dataset(**tables: list[dict]) -> Dataset:
        dataset_dir = tmp_path / f"landed{next(counter)}"
        write_tables(dataset_dir, tables)
        return Dataset(spark, str(dataset_dir))

    return write_dataset


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    """Return a warehouse whose directory does not exist yet."""
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def copy_of(spark: SparkSession, tmp_path: Path) -> Callable[[Dataset], Warehouse]:
    """Return a factory that creates a new warehouse seeded with a dataset's tables and ledgers."""
    counter = count()
    return lambda dataset: Warehouse(
        spark, str(tmp_path / f"copy{next(counter)}"), dataset
    )


@pytest.fixture
def nothing_fits_broadcast(spark: SparkSession):
    with shuffled_joins(spark):
        yield
