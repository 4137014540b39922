"""Import the two seed lists used to plan polls and station searches."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from skyledger.operators.lookup import Lookup
from skyledger.operators.numbering import with_row_numbers
from skyledger.schemas import CATALOG_SEED, STATION_SEED
from skyledger.session import checkpoint, run_concurrently
from skyledger.sources.files import STATION_HEADER, read_catalog_records
from skyledger.sources.headed_csv import read_csv_by_header
from skyledger.sources.table import WriteResult
from skyledger.sources.warehouse import Warehouse


class SeedTables(NamedTuple):
    """Write results for the two seed tables."""

    catalog: WriteResult
    stations: WriteResult


def import_seeds(
    catalog_csv: str, station_list_csv: str, warehouse: Warehouse
) -> SeedTables:
    """Overwrite the warehouse's seed tables with the provider's city list and the railway station list.

    Every record is kept, with a ``record_no`` in file order and a ``repeated`` flag for duplicate names. Both
    inputs are fully read before either table is written, so a missing column or a file that is not UTF-8
    leaves both tables unchanged. Plans access the tables through ``Warehouse.seeded``.
    """
    spark = warehouse.spark
    catalog, stations = run_concurrently(
        spark,
        lambda: with_record_numbers(
            read_catalog_records(spark, catalog_csv), "location_name_zh"
        ),
        lambda: with_record_numbers(
            read_csv_by_header(spark, station_list_csv, STATION_HEADER), "station_name"
        ),
    )
    return SeedTables(
        warehouse.table(CATALOG_SEED).replace(catalog),
        warehouse.table(STATION_SEED).replace(stations),
    )


def with_record_numbers(records: DataFrame, name_col: str) -> DataFrame:
    """Add a 1-based ``record_no`` ordered by ``place``, and flag later duplicates of ``name_col`` as ``repeated``."""
    numbered = with_row_numbers(checkpoint(records), "record_no", "place")
    numbered = numbered.withColumn("record_no", col("record_no") + 1)
    name_counts = numbered.groupBy(name_col).agg(
        F.min("record_no").alias("first_no"), count("*").alias("uses")
    )
    joined = Lookup.of(name_counts.filter("uses > 1").drop("uses"), name_col).join(
        numbered, "record_no", "left"
    )
    return joined.withColumn(
        "repeated", (col("record_no") > col("first_no")).eqNullSafe(True)
    ).drop("first_no")
