"""Append-only sets: a ledger of names, stored as UTF-8 text with one name per line, and a log of processed rows."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, xxhash64

from skyledger.operators.lookup import Lookup
from skyledger.schemas import TableSpec
from skyledger.session import checkpoint_and_measure
from skyledger.sources import filesystem
from skyledger.sources.table import Table

_TEXT_LEDGER = TableSpec(
    "ledger", {"name": "string"}, key=("name",), file_format="text"
)
_MULTILINE_LEDGER = TableSpec("ledger", {"name": "string"}, key=("name",))
_PROCESSED_HASHES = TableSpec("receipts", {"receipt": "bigint"}, key=("receipt",))


class Ledger:
    """An append-only set of names stored in the directory ``path``, seeded from ``origin`` if given.

    Names are written unescaped. A name with a line break would be read back as two, so it is stored in Parquet instead.
    """

    def __init__(self, spark: SparkSession, path: str, origin: DataFrame | None = None):
        single_line_df, multiline_df = (
            (None, None)
            if origin is None
            else _split_by_line_break(origin.toDF("name"))
        )
        self.lines = Table(spark, path, _TEXT_LEDGER, single_line_df)
        self.set_aside = Table(
            spark, f"{path}_with_line_breaks", _MULTILINE_LEDGER, multiline_df
        )

    def names(self, column: str = "name") -> DataFrame:
        """Return the distinct names in a single column named ``column``."""
        return self.lines.read().union(self.set_aside.read()).toDF(column).distinct()

    def add(self, names: DataFrame) -> int:
        """Insert the new values from a single-column DataFrame and return the number inserted."""
        names, metrics = checkpoint_and_measure(
            names.toDF("name").distinct(), broken=count_if(_has_line_break())
        )
        single_line_df, multiline_df = _split_by_line_break(names)
        multiline_count = (
            self.set_aside.changing(
                lambda table: table.insert_absent(multiline_df)
            ).count
            if metrics["broken"]
            else 0
        )
        return (
            self.lines.changing(lambda table: table.insert_absent(single_line_df)).count
            + multiline_count
        )


@dataclass(frozen=True)
class ProcessedRowLog:
    """A log of the landed rows that a job has processed, keyed by a hash of the ``identity`` columns."""

    spark: SparkSession
    path: str
    identity: tuple[str, ...]

    def with_seen(self, df: DataFrame) -> DataFrame:
        """Add a boolean ``seen`` column that flags the rows already processed."""
        table = self._table.pinned()
        if not table.manifest.parts:
            return df.withColumn("seen", lit(False))
        processed_lookup = Lookup.of(
            table.read().distinct().withColumn("seen", lit(True)), "receipt"
        )
        flagged_df = processed_lookup.join(
            df.withColumn("receipt", xxhash64(*self.identity)), self.identity[0], "left"
        )
        return flagged_df.drop("receipt").fillna(False, "seen")

    def add(self, df: DataFrame) -> None:
        """Mark rows as processed. Call this only after all output derived from them has been written."""
        row_hashes = df.select(xxhash64(*self.identity).alias("receipt")).hint(
            "rebalance"
        )
        self._table.changing(lambda table: table.append(row_hashes))

    @property
    def _table(self) -> Table:
        return Table(self.spark, self.path, _PROCESSED_HASHES)


def read_name_file(spark: SparkSession, path: str) -> DataFrame:
    """Read the distinct lines of a text file or directory as ``name``. Return no rows if the path does not exist."""
    return (
        spark.read.text([path] if filesystem.exists(spark, path) else [])
        .toDF("name")
        .distinct()
    )


def _split_by_line_break(names: DataFrame) -> tuple[DataFrame, DataFrame]:
    return names.filter(~_has_line_break()), names.filter(_has_line_break())


def _has_line_break() -> Column:
    return col("name").rlike("[\r\n]")
