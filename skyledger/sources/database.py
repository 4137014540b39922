"""Read and write relational database tables over JDBC."""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping
from contextlib import closing
from dataclasses import dataclass, field, replace
from datetime import date, timedelta
from itertools import pairwise

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from skyledger.operators.frames import union_all
from skyledger.operators.keys import anti_join
from skyledger.operators.sieves import compute_balanced_ranges
from skyledger.schemas import TableSpec
from skyledger.session import checkpoint_and_measure, new_scratch_path

JDBC_CONF_PREFIX = "spark.skyledger.jdbc."
_DEFAULT_JDBC_OPTIONS = {
    "numPartitions": "8",
    "batchsize": "5000",
    "fetchsize": "5000",
    "preferTimestampNTZ": "true",
}
_TIMESTAMP_TEXT_TYPE = "VARCHAR(26)"

# The minimum and maximum dates of a table's rows, inclusive.
DateRange = tuple[date, date]


@dataclass(frozen=True)
class Database:
    """A relational database accessed through Spark's JDBC data source.

    Attributes:
        options: Spark JDBC options; ``numPartitions`` limits the number of connections.
        key_text_type: the SQL type of string key columns in new tables. Spark's default is a LOB type, which is
            slow to compare and cannot be indexed.
        times_as_text: store local timestamps as ISO strings. JDBC converts timestamps through the JVM's default
            time zone, which shifts some by an hour if that zone observes daylight saving time.
        table_prefix: the prefix added to every table name.
    """

    spark: SparkSession
    options: Mapping[str, str] = field(repr=False)
    key_text_type: str = "VARCHAR(512)"
    times_as_text: bool = False
    table_prefix: str = ""

    @classmethod
    def from_session(cls, spark: SparkSession) -> Database:
        """Take ``url``, ``user``, ``password`` and any other option from ``spark.skyledger.jdbc.*``.

        Times are stored as text unless the JVM's zone has a fixed offset, which keeps timestamps intact.
        """
        conf = spark.conf.getAll
        if f"{JDBC_CONF_PREFIX}url" not in conf:
            raise ValueError(f"set {JDBC_CONF_PREFIX}url to the database to use")
        options = {
            name.removeprefix(JDBC_CONF_PREFIX): conf[name]
            for name in conf
            if name.startswith(JDBC_CONF_PREFIX)
        }
        jvm_zone = spark.sparkContext._jvm.java.time.ZoneId.systemDefault()
        return cls(
            spark, options, times_as_text=not jvm_zone.getRules().isFixedOffset()
        )

    @classmethod
    def for_trial(cls, spark: SparkSession) -> Database:
        """Use the configured database with a unique table prefix, or else a new embedded one in the scratch directory.

        An embedded database is only accessible to the process that opened it, so a cluster needs a configured one.
        """
        db_path = new_scratch_path(spark, "database")
        is_local = re.fullmatch(
            r"local(\[.*\])?", spark.sparkContext.master
        ) and db_path.startswith("file:")
        if spark.conf.get(f"{JDBC_CONF_PREFIX}url", None) or not is_local:
            return replace(
                cls.from_session(spark), table_prefix=f"trial_{uuid.uuid4().hex[:8]}_"
            )
        derby_options = {
            "url": f"jdbc:derby:{db_path.removeprefix('file:')};create=true",
            # More connections only add lock contention. Reads need no locks because they never overlap a write.
            "numPartitions": "2",
            "sessionInitStatement": "SET ISOLATION READ UNCOMMITTED",
        }
        return cls(
            spark, derby_options, key_text_type="VARCHAR(32672)", times_as_text=True
        )

    def read(
        self,
        spec: TableSpec,
        date_range: DateRange | None = None,
        like: DataFrame | None = None,
    ) -> DataFrame:
        """Read the whole table and cast it to its declared schema.

        The read is range-partitioned across connections by ``date_range``, or else by the key distribution of ``like``.
        """
        if date_range:
            return self._read_between(
                spec, [None, *self._borders(date_range)[1:-1], None]
            )
        key_col = col(spec.key[0])
        remaining_df = self._load(spec)
        partitions = []
        # Each partition excludes the earlier ones, so the result is correct under any database collation.
        for boundary, _ in (
            []
            if like is None
            else compute_balanced_ranges(like, spec.key[0], self._connections)[1:]
        ):
            partitions.append(remaining_df.filter(key_col < boundary))
            remaining_df = remaining_df.filter((key_col >= boundary) | key_col.isNull())
        return _cast_to_schema(union_all([*partitions, remaining_df]), spec)

    def insert_absent(
        self, spec: TableSpec, df: DataFrame, date_range: DateRange | None = None
    ) -> int:
        """Create the table if needed, insert the rows with new keys, and return the number inserted.

        ``df`` must have one row per key. If its ``date_range`` is given, only that range of the table is compared.
        Each connection inserts in a single transaction, so an interrupted run is safe to retry.
        """
        self._create_if_absent(spec, df)
        existing_df = (
            self._read_between(spec, self._borders(date_range))
            if date_range
            else self.read(spec, like=df)
        )
        return self._insert_new(spec, df, existing_df)

    def create_with_constraints(self, spec: TableSpec) -> None:
        """Create the table with its primary key, NOT NULL constraints and length limits, unless it already exists."""
        column_defs = (
            f"{self._quoted(name)} {self._column_type(spec, name)}{' NOT NULL' * (name in spec.required)}"
            for name in spec.columns
        )
        table_def = ", ".join(
            [*column_defs, f"PRIMARY KEY ({', '.join(map(self._quoted, spec.key))})"]
        )
        statement = f"CREATE TABLE {self._name(spec)} ({table_def}) {self.options.get('createTableOptions', '')}"
        try:
            self._execute(spec, statement)
        except Py4JJavaError:
            if not self._exists(spec):
                raise

    def read_by_id(
        self, spec: TableSpec, id_range: tuple[int, int] | None = None
    ) -> DataFrame:
        """Read a table keyed by id over parallel connections, optionally limited to an inclusive ``id_range``."""
        id_column = self._quoted(spec.id_column)
        bound_queries = (
            f"(SELECT {agg}({id_column}) AS bound FROM {self._name(spec)}) bounds"
            for agg in ("MIN", "MAX")
        )
        min_id, max_id = id_range or (
            self._load(spec, dbtable=query).first()[0] or 0 for query in bound_queries
        )
        df = self._load(
            spec,
            partitionColumn=spec.id_column,
            lowerBound=str(min_id),
            upperBound=str(max_id),
        )
        return _cast_to_schema(
            df.filter(col(spec.id_column).between(min_id, max_id)), spec
        )

    def insert_absent_ids(self, spec: TableSpec, df: DataFrame) -> int:
        """Like ``insert_absent``, but for an existing table whose primary key is its id column."""
        id_range = tuple(df.agg(F.min(spec.id_column), F.max(spec.id_column)).first())
        return (
            0
            if None in id_range
            else self._insert_new(spec, df, self.read_by_id(spec, id_range))
        )

    def _insert_new(
        self, spec: TableSpec, df: DataFrame, existing_df: DataFrame
    ) -> int:
        # Materialize the new rows first: a task must not scan the table while others hold locks on it.
        new_df, metrics = checkpoint_and_measure(
            anti_join(df, existing_df, spec.key), count=count("*")
        )
        if metrics["count"]:
            self._write(spec, new_df, "append")
        return metrics["count"]

    def _borders(self, date_range: DateRange) -> list[date]:
        """Return boundaries that split ``date_range`` into one partition per connection. The last one is exclusive."""
        start_date, end_date = date_range
        num_partitions = self._connections
        num_days = (end_date - start_date).days + 1
        return sorted(
            {
                start_date + timedelta(num_days * i // num_partitions)
                for i in range(num_partitions + 1)
            }
        )

    def _read_between(
        self, spec: TableSpec, boundaries: list[date | None]
    ) -> DataFrame:
        """Read each half-open range between consecutive boundaries over its own connection. None means unbounded."""
        df = self._load(spec)

        def is_before(day: date) -> Column:
            return col(spec.time_column) < lit(str(day)).cast(
                df.select(spec.time_column).schema[0].dataType
            )

        partitions = (
            df.filter(~is_before(start) if start else "true").filter(
                is_before(end) if end else "true"
            )
            for start, end in pairwise(boundaries)
        )
        return _cast_to_schema(union_all(partitions), spec)

    def _create_if_absent(self, spec: TableSpec, df: DataFrame) -> None:
        """Create the table if it is missing, indexing its time column so a sync reads only the range it compares."""
        try:
            self._write(spec, df.limit(0), "errorifexists")
        except AnalysisException as error:
            if "already exists" not in str(error):
                raise
            return
        if spec.time_column:
            table_name = self._name(spec)
            self._execute(
                spec,
                f"CREATE INDEX {table_name}_by_time ON {table_name} ({self._quoted(spec.time_column)})",
            )

    def _column_type(self, spec: TableSpec, name: str) -> str:
        if spec.columns[name] == "timestamp_ntz" and self.times_as_text:
            return _TIMESTAMP_TEXT_TYPE
        if name not in spec.max_lengths:
            sql = self.spark.sparkContext._jvm.org.apache.spark.sql
            data_type = sql.types.DataType.fromDDL(spec.columns[name])
            return sql.execution.datasources.jdbc.JdbcUtils.getJdbcType(
                data_type, self._dialect
            ).databaseTypeDefinition()
        if not self.options["url"].startswith("jdbc:derby:"):
            return f"VARCHAR({spec.max_lengths[name]})"
        # Derby measures length in UTF-16 code units, and only accepts Spark's null strings in CLOB columns.
        return f"{'VARCHAR' if name in spec.required else 'CLOB'}({2 * spec.max_lengths[name]})"

    def _exists(self, spec: TableSpec) -> bool:
        try:
            self._execute(spec, self._dialect.getTableExistsQuery(self._name(spec)))
        except Py4JJavaError:
            return False
        return True

    def _execute(self, spec: TableSpec, statement: str) -> None:
        jvm = self.spark.sparkContext._jvm
        scala_options = jvm.PythonUtils.toScalaMap(self._options(spec))
        jdbc_options = jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(
            scala_options
        )
        with closing(
            self._dialect.createConnectionFactory(jdbc_options).apply(-1)
        ) as connection:
            connection.createStatement().execute(statement)

    def _quoted(self, name: str) -> str:
        return self._dialect.quoteIdentifier(name)

    @property
    def _connections(self) -> int:
        return int({**_DEFAULT_JDBC_OPTIONS, **self.options}["numPartitions"])

    @property
    def _dialect(self):
        return self.spark.sparkContext._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self.options["url"]
        )

    def _load(self, spec: TableSpec, **options: str) -> DataFrame:
        return self.spark.read.load(format="jdbc", **self._options(spec) | options)

    def _write(self, spec: TableSpec, df: DataFrame, mode: str) -> None:
        cast_columns = [
            name
            for name, dtype in spec.columns.items()
            if self.times_as_text and dtype == "timestamp_ntz"
        ]
        column_types = [
            f"{name} {self.key_text_type}"
            for name in spec.key
            if spec.columns[name] == "string"
        ]
        column_types += [f"{name} {_TIMESTAMP_TEXT_TYPE}" for name in cast_columns]
        options = {
            "createTableColumnTypes": ", ".join(column_types),
            **self._options(spec),
        }
        output_df = df.select(
            *(
                col(name).cast("string") if name in cast_columns else name
                for name in spec.columns
            )
        )
        output_df.write.save(format="jdbc", mode=mode, **options)

    def _options(self, spec: TableSpec) -> dict[str, str]:
        return {**_DEFAULT_JDBC_OPTIONS, **self.options, "dbtable": self._name(spec)}

    def _name(self, spec: TableSpec) -> str:
        return self.table_prefix + spec.name


def _cast_to_schema(df: DataFrame, spec: TableSpec) -> DataFrame:
    return df.select(
        *(col(name).cast(data_type) for name, data_type in spec.columns.items())
    )
