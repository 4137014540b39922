"""Streaming input from a Parquet landing directory, with checkpointing."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from skyledger.schemas import TableSpec
from skyledger.sources import filesystem
from skyledger.streaming.delivery_log import DeliveryLog, DeliverySource

_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
# Without this, a run that starts by replaying a batch from a Python source would stop before reading newer deliveries.
_AVAILABLE_NOW_WRAPPER_CONF = "spark.sql.streaming.triggerAvailableNowWrapper.enabled"


@dataclass(frozen=True)
class StreamInput:
    """The source directory, checkpoint location and trigger settings of a stream.

    Attributes:
        folder: the directory to watch, including its subdirectories.
        progress: the checkpoint location. A stream restarted with the same checkpoint resumes where it stopped.
        interval: the trigger interval, such as ``"1 minute"``. If unset, the stream processes
            all available data and stops.
        files_per_batch: the maximum number of files per micro-batch. Not supported with ``logged``.
        logged: read from the directory's ``DeliveryLog``, whose cost does not grow over time. Otherwise every
            trigger lists the whole directory, which is only suitable if it is cleaned up periodically.
    """

    spark: SparkSession
    folder: str
    progress: str
    interval: str | None = None
    files_per_batch: int | None = None
    logged: bool = False

    def __post_init__(self) -> None:
        if self.logged and self.files_per_batch:
            raise ValueError(
                "a logged inbox takes all announced deliveries in one batch"
            )

    def read(self, spec: TableSpec, stateful: bool = False) -> DataFrame:
        """Return the input as a streaming DataFrame. Set ``stateful`` if it will be aggregated across batches.

        Adaptive query execution cannot coalesce state store partitions, and every batch commits each of them.
        Stateful streams therefore use one shuffle partition per core, unless the session sets the number explicitly.
        """
        session = _clone_session(self.spark)
        if stateful and session.conf.get(_SHUFFLE_PARTITIONS_CONF, None) is None:
            session.conf.set(
                _SHUFFLE_PARTITIONS_CONF, session.sparkContext.defaultParallelism
            )
        if self.logged:
            session.conf.set(_AVAILABLE_NOW_WRAPPER_CONF, True)
            session.dataSource.register(DeliverySource)
            return session.readStream.load(
                filesystem.qualified(session, self.folder),
                DeliverySource.name(),
                spec.ddl,
            )
        # By default, Spark skips files whose modification time is more than a week older than the newest file's.
        reader = session.readStream.schema(spec.ddl).options(
            recursiveFileLookup=True, maxFileAge="100000d"
        )
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(self.folder)

    def start(
        self, df: DataFrame, on_batch: Callable[[DataFrame, int], object]
    ) -> StreamingQuery:
        """Start the query, passing each batch's new or updated rows and id to ``on_batch``, which must be idempotent."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = df.writeStream.outputMode("update").option(
            "checkpointLocation", self.progress
        )
        return writer.trigger(**trigger).foreachBatch(on_batch).start()


def split_into_deliveries(
    df: DataFrame, id_column: str, num_deliveries: int
) -> Iterator[DataFrame]:
    """Split a DataFrame into ``num_deliveries`` contiguous id ranges that together cover all rows."""
    min_id, max_id = df.agg(
        zeroifnull(F.min(id_column)), zeroifnull(F.max(id_column))
    ).first()
    boundaries = [
        min_id + (max_id + 1 - min_id) * i // num_deliveries
        for i in range(num_deliveries + 1)
    ]
    return (
        df.filter(col(id_column).between(start, end - 1))
        for start, end in pairwise(boundaries)
    )


def replay_table(
    df: DataFrame,
    id_column: str,
    source: StreamInput,
    start_query: Callable[[], StreamingQuery],
    num_deliveries: int = 2,
) -> None:
    """Backfill a stream from an existing table, split into ``num_deliveries`` deliveries in id order.

    The query runs to completion once per delivery, resuming from its checkpoint each time.
    """
    for delivery_df in split_into_deliveries(df, id_column, num_deliveries):
        DeliveryLog(source.spark, source.folder).deliver(delivery_df)
        start_query().awaitTermination()


def _clone_session(spark: SparkSession) -> SparkSession:
    """Create a session with the same configuration, which a stream can modify without affecting the caller."""
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for name, value in spark.conf.getAll.items():
        if inherited_conf.get(name) != value:
            session.conf.set(name, value)
    return session
