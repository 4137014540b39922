"""Streaming versions of the load jobs.

Each micro-batch runs through the batch load, which deduplicates against the target table. Late rows
are therefore always accepted, and a replayed batch appends nothing.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    lit,
    min_by,
    struct,
    timestamp_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from skyledger.feeds.current import OBSERVED_COLUMNS, with_observation
from skyledger.feeds.pages import daily_records
from skyledger.feeds.records import build_failed_response_records
from skyledger.functions.times import to_micros
from skyledger.jobs.hourly import ingest_current, load_archive
from skyledger.jobs.loading import load_records, quarantine
from skyledger.operators.frames import spread, union_all
from skyledger.schemas import (
    ARCHIVE_FILES,
    CURRENT_REPLIES,
    HOURLY_FIELDS,
    WEATHER_DAILY,
    WEB_PAGES,
    TableSpec,
)
from skyledger.session import checkpoint_and_measure
from skyledger.settings import RunSettings
from skyledger.sources.dataset import Dataset
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming.inbox import StreamInput

# How far an observation's local time may be ahead of the poller's, allowing for time zone differences.
MAX_CLOCK_SKEW = timedelta(hours=6)

RECENT_POLLS = TableSpec(
    "recent_polls",
    {
        "location_id": "string",
        "reply_id": "bigint",
        **{name: HOURLY_FIELDS[name] for name in OBSERVED_COLUMNS},
    },
    key=("location_id", "obs_time"),
    time_column="obs_time",
)


def fill_daily(
    source: StreamInput, warehouse: Warehouse, settings: RunSettings
) -> StreamingQuery:
    """Append the missing days from each incoming monthly page, regardless of its area."""
    pages_df = source.read(WEB_PAGES).filter(
        "kind = 'daily' and area_name is not null and month_start is not null"
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        records_df = daily_records(spread(batch_df, "page_id"), settings.today)
        load_records(
            "stream_daily_fill", records_df, WEATHER_DAILY, warehouse, settings
        )

    return source.start(pages_df, process_batch)


def load_archive_files(
    source: StreamInput, warehouse: Warehouse, settings: RunSettings
) -> StreamingQuery:
    """Append the new observations from each incoming archive file."""
    dataset = Dataset(source.spark, source.folder)
    return source.start(
        source.read(ARCHIVE_FILES),
        lambda batch_df, _: load_archive(
            dataset.with_table(ARCHIVE_FILES, batch_df), warehouse, settings
        ),
    )


def ingest_polls(
    source: StreamInput,
    reference_data: Dataset,
    warehouse: Warehouse,
    settings: RunSettings,
) -> StreamingQuery:
    """Append the new observation from each incoming poll. The allowlist and catalog are reloaded for every batch."""
    return source.start(
        source.read(CURRENT_REPLIES),
        lambda batch_df, _: ingest_current(
            reference_data.with_table(CURRENT_REPLIES, batch_df), warehouse, settings
        ),
    )


def deduplicate_recent_polls(
    source: StreamInput, warehouse: Warehouse, watermark_delay: str = "1 day"
) -> StreamingQuery:
    """Deduplicate each location's valid observations with bounded state and append them to ``RECENT_POLLS``.

    There is no lookup against the table, so batch cost is independent of its size. The trade-off is that an
    observation more than ``watermark_delay`` behind the latest one from earlier batches is dropped, even if
    it is not a duplicate. Within a batch, the row with the lowest reply id is kept. Failed responses are
    quarantined, as are observations so far ahead of their fetch time that the watermark would expire all others.
    """
    future_time_failure = when(
        col("obs_time") > col("fetched_at") + lit(MAX_CLOCK_SKEW), "future_obs_time"
    )
    responses_df = with_observation(source.read(CURRENT_REPLIES, stateful=True))
    responses_df = responses_df.withColumn(
        "failure", coalesce("failure", future_time_failure)
    )
    valid_df = responses_df.filter(col("failure").isNull())
    # Watermarks require a time zone-aware timestamp. In a stream, current_timestamp() is the batch timestamp.
    event_time = timestamp_micros(to_micros(col("obs_time")))
    observations_df = (
        valid_df.withColumns({"clock": event_time, "batch": current_timestamp()})
        .withWatermark("clock", watermark_delay)
        .groupBy("location_id", "clock")
        .agg(
            min_by(struct("reply_id", *OBSERVED_COLUMNS), "reply_id").alias("first"),
            (F.min("batch") == F.max("batch")).alias("is_new"),
        )
    )
    new_df = observations_df.filter("is_new").select("location_id", "first.*")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        df, rejected_id_range = checkpoint_and_measure(
            batch_df, first=F.min("record_id"), last=F.max("record_id")
        )
        if rejected_id_range["first"] is not None:
            quarantine(
                "stream_recent_polls",
                df,
                warehouse,
                col("record_id").between(
                    rejected_id_range["first"], rejected_id_range["last"]
                ),
            )
        warehouse.table(RECENT_POLLS).append(
            df.filter(col("reason").isNull()), once=f"batch{batch_id}"
        )

    return source.start(
        union_all(
            [new_df, build_failed_response_records(responses_df, CURRENT_REPLIES)]
        ),
        process_batch,
    )
