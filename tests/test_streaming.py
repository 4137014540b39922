"""Test streaming restarts, batch replays and late-arriving data. Malformed response bodies are synthetic."""

from __future__ import annotations

import os
from datetime import date, datetime
from itertools import count
from pathlib import Path

import pytest

from skyledger.schemas import (
    ARCHIVE_FILES,
    CURRENT_REPLIES,
    PLACE_REPLIES,
    WEATHER_DAILY,
    WEATHER_HOURLY,
    WEB_PAGES,
)
from skyledger.streaming import loads, monitors
from skyledger.streaming.delivery_log import DeliveryLog
from skyledger.streaming.inbox import StreamInput, split_into_deliveries
from tests.inputs import (
    FEBRUARY,
    MARCH,
    SETTINGS,
    archive_file,
    candidate,
    city,
    daily_page,
    listed,
    observation,
    poll,
    search,
    write_table,
)
from tests.support import assert_rows


@pytest.fixture(params=[False, True], ids=["listed", "logged"])
def feed(request, spark, tmp_path):
    """Return a helper that writes each batch to an input file and runs the streaming query after each write.

    Every file after the first gets a backdated modification time. The last micro-batch is then
    replayed by deleting its checkpoint commit, simulating crash recovery.
    """
    stream_input = StreamInput(
        spark, str(tmp_path / "inbox"), str(tmp_path / "progress"), logged=request.param
    )
    file_counter = count()

    def run_batches(start_query, table_spec, *batches: list[dict]) -> None:
        for rows in batches:
            write_table(
                path := Path(stream_input.folder, f"{next(file_counter)}.parquet"),
                table_spec,
                rows,
            )
            if path.stem != "0":
                os.utime(path, (1, 1))
            if stream_input.logged:
                DeliveryLog(spark, stream_input.folder).announce(path.name)
            start_query(stream_input).awaitTermination()
        last_batch_id = max(
            int(path.name)
            for path in Path(stream_input.progress, "commits").glob("[0-9]*")
        )
        for filename in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            Path(stream_input.progress, "commits", filename).unlink()
        replay_query = start_query(stream_input)
        replay_query.awaitTermination()
        assert replay_query.recentProgress[0]["batchId"] == last_batch_id

    return run_batches


def _at(hour: int, minute: int = 0) -> datetime:
    return datetime(2013, 3, 10, hour, minute)


def _failed_poll(reply_id: int, fetched_at: datetime, location_id: str = "a") -> dict:
    return {
        "reply_id": reply_id,
        "location_id": location_id,
        "status": None,
        "fetched_at": fetched_at,
    }


def test_split_into_deliveries_preserves_all_rows_in_id_order(frame):
    df = frame("id bigint", [(-(2**63),), (-1,), (0,), (0,), (2**63 - 1,)])
    ids_by_delivery = [
        [row.id for row in delivery_df.collect()]
        for delivery_df in split_into_deliveries(df, "id", 2)
    ]
    assert ids_by_delivery == [[-(2**63), -1], [0, 0, 2**63 - 1]]


def test_daily_load_inserts_missing_days_without_updating_existing_rows(
    feed, warehouse
):
    first_batch = [daily_page("甲", MARCH, ("2013-03-01", "1℃"))]
    second_batch = [
        daily_page(
            "甲", MARCH, ("2013-03-01", "9℃"), ("2013-03-02", "2℃"), ("?",), page_id=2
        )
    ]
    feed(
        lambda stream_input: loads.fill_daily(stream_input, warehouse, SETTINGS),
        WEB_PAGES,
        first_batch,
        second_batch,
    )
    assert_rows(
        warehouse.table(WEATHER_DAILY).read().select("wdate", "max_temp"),
        [(MARCH, 1), (date(2013, 3, 2), 2)],
    )
    assert_rows(warehouse.quarantined().select("reason"), [("bad_date",)])


def test_archive_load_ingests_new_months_for_existing_city(feed, land, copy_of):
    warehouse = copy_of(land(areas=[city("01", "甲市")]))
    february_obs_time = datetime(2013, 2, 1)
    first_batch = [archive_file("甲", MARCH, observation(_at(2), temp=50))]
    second_batch = [
        archive_file(
            "甲",
            FEBRUARY,
            observation(_at(2), temp=90),
            observation(february_obs_time, temp=32),
            file_id=2,
        )
    ]
    feed(
        lambda stream_input: loads.load_archive_files(
            stream_input, warehouse, SETTINGS
        ),
        ARCHIVE_FILES,
        first_batch,
        second_batch,
    )
    assert_rows(
        warehouse.table(WEATHER_HOURLY).read().select("obs_time", "temperature"),
        [(_at(2), 10), (february_obs_time, 0)],
    )


FIRST_POLLS = [
    poll("a", "2013-03-10T02:30+08:00", {"temp": "2"}, reply_id=2),
    poll("a", "2013-03-10T02:30+08:00", {"temp": "1"}, reply_id=1),
]
LATER_POLLS = [
    poll("a", "2013-03-10T02:30+08:00", {"temp": "3"}, reply_id=3),
    poll("a", "2013-03-09T12:00+08:00", {"temp": "4"}, reply_id=4),
    poll("a", "2013-02-14T00:00+08:00", {"temp": "5"}, reply_id=5),
    poll("a", "never", reply_id=6),
]


def test_poll_ingestion_accepts_arbitrarily_late_data(feed, land, warehouse):
    lookup_tables = land(
        city_catalog=[{"location_id": "a", "location_name_zh": "甲"}],
        name_lists=listed("current_areas", "甲"),
    )
    feed(
        lambda stream_input: loads.ingest_polls(
            stream_input, lookup_tables, warehouse, SETTINGS
        ),
        CURRENT_REPLIES,
        FIRST_POLLS,
        LATER_POLLS,
    )
    assert_rows(
        warehouse.table(WEATHER_HOURLY).read().select("temperature"), [(1,), (4,), (5,)]
    )
    assert_rows(warehouse.quarantined().select("reason"), [("bad_obs_time",)])


def test_poll_deduplication_drops_late_rows_only_if_older_than_watermark(
    feed, warehouse
):
    first_batch = [*FIRST_POLLS, poll("a", "2031-01-01T00:00+08:00", reply_id=0)]
    feed(
        lambda stream_input: loads.deduplicate_recent_polls(stream_input, warehouse),
        CURRENT_REPLIES,
        first_batch,
        LATER_POLLS,
    )
    assert_rows(
        warehouse.table(loads.RECENT_POLLS).read().select("temperature"), [(1,), (4,)]
    )
    assert_rows(
        warehouse.quarantined().select("record_id", "reason"),
        [(0, "future_obs_time"), (6, "bad_obs_time")],
    )


def test_late_older_row_does_not_overwrite_latest_conditions(feed, warehouse):
    first_batch = [
        {"id": 5, "area": "甲", "obs_time": _at(2)},
        {"id": 6, "area": "乙", "obs_time": _at(2)},
    ]
    first_batch.append({"id": 7, "area": "丙", "obs_time": _at(2)})
    second_batch = [
        {"id": 8, "area": "甲", "obs_time": _at(1), "temperature": 9},
        {"id": 1, "area": "乙", "obs_time": _at(2)},
    ]
    feed(
        lambda stream_input: monitors.track_latest_conditions(stream_input, warehouse),
        WEATHER_HOURLY,
        first_batch,
        second_batch,
    )
    latest_df = (
        warehouse.table(monitors.LATEST_CONDITIONS)
        .read()
        .select("area", "id", "temperature")
    )
    assert_rows(latest_df, [("甲", 5, None), ("乙", 1, None), ("丙", 7, None)])


def test_running_query_processes_appends_to_source_table(
    spark, land, warehouse, tmp_path
):
    hourly_table = warehouse.table(WEATHER_HOURLY)
    latest_table = warehouse.table(monitors.LATEST_CONDITIONS)
    Path(hourly_table.path).mkdir(parents=True)
    stream_input = StreamInput(
        spark, hourly_table.path, str(tmp_path / "progress"), interval="1 second"
    )
    query = monitors.track_latest_conditions(stream_input, warehouse)
    try:
        for obs_time in (datetime(2013, 2, 1), _at(2)):
            hourly_table.append(
                land(weather_hourly=[{"area": "甲", "obs_time": obs_time}]).table(
                    WEATHER_HOURLY
                )
            )
            query.processAllAvailable()
            assert_rows(
                latest_table.read().select("area", "obs_time"), [("甲", obs_time)]
            )
    finally:
        query.stop()


def test_search_outcome_uses_lowest_conclusive_reply_id_regardless_of_arrival_order(
    feed, warehouse
):
    first_batch = [search("甲站", reply_id=5), search("乙站", status=500, reply_id=6)]
    second_batch = [
        search("甲站", candidate("甲站(东)", "150202"), reply_id=2),
        search("甲站", body="{", reply_id=1),
    ]
    feed(
        lambda stream_input: monitors.track_search_outcomes(stream_input, warehouse),
        PLACE_REPLIES,
        first_batch,
        second_batch,
    )
    expected = [
        ("甲站", 3, 1, 2, "picked", "甲站(东)"),
        ("乙站", 1, 1, None, "retry", None),
    ]
    assert_rows(warehouse.table(monitors.SEARCH_OUTCOMES).read(), expected)


def test_poll_health_deduplicates_redelivered_replies(feed, warehouse):
    first_batch = [
        poll("a", "", reply_id=1, fetched_at=_at(2)),
        _failed_poll(2, _at(2, 59)),
        _failed_poll(3, _at(3)),
    ]
    second_batch = [
        *first_batch[:2],
        poll("a", "", reply_id=4, fetched_at=_at(2, 5)),
        poll("b", "", reply_id=5, fetched_at=_at(2)),
    ]
    feed(
        lambda stream_input: monitors.track_poll_health(stream_input, warehouse),
        CURRENT_REPLIES,
        first_batch,
        second_batch,
    )
    assert_rows(
        warehouse.table(monitors.POLL_HEALTH).read(),
        [(_at(2), 4, 1, 0.25, 2), (_at(3), 1, 1, 1.0, 0)],
    )


def test_batch_writes_only_affected_summary_rows(spark, feed, warehouse):
    first_batch = [_failed_poll(hour, _at(hour)) for hour in range(6)]
    late_batch = [_failed_poll(9, _at(1, 30))]
    feed(
        lambda stream_input: monitors.track_poll_health(stream_input, warehouse),
        CURRENT_REPLIES,
        first_batch,
        late_batch,
    )
    health_table = warehouse.table(monitors.POLL_HEALTH)
    assert_rows(
        spark.read.parquet(health_table.live_folders()[-1]).select(
            "hour_start", "replies"
        ),
        [(_at(1), 2)],
    )
    assert_rows(
        health_table.read().select("hour_start", "replies"),
        [(_at(hour), 1 + (hour == 1)) for hour in range(6)],
    )


def test_late_failure_merges_adjacent_bursts(feed, warehouse):
    first_batch = [
        _failed_poll(1, _at(1)),
        _failed_poll(2, _at(3)),
        _failed_poll(3, _at(3)),
        _failed_poll(4, _at(4, 30)),
    ]
    second_batch = [
        _failed_poll(5, _at(2)),
        first_batch[0],
        _failed_poll(6, _at(4), "b"),
    ]
    feed(
        lambda stream_input: monitors.track_failures(stream_input, warehouse),
        CURRENT_REPLIES,
        first_batch,
        second_batch,
    )
    assert_rows(
        monitors.find_failure_bursts(warehouse.table(monitors.FAILURE_SLOTS).read()),
        [("a", _at(1), _at(3), 4)],
    )


def test_archive_coverage_deduplicates_observations_and_groups_by_observation_month(
    feed, warehouse
):
    february_end = datetime(2013, 2, 28, 23)
    march_start = datetime(2013, 3, 1)
    march_batch = [
        archive_file("甲", MARCH, observation(march_start), observation(_at(2)), {})
    ]
    february_batch = [
        archive_file(
            "甲",
            FEBRUARY,
            observation(february_end),
            observation(march_start),
            file_id=2,
        )
    ]
    feed(
        lambda stream_input: monitors.track_archive_coverage(
            stream_input, warehouse, SETTINGS
        ),
        ARCHIVE_FILES,
        march_batch,
        february_batch,
    )
    expected = [
        ("甲", FEBRUARY, 1, 1, february_end, february_end, 1),
        ("甲", MARCH, 2, 2, march_start, _at(2), 2),
    ]
    assert_rows(warehouse.table(monitors.ARCHIVE_COVERAGE).read(), expected)
