"""Tests that keep-first deduplication of a large table runs in bounded tasks. All observations are synthetic."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import count, count_distinct, spark_partition_id

from skyledger.queries import hourly
from skyledger.sources.dataset import Dataset
from tests.support import assert_rows

TASK_ROWS = 50
HOURS = 600
START = datetime(2013, 1, 20)


@pytest.fixture
def observed(spark, land) -> Iterator[Dataset]:
    """Hourly series with one spike, later duplicates of some hours, and heavy key skew on the first hour."""
    readings = [(hour, 40 if hour == 7 else 5, None) for hour in range(HOURS)]
    readings += [(hour, 99, 101) for hour in [*range(20), *[0] * 8 * TASK_ROWS]]
    rows = [
        {
            "area": "甲",
            "obs_time": START + timedelta(hours=hour),
            "temperature": temperature,
            "humidity": humidity,
        }
        for hour, temperature, humidity in readings
    ]
    spark.conf.set("spark.skyledger.rowsPerTask", TASK_ROWS)
    yield land(weather_hourly=rows)
    spark.conf.unset("spark.skyledger.rowsPerTask")


@pytest.fixture
def task_loads(spark, monkeypatch) -> list[tuple[int, int]]:
    """Record the maximum rows and distinct keys per input partition for each groupBy on the observation key."""
    dataframe_cls, loads = type(spark.range(0)), []

    def group_by_spy(df, *key_cols, original_group_by=dataframe_cls.groupBy):
        if "id" in df.columns and [*map(str, key_cols)] == ["area", "obs_time"]:
            by_partition = original_group_by(
                df.withColumn("task", spark_partition_id()), "task"
            )
            sizes = by_partition.agg(
                count("*").alias("rows"), count_distinct(*key_cols).alias("keys")
            ).collect()
            loads.append(
                (
                    max(size["rows"] for size in sizes),
                    max(size["keys"] for size in sizes),
                )
            )
        return original_group_by(df, *key_cols)

    monkeypatch.setattr(dataframe_cls, "groupBy", group_by_spy)
    return loads


def assert_bounded_task_load(loads: list[tuple[int, int]]) -> None:
    """Assert that keys per task are bounded and that duplicates are pre-aggregated before the final groupBy."""
    assert max(key_count for _, key_count in loads) <= 2 * TASK_ROWS
    assert loads[-1][0] <= 2 * TASK_ROWS


def test_deduplication_runs_in_bounded_tasks(spark, observed, task_loads):
    deduplicated_df = hourly.hourly_keep_first(spark, observed).select(
        "id", "obs_time", "humidity"
    )
    assert_rows(
        deduplicated_df,
        [(hour + 1, START + timedelta(hours=hour), None) for hour in range(HOURS)],
    )
    assert_bounded_task_load(task_loads)


def test_quality_flagging_runs_in_bounded_tasks(spark, observed, task_loads):
    flags_df = hourly.hourly_quality_flags(spark, observed)
    assert_rows(flags_df, [(8, "temperature_spike", "甲", START + timedelta(hours=7))])
    assert_bounded_task_load(task_loads)
