"""Tests that Python worker memory stays bounded regardless of partition size. Padded pages and files are synthetic."""

from __future__ import annotations

import gc
import tracemalloc
from collections.abc import Iterator

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from skyledger.functions.markup import extract_day_cells
from skyledger.jobs.refresh import refresh
from skyledger.queries import daily
from skyledger.sources.dataset import Dataset
from skyledger.sources.folders import flat_map_rows
from tests.inputs import MARCH, SETTINGS, daily_page, index_page, listed
from tests.support import assert_rows

ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
DAY_CELLS = ("2013-03-01 星期五", "12℃", "3℃", "晴", "东风 2级")
PAGES_PER_CORE = 100


@pytest.fixture(autouse=True)
def no_batch_limit(spark) -> Iterator[None]:
    spark.conf.unset(ARROW_BATCH_BYTES_CONF)
    yield
    spark.conf.unset(ARROW_BATCH_BYTES_CONF)


@pytest.fixture
def bulky(spark, land, monkeypatch) -> Dataset:
    """Return a dataset with 10 MB of pages per core, and patch Arrow UDFs to fail on batches over 6 MB."""

    def size_limited_arrow_udf(func, return_type, original_arrow_udf=arrow_udf):
        def wrapper(pages: pa.Array) -> pa.Array:
            if pages.nbytes > 6_000_000:
                raise MemoryError(f"a batch of {pages.nbytes} bytes")
            return func(pages)

        return original_arrow_udf(wrapper, return_type)

    monkeypatch.setattr(F, "arrow_udf", size_limited_arrow_udf)
    page = daily_page("甲", MARCH, DAY_CELLS)
    page["body"] += " " * 100_000
    pages = [page] * (PAGES_PER_CORE * spark.sparkContext.defaultParallelism)
    return land(
        web_pages=[*pages, index_page(甲="jia")], name_lists=listed("daily_areas", "甲")
    )


def test_page_batch_is_not_materialized_as_python_objects(spark, monkeypatch):
    monkeypatch.setattr(F, "arrow_udf", lambda func, _: lambda _: func)
    parse = extract_day_cells(col("body"))
    peak_bytes = []
    for page_count in (200, 1000):
        pages = pa.array(
            [daily_page("甲", MARCH, *[DAY_CELLS] * 5)["body"].encode()] * page_count
            + [None]
        )
        tracemalloc.start()
        parsed = parse(pages)
        peak_bytes.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
        assert parsed.to_pylist() == [[list(DAY_CELLS)] * 5] * page_count + [[]]
    assert peak_bytes[1] < 2 * peak_bytes[0]
    assert len(parse(pa.array([], pa.binary()))) == 0


def test_refresh_parses_pages_in_small_batches(bulky, warehouse):
    summaries = refresh(
        bulky, warehouse, SETTINGS, ["daily_full_backfill", "daily_incremental_update"]
    )
    assert [summary.appended for summary in summaries] == [1, 0]


def test_backfill_resume_parses_pages_in_small_batches(spark, bulky):
    assert_rows(
        daily.daily_backfill_resume(spark, bulky, SETTINGS), [("甲", 0, 1, "open")]
    )


def test_page_items_are_parsed_in_small_batches(spark, bulky):
    page_ids = range(1, PAGES_PER_CORE * spark.sparkContext.defaultParallelism + 1)
    assert_rows(
        daily.daily_page_items(spark, bulky),
        [(page_id, 1, "甲", MARCH, 12, 3, *DAY_CELLS[3:]) for page_id in page_ids],
    )


def test_fill_report_parses_pages_in_small_batches(spark, bulky):
    march_df = daily.daily_fill_report(spark, bulky, SETTINGS).filter(
        col("month_start") == MARCH
    )
    assert_rows(
        march_df,
        [
            (
                "甲",
                MARCH,
                15,
                PAGES_PER_CORE * spark.sparkContext.defaultParallelism,
                1,
                14,
            )
        ],
    )


def test_flat_map_rows_processes_files_in_small_batches(spark):
    def count_buffered_files(_: dict) -> Iterator[dict]:
        live_batches = (
            obj
            for obj in gc.get_objects()
            if type(obj) is list and obj and type(obj[0]) is dict
        )
        yield {
            "files": max(len(rows) for rows in live_batches if "padded_body" in rows[0])
        }

    files_df = spark.range(40, numPartitions=1).selectExpr(
        f"lpad(string(id), {1 << 20}) as padded_body"
    )
    counts = [
        row.files
        for row in flat_map_rows(files_df, count_buffered_files, "files int").collect()
    ]
    assert len(counts) == 40 and max(counts) <= 5
