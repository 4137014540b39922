"""Tests that Bloom filters and range predicates keep every match while reducing shuffled and scanned rows."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import DataFrame

from skyledger.analytics.daily_gaps import filter_daily_range
from skyledger.jobs.loading import ValidatedBatch, append_new, prefilter_stored_rows
from skyledger.operators import sieves
from skyledger.operators.frames import empty_dataframe, union_all
from skyledger.operators.sieves import BloomFilter, build_bounds_predicate
from skyledger.schemas import WEATHER_DAILY
from skyledger.sources.table import Table
from tests.inputs import FEBRUARY, JANUARY, SETTINGS
from tests.support import assert_rows, shuffled_joins

AREAS, DAYS = 1000, 59
LAST_DAY = date(2013, 2, 28)


@pytest.fixture(scope="module")
def history(spark) -> DataFrame:
    """Return synthetic daily rows for many areas, in the order that daily loads would insert them."""
    area_expr = f"format_string('区%04d', id % {AREAS})"
    date_expr = f"date '{JANUARY}' + int(id div {AREAS})"
    df = spark.range(AREAS * DAYS).selectExpr(
        "id", f"{area_expr} as area_name", f"{date_expr} as wdate"
    )
    return union_all([empty_dataframe(spark, WEATHER_DAILY.columns), df])


def count_scanned_rows(df: DataFrame) -> int:
    """Execute the query and return the number of rows its Parquet scans read after row group pruning."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().executedPlan().plan()
    scans = [
        leaf
        for i in range(plan.collectLeaves().size())
        if (leaf := plan.collectLeaves().apply(i))
    ]
    return sum(
        scan.metrics().apply("numOutputRows").value()
        for scan in scans
        if "parquet" in scan.nodeName()
    )


@pytest.mark.parametrize(("limit", "strangers"), [(1 << 20, 0.01), (10_000, 0.2)])
def test_bloom_filter_keeps_all_keys_with_few_false_positives_within_size_limit(
    spark, limit, strangers
):
    df = spark.range(100_000).selectExpr(
        "id", "string(id % 300) as name", "int(id div 300) as number"
    )
    keys_df = df.filter("id % 5 = 0").selectExpr("name", "bigint(number) as number")
    with shuffled_joins(spark, limit):
        bloom_filter = BloomFilter.of(keys_df, 20_000)
    filtered_df = bloom_filter.sift(df)
    true_positives, false_positives = filtered_df.selectExpr(
        "count_if(id % 5 = 0)", "count_if(id % 5 > 0)"
    ).first()
    assert (
        true_positives == 20_000
        and false_positives < strangers * 80_000
        and 8 * bloom_filter.words <= limit
    )
    assert (
        filtered_df.columns == df.columns
        and "hashpartitioning" not in filtered_df._jdf.queryExecution().toString()
    )


def test_bloom_filter_is_skipped_when_size_limit_is_too_small(spark):
    with shuffled_joins(spark, 1000):
        assert BloomFilter.of(spark.range(5000), 5000) is None
        assert BloomFilter.of(spark.range(0), 0).sift(spark.range(100)).count() == 0


def test_stored_rows_are_prefiltered_when_batch_is_too_large_to_broadcast(
    spark, history, tmp_path
):
    table = Table(
        spark, str(tmp_path), WEATHER_DAILY, origin=history.filter("id % 7 > 0")
    )
    incoming_df = history.filter("id % 7 = 0 or id % 53 = 0")
    incoming_count = incoming_df.count()
    new_keys = history.filter("id % 7 = 0").select(*WEATHER_DAILY.key).collect()
    batch = ValidatedBatch(
        incoming_df,
        [JANUARY, FEBRUARY],
        incoming_count,
        small=False,
        bad=incoming_df.limit(0),
        quarantined=0,
    )
    with shuffled_joins(spark, 200_000):
        assert (
            1
            <= prefilter_stored_rows(table.read(), batch, WEATHER_DAILY).count()
            / (incoming_count - len(new_keys))
            < 1.5
        )
        assert_rows(
            append_new(batch, table, ["id"], SETTINGS).rows.select(*WEATHER_DAILY.key),
            map(tuple, new_keys),
        )


@pytest.mark.parametrize("write", [Table.append, Table.replace])
def test_extract_of_few_areas_prunes_most_row_groups(
    spark, frame, history, tmp_path, write
):
    small_row_group_options = dict.fromkeys(WEATHER_DAILY.file_options, "500")
    table = Table(
        spark,
        str(tmp_path),
        replace(WEATHER_DAILY, file_options=small_row_group_options),
    )
    write(table, history)
    for names, max_scan_fraction in (
        (["区0500"], 0.04),
        ([f"区{i:04d}" for i in range(0, AREAS, 90)], 0.3),
    ):
        extract_df = filter_daily_range(
            table.read(), frame("area_name string", zip(names)), JANUARY, LAST_DAY
        )
        assert (
            len(names) * DAYS
            == extract_df.count()
            <= count_scanned_rows(extract_df)
            < max_scan_fraction * AREAS * DAYS
        )


def test_bounds_predicate_collapses_many_values_into_ranges(spark, monkeypatch):
    monkeypatch.setattr(sieves, "MOST_VALUES", 10)
    df = spark.range(100_000)
    keys_df = df.filter("id % 2 = 0 and (id < 4000 or id between 50000 and 50050)")
    filtered_df = df.filter(build_bounds_predicate(keys_df, "id"))
    assert (
        keys_df.subtract(filtered_df).isEmpty()
        and filtered_df.filter("id > 50050").isEmpty()
    )
    assert df.filter(build_bounds_predicate(keys_df.limit(0), "id")).isEmpty()
