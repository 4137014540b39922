"""Tests for the physical plan properties that determine whether a query scales."""

from __future__ import annotations

import re

import pytest

from skyledger.queries.catalog import QUERIES


@pytest.fixture
def plan(spark, sample, capsys):
    def explain(name: str) -> str:
        QUERIES[name](spark, sample).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name", ["city_code_match", "daily_area_code_map", "province_climate_rollup"]
)
def test_name_matching_uses_equi_joins_without_python_udfs(plan, name):
    assert not re.search("CartesianProduct|NestedLoop|Python", plan(name))


def test_coverage_prunes_unused_columns(plan):
    assert "ReadSchema: struct<area_name:string,wdate:date>" in plan(
        "daily_month_coverage"
    )


def test_coverage_pushes_down_date_filters(plan):
    pushdown_pattern = r"PushedFilters: .*GreaterThanOrEqual\(wdate,2011-01-01\), LessThan\(wdate,2013-04-01\)"
    assert re.search(pushdown_pattern, plan("daily_month_coverage"))


def test_tree_flattening_avoids_windows_and_sorts(plan):
    assert not re.search("Window|Sort", plan("area_tree_flatten"))


def test_daily_aggregation_uses_two_shuffles(plan):
    assert len(re.findall(r"\(\d+\) Exchange", plan("hourly_to_daily"))) == 2


def test_range_extract_prunes_partitions_and_row_groups(plan):
    plan_text = plan("daily_range_extract")
    assert re.search(r"PartitionFilters: .*201202,201203,201204", plan_text)
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(wdate,2012-02-01\)", plan_text
    )


def test_page_filters_are_pushed_down_and_parser_runs_once(plan):
    plan_text = plan("daily_page_revisions")
    assert "EqualTo(kind,daily)" in plan_text and "LessThan(status,400)" in plan_text
    assert len(re.findall(r"\(\d+\) ArrowEvalPython", plan_text)) == 1


def test_json_is_not_reparsed_in_filters(plan):
    assert not re.search(r"Condition : .*from_json", plan("place_candidates"))


@pytest.mark.parametrize(
    "name", ["hourly_rolling_day", "hourly_regular_series", "hourly_quality_flags"]
)
def test_hourly_queries_avoid_area_only_and_single_partition_shuffles(plan, name):
    assert not re.search(
        r"hashpartitioning\(area#\d+, \d+\)|SinglePartition", plan(name)
    )
