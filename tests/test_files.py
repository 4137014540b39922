"""Tests for raw file readers and writers. All files, including malformed ones, are synthetic."""

from __future__ import annotations

import csv
import json
from datetime import date, datetime

import pytest
from pyspark.errors import AnalysisException

from skyledger.feeds.area_tree import flatten_trees
from skyledger.sources import files
from tests.inputs import node
from tests.support import assert_rows

HEADER = "area,code,obs_time,{},feels_like,dewpoint,humidity,wind,wind_dir,wind_speed,pressure,precip,weather,source"
LINE = "甲,0012,2013-03-10 02:30:00,9,None,,86,N/A,190,5,29.88,0,Fog,0"


def test_parses_city_and_month_from_archive_paths(spark, tmp_path):
    expected = [
        ("长 沙+1%", date(2012, 2, 1), '{\n"a": 1}'),
        ("𠮷田", date(2012, 10, 1), "{}"),
    ]
    for city, month, body in expected:
        (tmp_path / city).mkdir()
        (tmp_path / city / f"{month.year}-{month.month}.json").write_text(body, "utf-8")
        (tmp_path / city / "notes.txt").write_text("not an archive file")
    rows = files.read_archive_folders(spark, str(tmp_path)).orderBy("file_id").collect()
    assert [(row.city, row.month_start, row.body) for row in rows] == expected


def test_reads_each_saved_file_as_one_row(spark, tmp_path):
    (tmp_path / "tree.json").write_text('[\n{"name": "甲"}\n]', "utf-8-sig")
    df = files.read_saved_files(spark, str(tmp_path), "area_tree")
    assert_rows(df.drop("file_id"), [("area_tree", '[\n{"name": "甲"}\n]')])


def test_file_ids_follow_path_order_regardless_of_root_directory(spark, tmp_path):
    names = [f"{number:02d} 甲" for number in range(40)]
    results = []
    for directory in (tmp_path / "here", tmp_path / "there"):
        directory.mkdir()
        for name in names:
            (directory / name).write_text(name, "utf-8")
        results.append(
            sorted(
                files.read_saved_lines(spark, str(directory), "station_dump").collect()
            )
        )
    assert (
        results[0] == results[1]
        and list({row.file_id: row.body for row in results[0]}.values()) == names
    )


def test_reads_single_line_json_object(spark, tmp_path):
    (tmp_path / "slugs.json").write_text(json.dumps({"长沙": "changsha", "甲": None}))
    assert_rows(
        files.read_json_object(spark, str(tmp_path)),
        [("长沙", "changsha"), ("甲", None)],
    )


def test_jsonl_tree_preserves_order_and_skips_only_malformed_lines(spark, tmp_path):
    lines = [
        json.dumps(node("2", "乙", 1, node("21", "丙", 2))),
        "",
        '{"cut": ',
        json.dumps(node("1", "甲", 1)),
    ]
    (tmp_path / "tree.jsonl").write_text("\n".join(lines))
    nodes_df = flatten_trees(files.read_saved_lines(spark, str(tmp_path), "area_tree"))
    assert [
        row.code for row in nodes_df.orderBy("file_id", "post_order").collect()
    ] == ["21", "2", "1"]


@pytest.mark.parametrize("spelling", ["temperature", "temprature"])
def test_reads_hourly_csv_with_either_header_spelling(spark, tmp_path, spelling):
    (tmp_path / "hours.csv").write_text(
        f"{HEADER.format(spelling)}\r\n\r\n{LINE}\r\n", "utf-8"
    )
    expected_row = (
        "甲",
        "0012",
        datetime(2013, 3, 10, 2, 30),
        9,
        None,
        None,
        86,
        "N/A",
        190,
        5,
        29.88,
        0.0,
        "Fog",
        "0",
    )
    assert_rows(files.read_hourly_csv(spark, str(tmp_path)), [expected_row])
    assert_rows(files.read_hourly_lines(spark, str(tmp_path)).select("line"), [(LINE,)])


def test_resolves_catalog_columns_by_name(spark, tmp_path):
    (tmp_path / "cities.csv").write_text(
        "Latitude,Location_Name_ZH,Other,Location_ID\n28.2,甲,x,0071\n", "utf-8"
    )
    assert_rows(
        files.read_catalog_csv(spark, str(tmp_path)), [("0071", "甲", 28.2, None)]
    )


def test_station_list_preserves_order_across_partitions(spark, tmp_path):
    names = [f"站{number * 7 % 500}" for number in range(500)]
    (tmp_path / "list.csv").write_text(
        "city_name,station_name\n" + "".join(f",{name}\n" for name in names), "utf-8"
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "700")
    entries_df = files.read_station_list_csv(session, str(tmp_path / "list.csv"))
    assert entries_df.rdd.getNumPartitions() > 1
    assert [row.name for row in entries_df.orderBy("entry_id").collect()] == names


def test_quoted_csv_writes_header_to_every_part_file(frame, tmp_path):
    df = frame(
        "text string, n int, x double",
        [('a "b",c', 1, 0.0), (None, None, None), (" 007", -2, 1e-5)],
    )
    lines_df = files.write_quoted_csv(df.repartition(2), str(tmp_path / "out"))
    assert_rows(
        lines_df, [('"a ""b"",c",1,0.0',), ('"","",""',), ('" 007",-2,0.00001',)]
    )
    parts = [
        path.read_text("utf-8").splitlines()
        for path in (tmp_path / "out").glob("part-*")
    ]
    assert sorted(row["text"] for part in parts for row in csv.DictReader(part)) == [
        "",
        " 007",
        'a "b",c',
    ]
    with pytest.raises(AnalysisException, match="already exists"):
        files.write_quoted_csv(df, str(tmp_path / "out"))


@pytest.mark.parametrize(
    "pairs", [{}, {"长沙": "changsha", "𠮷": None, ',"}\n': "{x}"}]
)
def test_writes_key_value_pairs_as_single_json_object(frame, tmp_path, pairs):
    round_trip_df = files.write_json_object(
        frame("city string, slug string", pairs.items()), str(tmp_path / "out")
    )
    (path,) = (tmp_path / "out").glob("part-*")
    assert json.loads(path.read_text("utf-8")) == pairs and "\\u" not in path.read_text(
        "utf-8"
    )
    assert_rows(round_trip_df, pairs.items())
