"""End-to-end CLI tests, from raw input files to queries on the resulting warehouse."""

from __future__ import annotations

import json
from datetime import datetime
from unittest.mock import Mock

import pytest

from skyledger.cli import main
from skyledger.schemas import FINISHED_AREAS, REJECTED_STATIONS, STORED_TABLES
from skyledger.sources.warehouse import Warehouse
from tests.inputs import (
    MARCH,
    candidate,
    daily_page,
    index_page,
    listed,
    node,
    observation,
    poll,
    saved_file,
    search,
)
from tests.support import assert_rows


@pytest.fixture
def options(land, tmp_path) -> list[str]:
    landed = land(
        web_pages=[
            index_page(甲="jia"),
            daily_page("甲", MARCH, ("2013-03-01", "5℃"), ("2013-03-02", "6℃")),
        ],
        current_replies=[
            poll("007", f"2013-03-01T0{hour}:00+08:00") for hour in (8, 9)
        ],
        place_replies=[
            search("乙站", candidate("乙站")),
            search("丙站"),
            search("丁站", candidate("丁站")),
        ],
        name_lists=listed("daily_areas", "甲") + listed("current_areas", "甲"),
    )
    content_by_option = {
        "--area-trees": json.dumps([node("1", "甲省", 1, node("11", "甲市", 2))]),
        "--station-dumps": json.dumps({"甲站": [candidate("甲站")]}),
        "--catalog-csv": "Location_ID,Location_Name_ZH\n007,甲\n",
        "--station-list-csv": "station_name,city_name\n甲,\n乙,\n丙,\n丁,\n戊,甲市\n",
        "--rejected-names": "丁站",
    }
    args = ["--data", landed.root, "--warehouse", str(tmp_path / "warehouse")]
    for option, content in content_by_option.items():
        path = tmp_path / (
            option.strip("-") + (".jsonl" if option == "--station-dumps" else "")
        )
        path.write_text(content, "utf-8")
        args += [option, str(path)]
    month_path = tmp_path / "archive" / "甲" / "2013-3.json"
    month_path.parent.mkdir(parents=True)
    month_path.write_text(
        json.dumps(
            {"observations": [observation(datetime(2013, 3, 1, 8), temp=50)]}, indent=4
        )
    )
    date_args = ["--today", "2013-03-03", "--history-start", "2013-03-01"]
    return [*args, "--archive-folders", str(tmp_path / "archive"), *date_args]


def test_refresh_rerun_after_failure_produces_same_tables(
    spark, options, tmp_path, monkeypatch, capsys
):
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(
            "skyledger.sources.ledger.Ledger.add", Mock(side_effect=OSError("stopped"))
        )
        patch.setattr(
            "skyledger.jobs.hourly.archive_records",
            Mock(side_effect=OSError("stopped")),
        )
        main(["refresh", *options])
    main(["refresh", "--strict", *options])
    assert (
        "current_ingest: weather_hourly has 2 rows, 1 of them new"
        in capsys.readouterr().out
    )

    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    assert [warehouse.table(spec).read().count() for spec in STORED_TABLES] == [
        2,
        2,
        2,
        2,
    ]
    assert_rows(warehouse.ledger(FINISHED_AREAS).names(), [("甲",)])
    assert_rows(warehouse.ledger(REJECTED_STATIONS).names(), [("丙站",)])

    main(["plan-stations", *options])
    assert_rows(
        warehouse.published("requests/station_searches").select(
            "keywords", "city_name"
        ),
        [("戊站", "甲市")],
    )
    main(
        ["query", "daily_missing_days", "--output", str(tmp_path / "missing"), *options]
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / "missing")),
        [("甲", MARCH.replace(day=3), MARCH)],
    )


def test_exports_archive_folders_as_quoted_csv(options, tmp_path):
    main(["refresh", "--job", "area_tree_load", *options])
    main(["archive-to-csv", *options])
    main(["export-converted-csv", "--output", str(tmp_path / "export"), *options])
    header, line = "".join(
        path.read_text("utf-8") for path in (tmp_path / "export").glob("part-*")
    ).splitlines()
    assert header.startswith('"area","code","obs_time","temperature",')
    assert line == '"甲","11","2013-03-01 08:00:00",10,"","","","","","","",0.0,"","0"'


def test_syncs_archive_folder_and_publishes_tables(spark, options, tmp_path, capsys):
    main(["refresh", "--job", "area_tree_load", *options])
    main(["sync-archive-folder", str(tmp_path / "archive"), *options[:4]])
    spark.conf.set(
        "spark.skyledger.jdbc.url", f"jdbc:derby:{tmp_path}/embedded;create=true"
    )
    try:
        main(["publish-database", *options[:4]])
    finally:
        spark.conf.unset("spark.skyledger.jdbc.url")
    assert "weather_hourly: 1 rows inserted, 0 quarantined" in capsys.readouterr().out


def test_onboards_provinces_from_text_file_and_plans_from_slug_output(
    spark, land, tmp_path
):
    tree = [
        node(
            "1",
            "甲省",
            1,
            node("11", "甲市", 2),
            node("12", "乙市", 2),
            node("13", "丙市", 2),
        )
    ]
    landed = land(
        saved_files=[saved_file("area_tree", tree)],
        readings=[{"hanzi": "甲", "reading": "jia"}, {"hanzi": "乙", "reading": "yi"}],
        web_pages=[
            index_page(甲="jia"),
            {"kind": "location", "area_name": "甲", "body": 'class="station-id">(ZA)'},
        ],
        city_catalog=[{"location_id": "007", "location_name_zh": "丙"}],
        name_lists=listed("daily_areas", "乙"),
    )
    (tmp_path / "provinces.txt").write_text("甲省\r\n\n甲省\n", "utf-8-sig")
    slugs_path = str(tmp_path / "slugs")
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    common_args = [
        "--data",
        landed.root,
        "--warehouse",
        warehouse.root,
        "--today",
        "2012-02-10",
    ]
    main(
        [
            "onboard-provinces",
            "--provinces",
            str(tmp_path / "provinces.txt"),
            "--output",
            slugs_path,
            *common_args,
        ]
    )
    assert_rows(
        warehouse.published("reports/onboarded_cities"),
        [
            ("甲", "jia", "ZA:9:CN", None, 2, 14, True),
            ("乙", "yi", None, None, 0, 0, False),
            ("丙", None, None, "007", 0, 0, True),
        ],
    )
    assert_rows(
        warehouse.published("requests/location_pages"), [("乙", "yi", "no_page")]
    )
    assert_rows(warehouse.published("reports/cities_without_slug"), [("丙",)])
    main(["plan-archive", "--city-slugs", slugs_path, *common_args[:-1], "2012-01-10"])
    assert_rows(
        warehouse.published("requests/archive_months").select("city", "file_name"),
        [("甲", "2012-1.json")],
    )


def test_syncs_table_to_configured_database(spark, sample, tmp_path, capsys):
    spark.conf.set(
        "spark.skyledger.jdbc.url", f"jdbc:derby:{tmp_path}/embedded;create=true"
    )
    try:
        for _ in range(2):
            main(
                [
                    "sync-database",
                    "stations",
                    "--data",
                    sample,
                    "--warehouse",
                    str(tmp_path),
                ]
            )
    finally:
        spark.conf.unset("spark.skyledger.jdbc.url")
    station_count = (
        spark.read.parquet(f"{sample}/stations.parquet")
        .select("station_name")
        .distinct()
        .count()
    )
    assert capsys.readouterr().out.splitlines() == [
        f"stations: {count} rows inserted" for count in (station_count, 0)
    ]


@pytest.mark.parametrize(
    ("command", "written"),
    [
        ("plan-daily --mode full", "requests/daily_pages"),
        ("plan-archive --archive-years 2013 2013", "requests/archive_months"),
        ("plan-current", "requests/current_polls"),
        ("store-payloads", "raw_archive"),
        ("quarantine-failures", "quarantine/response_quarantine"),
        ("merge-csv", "weather_hourly"),
        ("archive-to-csv", "hourly_csv"),
        ("export-csv --output {warehouse}/out", "out"),
        ("export-slugs --output {warehouse}/out", "out"),
        ("deduplicate-hourly", "weather_hourly_deduplicated"),
        ("backfill-codes", "weather_hourly"),
        ("extract-daily 2012-02-01 2012-02-29 --output {warehouse}/out", "out"),
        ("screen-daily --threshold 6", "weather_daily_screened"),
        ("compact rejected_stations", "ledgers/rejected_stations"),
        (
            "stream search-outcomes --inbox {data}/place_replies* --files-per-batch 1",
            "monitors/search_outcomes",
        ),
    ],
)
def test_each_command_writes_its_output(spark, sample, tmp_path, command, written):
    args = [token.format(warehouse=tmp_path, data=sample) for token in command.split()]
    main(
        [*args, "--data", sample, "--warehouse", str(tmp_path), "--today", "2013-03-15"]
    )
    assert any(path.stat().st_size for path in (tmp_path / written).rglob("part-*"))
