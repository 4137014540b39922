"""Tests for importing the city catalog and station list from CSV. The input files are synthetic."""

from __future__ import annotations

import csv
import io
import random

import pytest

from skyledger.cli import main
from skyledger.jobs.seeds import import_seeds
from skyledger.schemas import CATALOG_SEED, STATION_SEED
from skyledger.sources.headed_csv import MissingColumnError, read_csv_by_header
from tests.inputs import listed
from tests.support import assert_rows

CATALOG_CSV = "Location_ID,Location_Name_ZH\n007,甲\n"
STATIONS_CSV = "station_name,city_name\n乙,甲市\n"


@pytest.fixture
def folder(tmp_path):
    def write_csv_files(name: str, *contents: str) -> str:
        (tmp_path / name).mkdir()
        for index, content in enumerate(contents):
            (tmp_path / name / f"{index:02d}.csv").write_bytes(content.encode())
        return str(tmp_path / name)

    return write_csv_files


def test_import_preserves_values_across_csv_layouts(folder, warehouse):
    catalog_dir = folder(
        "catalog",
        '\ufeff"Latitude",Other,Location_Name_ZH,Location_ID,Longitude\r\n28.5,x," 甲,""乙""\r\n丙",0071,-1e-3\r\n',
        '\n\nlocation_id,LOCATION_NAME_ZH\n02,𠮷\n\n03,""\n04\n05,𠮷\n06,NA',
        "Location_ID,Location_Name_ZH,Latitude\n07,𠮷 ,north\n",
    )
    stations_dir = folder(
        "stations",
        'city_name,station_name\n,5" 站\n"a\rb",5" 站\n甲,\n乙,\n',
        "station_name,city_name",
    )
    for _ in range(2):
        import_seeds(catalog_dir, stations_dir, warehouse)
    names = ["𠮷", None, None, "𠮷", "NA", "𠮷 "]
    rows_without_coordinates = [
        (row_id, f"0{row_id}", name, None, None, row_id == 5)
        for row_id, name in enumerate(names, 2)
    ]
    assert_rows(
        warehouse.table(CATALOG_SEED).read(),
        [(1, "0071", ' 甲,"乙"\r\n丙', 28.5, -0.001, False), *rows_without_coordinates],
    )
    expected = [
        (1, '5" 站', None, False),
        (2, '5" 站', "a\rb", True),
        (3, None, "甲", False),
        (4, None, "乙", False),
    ]
    assert_rows(warehouse.table(STATION_SEED).read(), expected)


@pytest.mark.parametrize("block_bytes", [3, 200])
def test_handles_split_boundaries_inside_quoted_fields(spark, folder, block_bytes):
    rng = random.Random(block_bytes)
    fields = [
        "",
        "plain",
        'stray " quote',
        '"甲,\n乙"',
        '""""',
        '"\n""\n,""\r\n"',
        '"closed"tail',
        f'"{"x,\n" * 150}"',
    ]
    lines = (
        ",".join(rng.choices(fields, k=2)) + rng.choice(["\n", "\r\n", "\n\n"])
        for _ in range(40)
    )
    text = "\n\r\n\n\nb,a\n" + "".join(lines)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", block_bytes)
    records_df = read_csv_by_header(
        session, folder("blocks", "\ufeff" + text), ["a", "b"]
    )
    expected = [
        (a or None, b or None)
        for b, a in filter(None, csv.reader(io.StringIO(text, newline="")))
    ][1:]
    assert [
        tuple(row)[1:] for row in sorted(records_df.collect())
    ] == expected and records_df.rdd.getNumPartitions() > 1


@pytest.mark.parametrize(
    ("catalog", "stations", "complaint"),
    [
        ([CATALOG_CSV, "Location_ID\n1\n"], [STATIONS_CSV], "Location_Name_ZH"),
        ([CATALOG_CSV], ["station_name\n乙\n"], "city_name"),
        ([CATALOG_CSV], [""], "no header"),
    ],
)
def test_missing_column_fails_before_any_write(
    folder, warehouse, tmp_path, catalog, stations, complaint
):
    with pytest.raises(MissingColumnError, match=complaint):
        import_seeds(
            folder("catalog", *catalog), folder("stations", *stations), warehouse
        )
    assert not (tmp_path / "warehouse").exists()


def test_plan_commands_use_imported_seeds(folder, land, warehouse):
    path_args = [
        "--data",
        land(name_lists=listed("current_areas", "甲")).root,
        "--warehouse",
        warehouse.root,
    ]
    main(
        [
            "import-seeds",
            folder("catalog", CATALOG_CSV, CATALOG_CSV),
            folder("stations", STATIONS_CSV + "乙,丙市\n,丁\n"),
            *path_args,
        ]
    )
    for command in ("plan-current", "plan-stations"):
        main([command, *path_args])
    assert_rows(
        warehouse.published("requests/current_polls").select("location_id"), [("007",)]
    )
    assert_rows(
        warehouse.published("requests/station_searches").select(
            "keywords", "city_name"
        ),
        [("乙站", "甲市")],
    )
