"""Tests for the station and area load jobs. Malformed inputs are synthetic."""

from __future__ import annotations

from decimal import Decimal

from skyledger.feeds.area_tree import flatten_trees
from skyledger.feeds.city_codes import (
    find_first_containing_area,
    find_alternative_area_matches,
)
from skyledger.jobs import areas, stations
from skyledger.jobs.planning import plan_station_searches
from skyledger.schemas import AREAS, REJECTED_STATIONS
from tests.inputs import SETTINGS, candidate, city, listed, node, saved_file, search
from tests.support import assert_rows

EAST = Decimal("113.250000")
NORTH = Decimal("22.500000")


def test_geocoding_stores_rejects_or_leaves_stations_pending(land, copy_of):
    responses = [
        search("乙站", candidate("甲站", address="from the later entry")),
        search("甲站", body='{"info": "quota"}'),
        search(
            "甲站",
            candidate("地铁", "150600|150200"),
            candidate(
                "甲(东)站(东)",
                "150202",
                location="113.2499995,22.5000004",
                cityname="甲市",
            ),
            candidate("甲站"),
        ),
        search("丙站"),
        search("丙站", candidate("丙站")),
        search("丁站", candidate("丁站", None)),
        search("戊站", candidate("戊站"), status=500),
        search("己站", candidate("己站", location="113.25")),
        search("庚站站", candidate("旧站(北)")),
        search("辛站", candidate("辛站")),
    ]
    name_lists = listed("station_list", *"甲乙丙丁戊己辛旧甲", "庚站") + listed(
        REJECTED_STATIONS, "辛站"
    )
    landed = land(
        place_replies=responses,
        name_lists=name_lists,
        stations=[{"station_name": "旧站"}],
    )
    warehouse = copy_of(landed)

    result = stations.geocode_stations(landed, warehouse, SETTINGS)
    assert_rows(
        result.rows, [("甲站", "", "甲市", "", "", "110101000000", EAST, NORTH, "东")]
    )
    assert stations.geocode_stations(landed, warehouse, SETTINGS).inserted == 0
    assert_rows(
        warehouse.ledger(REJECTED_STATIONS).lines.read(),
        [("辛站",), ("丙站",), ("丁站",)],
    )
    quarantined_df = warehouse.quarantined().select("record_id", "reason")
    assert_rows(
        quarantined_df, [(2, "no_pois"), (7, "http_error"), (8, "bad_location")]
    )
    pending_df = plan_station_searches(landed, warehouse).select("keywords")
    assert_rows(pending_df, [("乙站",), ("戊站",), ("己站",), ("庚站站",)])


def test_load_dumps_selects_exact_railway_type_in_file_order(land, warehouse):
    dump = {
        "z": [candidate("x", "150202"), 7, candidate("a(x)b(y)(x)")],
        "a": [candidate("a(later)b(y)")],
        "wide": [candidate("甲站（东）()", adcode=None)],
        "none": [candidate("x", "150200|150600")],
        "null": None,
        "nameless": [candidate(None)],
    }
    landed = land(
        saved_files=[
            saved_file("station_dump", content)
            for content in (dump, {}, '{"cut": [', "[]")
        ]
    )
    stations_df = stations.load_dumps(landed, warehouse, SETTINGS).rows
    assert_rows(
        stations_df.select("station_name", "remark", "adcode"),
        [("ab(y)", "x", "110101"), ("甲站（东）()", "", "")],
    )
    assert_rows(
        warehouse.quarantined().select("record_id", "position", "reason"),
        [
            (1, 4, "no_railway"),
            (1, 5, "no_railway"),
            (1, 6, "no_name"),
            (3, 0, "bad_json"),
            (4, 0, "bad_json"),
        ],
    )


def test_flattens_deep_and_wide_trees_in_post_order(land):
    depth, tree = 25, []
    for level in range(depth, 0, -1):
        tree = [node(str(level), None, level, *tree)]
    siblings = [node(f"w{i}", "乙", 1, children=None) for i in range(12)]
    landed = land(
        saved_files=[
            saved_file("area_tree", content)
            for content in (tree + siblings, [], tree[0])
        ]
    )
    nodes_df = flatten_trees(landed.saved_files("area_tree")).select(
        "post_order", "code", "depth", "parent_code"
    )
    expected_chain = [
        (depth + 1 - n, str(n), n, str(n - 1) if n > 1 else None)
        for n in range(1, depth + 1)
    ]
    assert_rows(
        nodes_df,
        expected_chain + [(depth + 1 + i, f"w{i}", 1, None) for i in range(12)],
    )


def test_loads_and_exports_slugs_from_tree_with_2000_levels(land, warehouse, tmp_path):
    json_prefix = "".join(
        f'{{"code": "{level}", "name": "甲{level}", "level": 1, "children": ['
        for level in range(2000)
    )
    body = f'[{json_prefix}{"]}" * 2000}, {{"code": "flat", "name": "乙", "level": 1}}]'
    landed = land(
        saved_files=[saved_file("area_tree", body)],
        name_lists=listed("provinces", "甲0"),
    )
    deepest_df = flatten_trees(landed.saved_files("area_tree")).filter("post_order = 1")
    assert_rows(
        deepest_df.select("code", "depth", "parent_code"), [("1999", 2000, "1998")]
    )
    assert areas.load_area_trees(landed, warehouse, SETTINGS).inserted == 2001
    assert_rows(
        areas.export_city_slugs(
            landed, landed.names("provinces"), str(tmp_path / "slugs")
        ),
        [("甲", None)],
    )


def test_inserts_new_areas_in_post_order(land, copy_of):
    unnamed_node = node("12", None, 2, node("121", "乙县", 3, pcode="wrong"))
    tree = [
        node(
            "1",
            "甲省",
            1,
            node("11", "新名市", 2, node("111", "甲县", 3, pcode="11")),
            unnamed_node,
        )
    ]
    files = [
        saved_file("area_tree", content)
        for content in (tree, [node("111", "again", 3)], '[{"code": "9"')
    ]
    landed = land(saved_files=files, areas=[city("11", "旧名市")])
    warehouse = copy_of(landed)
    assert [
        areas.load_area_trees(landed, warehouse, SETTINGS).inserted for _ in range(2)
    ] == [3, 0]
    stored_rows = (
        warehouse.table(AREAS).read().orderBy("id").select("name", "pcode").collect()
    )
    assert stored_rows == [
        ("旧名市", ""),
        ("甲县", "11"),
        ("乙县", "wrong"),
        ("甲省", ""),
    ]
    assert_rows(
        warehouse.quarantined().select("record_id", "reason"),
        [(1, "incomplete_node"), (3, "bad_json")],
    )


def test_county_matches_before_city_unless_ordered_by_level(land, frame):
    areas_df = land(areas=[city("111", "长沙县", level=3), city("11", "长沙市")]).table(
        AREAS
    )
    names_df = frame("name string", [("长沙",), ("长沙",), ("北京",), ("",)])
    assert_rows(
        find_first_containing_area(names_df, "name", areas_df),
        [("长沙", "111", "长沙县", 3)],
    )
    assert_rows(
        find_first_containing_area(names_df, "name", areas_df, ["level"]),
        [("长沙", "11", "长沙市", 2)],
    )
    assert_rows(
        find_alternative_area_matches(names_df, "name", areas_df),
        [("长沙", 2, "11", "长沙市", "111", "长沙县")],
    )


def test_full_name_pinyin_overrides_per_character_pinyin(land, tmp_path):
    names = ["长沙市", "沙长沙市", "𠮷沙𠮷", "未知市", "长沙县", "市", None]
    tree = [
        node("1", "甲省", 1, *(node(None, name, 2) for name in names)),
        node("2", "乙省", 1, node("21", "沙市", 2)),
    ]
    pinyin_by_hanzi = {
        "长": "zhang",
        "沙": "sha",
        "𠮷": "ji",
        "长沙": "changsha",
        "未": "wei",
    }
    landed = land(
        saved_files=[saved_file("area_tree", tree)],
        name_lists=listed("provinces", "甲省"),
        readings=[
            {"hanzi": hanzi, "reading": pinyin}
            for hanzi, pinyin in pinyin_by_hanzi.items()
        ],
    )
    slugs_df = areas.export_city_slugs(
        landed, landed.names("provinces"), str(tmp_path / "slugs")
    )
    assert_rows(
        slugs_df,
        [
            ("长沙", "changsha"),
            ("沙长沙", "shazhangsha"),
            ("𠮷沙", "jisha"),
            ("未知", None),
        ],
    )
