"""Tests for the generic DataFrame operators against brute-force reference implementations."""

from __future__ import annotations

import math
import random
from collections import Counter
from datetime import date, datetime, timedelta
from statistics import mean
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    explode,
    sort_array,
    spark_partition_id,
)

from skyledger.functions.geo import to_point
from skyledger.operators import cover
from skyledger.operators.containment import containment_join
from skyledger.operators.cover import greedy_set_cover
from skyledger.operators.coverage import (
    bitmask_to_dates,
    compute_month_coverage,
    build_month_grid,
)
from skyledger.operators.graph import build_ancestor_chains, connected_components
from skyledger.operators.keys import keep_first
from skyledger.operators.lookup import Lookup
from skyledger.operators.numbering import with_row_numbers
from skyledger.operators.series import compute_rolling_statistics
from skyledger.operators.spatial import find_nearest_sites, cluster_by_proximity
from tests.support import assert_rows, shuffled_joins


def test_keep_first_takes_all_values_from_same_row(frame):
    df = frame(
        "key string, id int, n int, t string",
        [("a", 2, 7, "x"), ("a", 1, None, None), (None, 3, 1, "y")],
    )
    assert_rows(
        keep_first(df, ["key"], ["id"]), [("a", 1, None, None), (None, 3, 1, "y")]
    )
    assert_rows(keep_first(df, ["key"], ["id"], ["n"]), [("a", None), (None, 1)])
    assert_rows(keep_first(df, ["key"], ["id"], []), [("a",), (None,)])


@pytest.mark.usefixtures("nothing_fits_broadcast")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(frame, how):
    fact_df = frame(
        "key string, id int",
        zip(["hot"] * 50 + ["cold", "alone", None, None], range(54), strict=True),
    )
    dim_df = frame(
        "key string, value int",
        [("hot", 1), ("hot", 2), ("cold", 3), ("unused", 4), (None, 5)],
    )
    lookup = Lookup.of(dim_df, "key")
    assert not lookup.small
    assert_rows(
        lookup.join(fact_df, "id", how),
        map(tuple, fact_df.join(dim_df, "key", how).collect()),
    )


@pytest.mark.parametrize(
    "value", ["text", "binary(text)", "array(text)", "struct(binary(text))"]
)
def test_oversized_value_of_any_type_prevents_broadcast(spark, value):
    df = (
        spark.range(2)
        .selectExpr("id", "repeat('x', int(id) * 2000) as text")
        .selectExpr("id", f"{value} as value")
    )
    with shuffled_joins(spark, broadcast_limit=1000):
        assert [
            Lookup.of(df.filter(col("id") == row_id), "id").small for row_id in (0, 1)
        ] == [True, False]


@pytest.mark.parametrize("either_way", [False, True])
def test_containment_join_finds_each_pair_once(frame, either_way):
    rng = random.Random(1)
    short_names = {
        "".join(rng.choices("ab𠮷%", k=rng.randint(0, 5))) for _ in range(80)
    }
    names = sorted(
        short_names | {"a" * 31, "a" * 32, "a" * 31 + "b", "b" + "a" * 40 + "b"}
    )
    left_df, right_df = (
        frame(f"{column} string", [(name,) for name in names])
        for column in ("mine", "theirs")
    )
    joined_df = containment_join(left_df, right_df, "mine", "theirs", either_way)
    expected = [
        (a, b)
        for a in names
        for b in names
        if a and b and (a in b or (either_way and b in a))
    ]
    assert_rows(joined_df.filter("theirs is not null"), expected)
    assert joined_df.select("mine").distinct().count() == len(names)


@pytest.mark.usefixtures("nothing_fits_broadcast")
def test_containment_join_avoids_skew_on_common_suffix(spark, frame):
    cities_df = frame("theirs string", [(f"{index}市",) for index in range(200)])
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        pairs_df = containment_join(
            frame("mine string", [("市",)]), cities_df, "mine", "theirs"
        ).dropna()
        partition_sizes = [
            row["count"]
            for row in pairs_df.groupBy(spark_partition_id()).count().collect()
        ]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sum(partition_sizes) == 200 and max(partition_sizes) < 70


def test_rows_are_numbered_in_order_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    numbered_df = with_row_numbers(
        session.range(500).repartition(5), "number", desc("id")
    )
    assert numbered_df.rdd.getNumPartitions() > 1
    assert_rows(
        numbered_df, [(499 - row_number, row_number) for row_number in range(500)]
    )


def test_set_cover_prunes_sites_made_redundant_by_later_selections(frame):
    site_clients = {
        "a": [1, 2, 3, 4],
        "b": [1, 2, 5],
        "c": [3, 4, 6],
        "d": [5],
        "e": [7],
        "f": [7],
    }
    edges_df = frame(
        "client int, site string",
        [(client, site) for site in site_clients for client in site_clients[site]],
    )
    assert_rows(greedy_set_cover(edges_df), [("b",), ("c",), ("e",)])
    assert_rows(greedy_set_cover(edges_df.limit(0)), [])


def test_set_cover_converges_in_few_iterations_on_chain_of_sites(frame, monkeypatch):
    edges_df = frame(
        "client int, site int",
        [(site + offset, site) for site in range(2000) for offset in range(5)],
    )
    monkeypatch.setattr(cover, "_leaders", Mock(wraps=cover._leaders))
    assert_rows(
        greedy_set_cover(edges_df), [(site,) for site in (*range(0, 2000, 5), 1999)]
    )
    assert cover._leaders.call_count <= 3


@pytest.mark.parametrize("task_links", [25, 1000])
def test_set_cover_matches_greedy_reference_without_redundant_sites(frame, task_links):
    rng = random.Random(4)
    site_clients = {
        site: {site // 6 * 100 + rng.randrange(8 + site) for _ in range(site // 3 + 2)}
        for site in range(24)
    }
    site_clients[3] |= {90, 91, 92}
    uncovered, greedy_sites = set().union(*site_clients.values()), set()
    while uncovered:
        greedy_sites.add(
            best_site := max(
                site_clients,
                key=lambda site: (len(site_clients[site] & uncovered), -site),
            )
        )
        uncovered -= site_clients[best_site]
    edges_df = frame(
        "client int, site int",
        [(client, site) for site in site_clients for client in site_clients[site]],
    )
    selected_sites = {
        row.site for row in greedy_set_cover(edges_df, task_links).collect()
    }
    cover_counts = Counter(
        client for site in selected_sites for client in site_clients[site]
    )
    assert selected_sites <= greedy_sites and cover_counts.keys() == set().union(
        *site_clients.values()
    )
    assert all(
        any(cover_counts[client] == 1 for client in site_clients[site])
        for site in selected_sites
    )


def test_missing_days_exclude_future_dates(frame):
    stored_df = frame(
        "key string, day date", [("a", date(2024, 2, day)) for day in (1, 1, 3, 20)]
    )
    grid_df = build_month_grid(
        frame("key string", [("a",)]), [date(2024, month, 1) for month in (1, 2, 3)]
    )
    coverage_df = compute_month_coverage(
        grid_df, stored_df, "key", "day", today=date(2024, 2, 5)
    )
    missing_df = coverage_df.select(
        explode(bitmask_to_dates(col("missing_set"), col("month_start")))
    )
    assert_rows(
        missing_df,
        [(date(2024, 1, day),) for day in range(1, 32)]
        + [(date(2024, 2, day),) for day in (2, 4, 5)],
    )


def test_rolling_statistics_exclude_window_lower_bound(frame):
    rng = random.Random(2)
    window_size = timedelta(hours=5)
    start = datetime(1969, 12, 31)
    rows = [
        (key, start + timedelta(minutes=30 * step), rng.choice([None, *range(-5, 5)]))
        for key in "ab"
        for step in rng.sample(range(120), 50)
    ]
    expected = []
    for key, time, _ in rows:
        values = [
            v
            for k, t, v in rows
            if k == key and time - window_size < t <= time and v is not None
        ]
        expected.append(
            (
                key,
                time,
                len(values),
                *(
                    (min(values), max(values), float(mean(values)))
                    if values
                    else [None] * 3
                ),
            )
        )
    series_df = frame("key string, time timestamp_ntz, value int", rows)
    assert_rows(
        compute_rolling_statistics(series_df, "key", "time", "value", window_size),
        expected,
    )


def test_ancestor_chains_stop_at_missing_parents_and_cycles(frame):
    parents = {node: node + 1 for node in range(150)} | {
        150: 140,
        200: 200,
        201: 200,
        202: 999,
        203: None,
    }

    def build_expected_chain(node: int) -> list[int]:
        chain = []
        while node in parents and node not in chain:
            chain.append(node)
            node = parents[node]
        return chain

    chains_df = build_ancestor_chains(
        frame("node int, parent int", parents.items()), "node", "parent"
    )
    assert_rows(chains_df, [(node, build_expected_chain(node)) for node in parents])


def test_connected_components_follow_long_paths(frame):
    path = range(1000, 2000)
    star = range(100, 130)
    pair = (200, 201)
    edges = [
        *zip(path, path[1:], strict=False),
        *((100, leaf) for leaf in star),
        pair,
        pair[::-1],
    ]
    labels_df = connected_components(frame("a bigint, b bigint", edges))
    components_df = labels_df.groupBy("component").agg(
        sort_array(collect_list("node")).alias("nodes")
    )
    assert_rows(
        components_df.select("nodes"), [(list(nodes),) for nodes in (path, star, pair)]
    )


def _distance_km(point1: tuple, point2: tuple) -> float:
    lat1, lon1, lat2, lon2 = map(math.radians, (*point1, *point2))
    lon_term = math.cos(lat1) * math.cos(lat2) * math.sin((lon1 - lon2) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(math.sin((lat1 - lat2) / 2) ** 2 + lon_term))


def _random_coordinates(
    rng: random.Random, count: int, latitude: float, longitude: float, width: float
) -> list[tuple]:
    return [
        (
            latitude + rng.uniform(0, width),
            (longitude + rng.uniform(0, width) + 180) % 360 - 180,
        )
        for _ in range(count)
    ]


def _make_points_df(frame, coordinates: list[tuple]):
    df = frame(
        "id bigint, north double, east double",
        [(index, *point) for index, point in enumerate(coordinates)],
    )
    return df.select("id", to_point(col("north"), col("east")).alias("point"))


def test_nearest_site_matches_brute_force_in_dense_regions(frame):
    rng = random.Random(3)
    sites = (
        _random_coordinates(rng, 600, 30, 110, 0.3)
        + _random_coordinates(rng, 40, -1, 179, 2)
        + [(50.0, 50.0)] * 100
        + [(89.9, 0.0)]
    )
    query_points = _random_coordinates(rng, 150, 28.5, 108.5, 3) + _random_coordinates(
        rng, 40, -1, 179, 2
    )
    query_points += [(50.1, 50.0), (89.9, 180.0), sites[5]]
    expected = []
    for index, query_point in enumerate(query_points):
        distance, site_id = min(
            (_distance_km(query_point, point), site_id)
            for site_id, point in enumerate(sites)
        )
        if distance <= 100:
            expected.append((index, site_id, distance))
    assert_rows(
        find_nearest_sites(
            _make_points_df(frame, query_points), _make_points_df(frame, sites), 100
        ),
        expected,
    )


def test_proximity_clusters_match_brute_force_in_dense_regions(frame):
    rng = random.Random(4)
    # Three dense groups in a line: only a few points bridge the first gap, and the second gap is slightly too wide.
    points = [
        point
        for latitude in (30, 30.00548, 30.01099)
        for point in _random_coordinates(rng, 250, latitude, 110, 0.001)
    ]
    points += _random_coordinates(rng, 150, 0, 179.97, 0.06) + [(10.0, 10.0)] * 50
    labels = list(range(len(points)))
    for index, point in enumerate(points):
        neighbor_labels = {
            labels[other]
            for other in range(index + 1)
            if _distance_km(point, points[other]) <= 0.5
        }
        labels = [
            min(neighbor_labels) if label in neighbor_labels else label
            for label in labels
        ]
    assert labels[0] == labels[250] != labels[500]
    expected = [
        (index, label, labels.count(label)) for index, label in enumerate(labels)
    ]
    assert_rows(cluster_by_proximity(_make_points_df(frame, points), 0.5), expected)
