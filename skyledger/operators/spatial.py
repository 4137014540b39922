"""Exact nearest-neighbour and proximity searches that avoid all-pairs comparisons in dense areas.

Points (see ``geo.to_point``) are bucketed into cubic grid cells. A cell's bounding box gives a lower bound
on the distance to its nearest point, and one sample point gives an upper bound. Where the bounds are
inconclusive, small cells are searched exhaustively and dense cells are subdivided for another pass.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    lit,
    min_by,
    nth_value,
    rint,
    row_number,
    sequence,
    sqrt,
    struct,
)

from skyledger.functions.geo import chord_to_arc_km, arc_to_chord_km
from skyledger.operators.frames import union_all
from skyledger.operators.graph import connected_components
from skyledger.operators.lookup import Lookup
from skyledger.session import checkpoint, checkpoint_and_measure

MAX_LEAF_POINTS = 32
# Must be a power of two, so that child cells nest exactly.
CELL_SPLIT_FACTOR = 4
# Distances in km are treated as equal if they agree to this many decimal places.
DECIMALS = 9


def find_nearest_sites(
    probes_df: DataFrame, sites_df: DataFrame, radius_km: float, k: int = 1
) -> DataFrame:
    """Find up to ``k`` nearest sites within ``radius_km`` of each probe (query point).

    Both inputs need ``id`` and ``point`` columns. Returns ``probe``, ``site`` and ``distance_km``.
    Ties are broken by lowest site id.
    """
    max_chord = arc_to_chord_km(radius_km)
    cell_size = 2 * max_chord
    colocated_rank = row_number().over(Window.partitionBy("point").orderBy("id"))
    sites_df = checkpoint(
        sites_df.withColumn("place", colocated_rank)
        .filter(col("place") <= k)
        .drop("place")
    )
    origin = col("origin")
    lower_bound = _box_distance(origin, origin, col("box.low"), col("box.high"))
    sample_distance = _distance(origin, col("box.sample"))
    sample_window = (
        Window.partitionBy("probe")
        .orderBy(sample_distance)
        .rowsBetween(Window.unboundedPreceding, k)
    )
    upper_bound = coalesce(
        nth_value(sample_distance, k).over(sample_window), lit(max_chord)
    )
    probe_cells_df = _explode_neighbour_cells(
        probes_df.selectExpr("id as probe", "point as origin"),
        origin,
        max_chord,
        cell_size,
    )
    pairs_df = Lookup.of(_aggregate_cells(sites_df, cell_size), "cell").join(
        probe_cells_df, "probe"
    )
    candidate_dfs = []
    while True:
        pruned_df = (
            pairs_df.withColumn("possible", lower_bound)
            .filter(col("possible") <= max_chord)
            .select(
                "probe",
                "origin",
                "cell",
                "possible",
                upper_bound.alias("certain"),
                _should_split("box").alias("crowded"),
            )
            .filter(col("possible") <= col("certain") + 10**-DECIMALS)
        )
        pairs_df, metrics = checkpoint_and_measure(
            pruned_df, crowded=count_if("crowded")
        )
        site_cells_df = sites_df.withColumn(
            "cell", _cell_index(col("point"), cell_size)
        )
        candidate_dfs.append(pairs_df.filter("not crowded").join(site_cells_df, "cell"))
        if not metrics["crowded"]:
            break
        cell_size /= CELL_SPLIT_FACTOR
        dense_df = pairs_df.filter("crowded").withColumnRenamed("cell", "parent")
        pairs_df = Lookup.of(_aggregate_cells(sites_df, cell_size), "parent").join(
            dense_df, "probe"
        )

    chord = col("chord")
    distances_df = union_all(candidate_dfs).select(
        "probe", "id", _distance(origin, col("point")).alias("chord")
    )
    distance_rank = row_number().over(
        Window.partitionBy("probe").orderBy(rint(chord * 10**DECIMALS), "id")
    )
    nearest_df = (
        distances_df.filter(chord <= max_chord)
        .withColumn("place", distance_rank)
        .filter(col("place") <= k)
    )
    return nearest_df.select(
        "probe", col("id").alias("site"), chord_to_arc_km(chord).alias("distance_km")
    )


def find_sites_in_range(
    probes_df: DataFrame, sites_df: DataFrame, radius_km: float
) -> DataFrame:
    """Return all ``probe`` and ``site`` pairs within ``radius_km``, for callers that need every pair."""
    max_chord = arc_to_chord_km(radius_km)
    origin = col("origin")
    probe_cells_df = _explode_neighbour_cells(
        probes_df.selectExpr("id as probe", "point as origin"),
        origin,
        max_chord,
        2 * max_chord,
    )
    site_lookup = Lookup.of(
        sites_df.withColumn("cell", _cell_index(col("point"), 2 * max_chord)), "cell"
    )
    pairs_df = site_lookup.join(probe_cells_df, "probe").filter(
        _distance(origin, col("point")) <= max_chord
    )
    return pairs_df.selectExpr("probe", "id as site")


def cluster_by_proximity(points_df: DataFrame, radius_km: float) -> DataFrame:
    """Cluster points (``id``, ``point``) by single linkage with a distance threshold of ``radius_km``.

    Returns each ``id`` with its ``cluster`` (the lowest member id) and the cluster's ``size``.
    """
    max_chord = arc_to_chord_km(radius_km)
    # Keep the cell diagonal within the radius, so points in one cell share a cluster without being compared.
    cell_size = 0.999 * max_chord / math.sqrt(3)
    point_cells_df = points_df.withColumn("cell", _cell_index(col("point"), cell_size))
    components_df = connected_components(
        _find_linked_cells(
            checkpoint(_deduplicate_points(points_df)), max_chord, cell_size
        )
    )
    cells_df = checkpoint(
        point_cells_df.groupBy("cell")
        .agg(F.min("id").alias("node"), count("*").alias("size"))
        .join(components_df, "node", "left")
        .withColumn("component", coalesce("component", "node"))
    )
    clusters_df = cells_df.groupBy("component").agg(
        F.min("node").alias("cluster"), F.sum("size").alias("size")
    )
    labelled_df = Lookup.of(clusters_df, "component").join(
        cells_df.select("cell", "component"), "cell"
    )
    return (
        Lookup.of(labelled_df, "cell")
        .join(point_cells_df, "id")
        .select("id", "cluster", "size")
    )


def _find_linked_cells(
    points_df: DataFrame, max_chord: float, cell_size: float
) -> DataFrame:
    """Return cell pairs ``(a, b)`` with points at most ``max_chord`` apart. Cells are identified by their lowest id."""
    cells_df = _aggregate_cells(points_df, cell_size)
    # Join cells on coarser blocks. The number of cells per block is bounded regardless of the point count.
    block_size = 8 * cell_size
    left_df = _explode_neighbour_cells(
        cells_df.select(col("box").alias("here")),
        col("here.sample"),
        max_chord + cell_size,
        block_size,
    )
    right_df = cells_df.select(
        _cell_index(col("box.sample"), block_size).alias("cell"),
        col("box").alias("there"),
    )
    pairs_df = (
        left_df.join(right_df, "cell")
        .selectExpr("here.id as a", "there.id as b", "here", "there")
        .filter("a < b")
    )

    boxes_in_range = (
        _box_distance(
            col("here.low"), col("here.high"), col("there.low"), col("there.high")
        )
        <= max_chord
    )
    samples_in_range = _distance(col("here.sample"), col("there.sample")) <= max_chord
    link_dfs = []
    while True:
        pairs_df = pairs_df.filter(boxes_in_range).select(
            "a",
            "b",
            col("here.cell").alias("cell_a"),
            col("there.cell").alias("cell_b"),
            bool_or(samples_in_range)
            .over(Window.partitionBy("a", "b"))
            .alias("linked"),
            (_should_split("here") | _should_split("there")).alias("crowded"),
        )
        pairs_df, metrics = checkpoint_and_measure(
            pairs_df, open=count_if(expr("crowded and not linked"))
        )
        point_cells_df = points_df.select(_cell_index(col("point"), cell_size), "point")
        point_matches_df = (
            pairs_df.filter("not crowded and not linked")
            .join(point_cells_df.toDF("cell_a", "point_a"), "cell_a")
            .join(point_cells_df.toDF("cell_b", "point_b"), "cell_b")
            .filter(_distance(col("point_a"), col("point_b")) <= max_chord)
        )
        link_dfs += [
            pairs_df.filter("linked").select("a", "b"),
            point_matches_df.select("a", "b"),
        ]
        if not metrics["open"]:
            return union_all(link_dfs).distinct()
        cell_size /= CELL_SPLIT_FACTOR
        child_cells_df = _aggregate_cells(points_df, cell_size).select("parent", "box")
        pairs_df = (
            pairs_df.filter("crowded and not linked")
            .join(child_cells_df.toDF("cell_a", "here"), "cell_a")
            .join(child_cells_df.toDF("cell_b", "there"), "cell_b")
        )


def _deduplicate_points(points_df: DataFrame) -> DataFrame:
    return points_df.groupBy("point").agg(F.min("id").alias("id"))


def _aggregate_cells(points_df: DataFrame, cell_size: float) -> DataFrame:
    """Return each non-empty ``cell`` with its ``parent`` cell and a ``box`` struct summarizing its points."""
    point = col("point")
    box = struct(
        "cell",
        F.min("id").alias("id"),
        count("*").alias("points"),
        _xyz_struct(lambda axis: F.min(point[axis])).alias("low"),
        _xyz_struct(lambda axis: F.max(point[axis])).alias("high"),
        _xyz_struct(lambda axis: min_by(point[axis], "id")).alias("sample"),
    )
    cells_df = (
        points_df.withColumn("cell", _cell_index(point, cell_size))
        .groupBy("cell")
        .agg(box.alias("box"))
    )
    return cells_df.withColumn(
        "parent", _cell_index(col("box.sample"), cell_size * CELL_SPLIT_FACTOR)
    )


def _should_split(box_col: str) -> Column:
    """Check whether a cell exceeds ``MAX_LEAF_POINTS`` and its points are far enough apart to be split."""
    extent = _distance(col(f"{box_col}.low"), col(f"{box_col}.high"))
    return (col(f"{box_col}.points") > MAX_LEAF_POINTS) & (extent > 10**-DECIMALS)


def _explode_neighbour_cells(
    df: DataFrame, point: Column, max_distance: float, cell_size: float
) -> DataFrame:
    """Explode each row into one row per ``cell`` within ``max_distance`` of its point along every axis."""
    for axis in "xyz":
        indexes = sequence(
            floor((point[axis] - max_distance) / cell_size),
            floor((point[axis] + max_distance) / cell_size),
        )
        df = df.withColumn(axis, explode(indexes))
    return df.withColumn("cell", struct(*"xyz")).drop(*"xyz")


def _cell_index(point: Column, cell_size: float) -> Column:
    return _xyz_struct(lambda axis: floor(point[axis] / cell_size))


def _distance(point_a: Column, point_b: Column) -> Column:
    return _euclidean_norm(lambda axis: point_a[axis] - point_b[axis])


def _box_distance(
    low_a: Column, high_a: Column, low_b: Column, high_b: Column
) -> Column:
    """Return the minimum distance between two bounding boxes."""
    return _euclidean_norm(
        lambda axis: greatest(
            low_a[axis] - high_b[axis], low_b[axis] - high_a[axis], lit(0.0)
        )
    )


def _euclidean_norm(component: Callable[[str], Column]) -> Column:
    x, y, z = map(component, "xyz")
    return sqrt(x * x + y * y + z * z)


def _xyz_struct(component: Callable[[str], Column]) -> Column:
    return struct(*(component(axis).alias(axis) for axis in "xyz"))
