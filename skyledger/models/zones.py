"""Cluster areas into climate zones using k-means on their twelve monthly means.

Clusters are initialised from annual mean quantiles, and no iteration increases the cost. The result is therefore
deterministic and at least as good as quantile binning, which random initialisation cannot guarantee.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    avg,
    col,
    count,
    expr,
    from_json,
    lit,
    struct,
    when,
)

from skyledger.models.seasonal import get_daily_maxima
from skyledger.session import checkpoint_and_measure

MONTHS = range(1, 13)
# Convergence threshold: stop when an iteration reduces the cost by less than this fraction.
TOLERANCE = 1e-3
_SAME_PROFILE_EPSILON = 1e-18


def assign_climate_zones(daily: DataFrame, n_zones: int = 4) -> DataFrame:
    """Return the ``annual_mean`` and ``zone`` of each area with data for all twelve months. Zone 1 is the coldest."""
    profiles, metrics = checkpoint_and_measure(
        _build_monthly_profiles(daily), areas=count("*")
    )
    assignments = _assign_quantile_clusters(profiles, metrics["areas"], n_zones)
    clusters, cost = _summarise_clusters(assignments), math.inf
    while clusters:
        centroids = [cluster.centre for cluster in clusters] + _update_centroids(
            clusters, n_zones
        )
        assignments = _assign_nearest_centroid(profiles, centroids)
        clusters = _summarise_clusters(assignments)
        previous_cost = cost
        cost = sum(cluster.cost for cluster in clusters)
        if cost >= previous_cost * (1 - TOLERANCE) and not _update_centroids(
            clusters, n_zones
        ):
            break
    sorted_cluster_ids = lit([cluster.cluster for cluster in clusters]).cast(
        "array<int>"
    )
    zone = array_position(sorted_cluster_ids, col("cluster")).cast("int")
    return assignments.select("area_name", "annual_mean", zone.alias("zone"))


def _build_monthly_profiles(daily: DataFrame) -> DataFrame:
    monthly_means = (
        avg(when(col("month") == month, col("max_temp"))) for month in MONTHS
    )
    by_area = (
        get_daily_maxima(daily)
        .withColumn("month", F.month("wdate"))
        .groupBy("area_name")
    )
    annual_mean = aggregate("profile", lit(0.0), lambda acc, x: acc + x) / len(MONTHS)
    profiles = by_area.agg(array(*monthly_means).alias("profile"))
    return profiles.withColumn("annual_mean", annual_mean).dropna(subset="annual_mean")


def _assign_quantile_clusters(
    profiles: DataFrame, n_areas: int, n_zones: int
) -> DataFrame:
    bin_size, remainder = divmod(n_areas, n_zones)
    boundary_ranks = [i * bin_size + min(i, remainder) for i in range(1, n_zones)]
    bounds = (
        profiles.approxQuantile(
            "annual_mean", [(rank - 0.5) / n_areas for rank in boundary_ranks], 1e-4
        )
        if n_areas
        else []
    )
    bin_index = sum(
        ((col("annual_mean") > bound).cast("int") for bound in bounds), lit(0)
    )
    return profiles.withColumns({"cluster": bin_index, "cost": lit(0.0)})


def _assign_nearest_centroid(
    profiles: DataFrame, centroids: list[list[float]]
) -> DataFrame:
    squared_distance = "aggregate(zip_with(profile, centre, (a, b) -> a - b), 0d, (total, d) -> total + d * d)"
    return (
        profiles.withColumn(
            "centres", from_json(lit(json.dumps(centroids)), "array<array<double>>")
        )
        .selectExpr(
            *profiles.columns,
            f"transform(centres, centre -> {squared_distance}) as costs",
        )
        .selectExpr(
            "*",
            "array_min(costs) as cost",
            "int(array_position(costs, array_min(costs))) as cluster",
        )
    )


def _summarise_clusters(assignments: DataFrame) -> list[Row]:
    """Collect the centroid, total cost and furthest profile of each non-empty cluster, sorted coldest first."""
    clusters = assignments.groupBy("cluster").agg(
        expr(
            f"array({', '.join(f'avg(profile[{month - 1}])' for month in MONTHS)})"
        ).alias("centre"),
        F.sum("cost").alias("cost"),
        F.max(struct("cost", "profile")).alias("outlier"),
    )
    return sorted(
        clusters.collect(), key=lambda cluster: (sum(cluster.centre), cluster.centre)
    )


def _update_centroids(clusters: list[Row], n_zones: int) -> list[list[float]]:
    """Return at most one new centroid to reseed an empty cluster: the profile furthest from its current centroid."""
    outlier = max(cluster.outlier for cluster in clusters)
    return (
        [outlier.profile]
        if len(clusters) < n_zones and outlier.cost > _SAME_PROFILE_EPSILON
        else []
    )
