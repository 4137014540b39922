"""Nearest-neighbour search over each area's time series of daily maximum temperatures.

Areas with similar weather have temperature anomalies on the same days. Each area is therefore assigned to
one bucket for each of its most anomalous days, a locality-sensitive hash (LSH) that is robust to missing days.
It is also assigned to a few wide buckets by MinHash of the dates it covers, which provide candidates with a
similar climate when no area shares its anomalies. Within a bucket of any size, an area is compared with a
fixed number of neighbours in mean temperature order, so the cost is linear in the number of areas.

``nearest_areas`` is the exact search, and ``compute_recall`` evaluates the approximate search against it.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    floor,
    get,
    lit,
    pmod,
    rint,
    row_number,
    sequence,
    signum,
    sort_array,
    struct,
    transform,
    unix_date,
    xxhash64,
    zeroifnull,
)

from skyledger.models.seasonal import get_daily_maxima, fit_curves, seasonal_normal
from skyledger.operators.numbering import with_row_numbers
from skyledger.session import checkpoint


def similar_areas(
    daily: DataFrame,
    count: int = 3,
    min_shared_days: int = 180,
    unusual_days: int = 16,
    wide_buckets: int = 3,
    neighbours: int = 64,
    block_rows: int = 512,
) -> DataFrame:
    """Return up to ``count`` approximate nearest neighbours for each area, with exact distances.

    ``distance`` is the root mean square difference over the ``shared_days`` on which both areas have a maximum.
    Each area is assigned to the buckets of its ``unusual_days`` most anomalous days and to ``wide_buckets`` wide
    buckets, and is compared with the next ``neighbours`` warmer and colder areas in each. Increasing these three
    parameters improves recall at the cost of runtime. ``block_rows`` is the number of bucket memberships
    processed per UDF call and does not affect the result.
    """
    series = checkpoint(
        _build_area_series(daily, min_shared_days, unusual_days, wide_buckets)
    )
    candidates = _find_nearest_in_blocks(
        _blocks(series, neighbours, block_rows), count, min_shared_days, neighbours
    )
    return _select_top_k(candidates, count)


def nearest_areas(
    daily: DataFrame,
    wanted: DataFrame | None = None,
    count: int = 3,
    min_shared_days: int = 180,
    block_rows: int = 512,
) -> DataFrame:
    """Return the exact nearest neighbours for each ``area_name`` in ``wanted``, or for all areas by default.

    The output schema matches ``similar_areas``. Every block of query areas is compared with every block of
    candidate areas, so the cost grows with the product of the two counts.
    """
    series = with_row_numbers(
        checkpoint(_build_area_series(daily, min_shared_days, 1, 1).drop("buckets")),
        "rank",
        "area_name",
    )
    all_areas = series.select(
        "area_name", floor(col("rank") / block_rows).alias("block")
    )
    query_areas = (
        all_areas
        if wanted is None
        else all_areas.join(wanted, "area_name", "left_semi")
    )
    n_blocks, n_query_blocks = (
        max(math.ceil(df.count() / block_rows), 1) for df in (all_areas, query_areas)
    )

    def explode_range(n: int) -> Column:
        return explode(sequence(lit(0), lit(n - 1)))

    queries = query_areas.select(
        "area_name",
        explode_range(n_blocks),
        pmod(F.hash("area_name"), lit(n_query_blocks)),
        lit(True),
    )
    candidates = all_areas.select(
        "area_name",
        "block",
        explode_range(n_query_blocks).alias("team"),
        lit(False).alias("own"),
    )
    memberships = (
        candidates.union(queries)
        .groupBy("area_name", "block", "team")
        .agg(F.max("own").alias("own"))
    )
    block_pairs = (
        memberships.join(series, "area_name")
        .withColumn("bucket", lit(0))
        .groupBy("block", "team")
    )
    return _select_top_k(
        _find_nearest_in_blocks(block_pairs, count, min_shared_days, math.inf), count
    )


def compute_recall(approximate: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of ``nearest_areas`` pairs found by ``similar_areas``, or 1 if ``exact`` is empty."""
    hits = approximate.select("area_name", "other_area", lit(1).alias("hit"))
    recall = coalesce(avg(zeroifnull("hit")), lit(1.0))
    return exact.join(hits, ["area_name", "other_area"], "left").agg(recall).first()[0]


def _select_top_k(candidates: DataFrame, count: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("area_name").orderBy("distance", "other_area")
    )
    ranked = candidates.distinct().select(
        "area_name", rank.alias("place"), "other_area", "shared_days", "distance"
    )
    return ranked.where(col("place") <= count)


def _build_area_series(
    daily: DataFrame, min_days: int, unusual_days: int, wide_buckets: int
) -> DataFrame:
    """Build one row per area with its mean temperature (``level``), LSH ``buckets`` and daily ``maxima``.

    The series has at most one entry per calendar day, which bounds the row size. Dates are delta-encoded in
    ``steps``. Nearly all deltas are 1, so they compress well in a shuffle.
    """
    observations = sort_array(collect_list(struct("wdate", "max_temp")))
    areas = fit_curves(get_daily_maxima(daily), known=observations).where(
        col("days") >= min_days
    )

    def score_anomaly(observation: Column) -> Column:
        anomaly = observation["max_temp"] - seasonal_normal(observation["wdate"])
        return struct(
            rint(-1000 * F.abs(anomaly)),
            xxhash64(observation["wdate"], signum(anomaly)).alias("bucket"),
        )

    def minhash_dates(seed: int) -> Column:
        return array_min(transform("known.wdate", lambda day: xxhash64(day, lit(seed))))

    def encode_date_delta(observation: Column, index: Column) -> Column:
        return unix_date(observation["wdate"]) - zeroifnull(
            unix_date(get("known", index - 1)["wdate"])
        )

    anomaly_buckets = F.slice(
        sort_array(transform("known", score_anomaly)), 1, unusual_days
    )["bucket"]
    return areas.select(
        "area_name",
        F.round("base", 6).alias("level"),
        concat(anomaly_buckets, array(*map(minhash_dates, range(wide_buckets)))).alias(
            "buckets"
        ),
        transform("known", encode_date_delta).alias("steps"),
        col("known.max_temp").alias("maxima"),
    )


def _blocks(series: DataFrame, neighbours: int, block_rows: int) -> GroupedData:
    """Sort bucket memberships by bucket and level, and partition them into equal-sized blocks.

    Blocks overlap by ``neighbours`` rows on each side. ``own`` marks the rows in their primary block.
    """
    memberships = series.select(
        "area_name", "level", explode(array_distinct("buckets")).alias("bucket")
    )
    rank = col("rank")
    block_ids = sequence(
        floor((rank - neighbours) / block_rows), floor((rank + neighbours) / block_rows)
    )
    return (
        with_row_numbers(memberships, "rank", "bucket", "level", "area_name")
        .join(series.select("area_name", "steps", "maxima"), "area_name")
        .withColumn("block", explode(block_ids))
        .withColumn("own", col("block") == floor(rank / block_rows))
        .groupBy("block")
    )


def _find_nearest_in_blocks(
    blocks: GroupedData, count: int, min_shared_days: int, neighbours: float
) -> DataFrame:
    def find_nearest(block: pd.DataFrame) -> pd.DataFrame:
        names = block["area_name"].to_numpy()
        rows = np.repeat(
            np.arange(len(names)), [len(steps) for steps in block["steps"]]
        )
        dates, columns = np.unique(
            np.concatenate(list(map(np.cumsum, block["steps"]))), return_inverse=True
        )
        values, present = np.zeros((2, len(names), len(dates)))
        values[rows, columns], present[rows, columns] = (
            np.concatenate(block["maxima"].tolist()),
            1,
        )

        shared_days = present @ present.T
        sum_squares = values**2 @ present.T
        distances = np.sqrt(
            np.maximum(sum_squares + sum_squares.T - 2 * values @ values.T, 0)
            / np.maximum(shared_days, 1)
        )
        ranks, buckets, is_query = (
            block[name].to_numpy()[:, None] for name in ("rank", "bucket", "own")
        )
        is_candidate = (
            is_query
            & (buckets == buckets.T)
            & (ranks != ranks.T)
            & (np.abs(ranks - ranks.T) <= neighbours)
        )
        distances[(shared_days < min_shared_days) | ~is_candidate] = np.inf
        name_order = np.argsort(names)
        top_k = name_order[
            np.argsort(distances[:, name_order], axis=1, kind="stable")[:, :count]
        ]
        query_idx, top_k_idx = np.nonzero(
            np.isfinite(np.take_along_axis(distances, top_k, axis=1))
        )
        neighbour_idx = top_k[query_idx, top_k_idx]
        return pd.DataFrame(
            {
                "area_name": names[query_idx],
                "other_area": names[neighbour_idx],
                "shared_days": shared_days[query_idx, neighbour_idx].astype("int32"),
                "distance": distances[query_idx, neighbour_idx],
            }
        )

    return blocks.applyInPandas(
        find_nearest,
        "area_name string, other_area string, shared_days int, distance double",
    )
