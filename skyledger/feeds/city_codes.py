"""Match free-form place names from the feeds to administrative areas.

Every matching function deduplicates the input names first, so a fact table can be passed directly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, when

from skyledger.operators.containment import containment_join
from skyledger.operators.keys import keep_first
from skyledger.operators.lookup import Lookup
from skyledger.schemas import CITY_LEVEL
from skyledger.session import checkpoint


def filter_areas_by_level(areas: DataFrame, level: int) -> DataFrame:
    return areas.filter(col("level") == level)


def match_cities(df: DataFrame, column: str, areas: DataFrame) -> DataFrame:
    """Return each name's count of matching city codes (``matches``), its match ``state``, and the ``code`` if unique.

    A name matches a city if either contains the other, so 长沙, 长沙市 and 长沙市区 all match.
    """
    match_counts = (
        _find_city_candidates(df, column, _select_cities(areas).distinct())
        .groupBy(column)
        .agg(
            count_distinct("code").cast("int").alias("matches"),
            F.min("code").alias("code"),
        )
    )
    matches = col("matches")
    return match_counts.select(
        column,
        "matches",
        when(matches == 0, "unmatched")
        .when(matches == 1, "unique")
        .otherwise("ambiguous")
        .alias("state"),
        when(matches == 1, col("code")).alias("code"),
    )


def resolve_city_codes(df: DataFrame, column: str, areas: DataFrame) -> DataFrame:
    """Return the names that match exactly one city code, along with that ``code``."""
    # The min and max code per city name are enough to determine whether a match is unique.
    cities = (
        _select_cities(areas)
        .groupBy("_city")
        .agg(F.min("code").alias("lowest"), F.max("code").alias("highest"))
    )
    return (
        _find_city_candidates(df, column, cities)
        .filter(col("_city").isNotNull())
        .groupBy(column)
        .agg(F.min("lowest").alias("code"), F.max("highest").alias("highest"))
        .filter(col("code") == col("highest"))
        .drop("highest")
    )


def find_first_containing_area(
    df: DataFrame, column: str, areas: DataFrame, order: Sequence[str] = ()
) -> DataFrame:
    """Match each name to the first area, at any level, whose name contains it. Unmatched names are dropped.

    Areas are ranked by ``order``, then by ``id``. Children are stored before their parent, so a county
    takes precedence over the city it is named after, unless ``order`` is ``["level"]``.
    """
    deduplicated_areas = keep_first(
        areas, ["name"], [*order, "id"], ["id", "code", "level"]
    )
    matches = _find_containing_areas(df, column, deduplicated_areas)
    return keep_first(
        matches, [column], [*order, "id"], ["code", "matched_name", "level"]
    )


def find_alternative_area_matches(
    df: DataFrame, column: str, areas: DataFrame, order: Sequence[str] = ()
) -> DataFrame:
    """Return every lower-ranked area match for each name, paired with its top-ranked match."""
    area_columns = ["id", "code", "matched_name"]
    matches = checkpoint(_find_containing_areas(df, column, areas))
    top_matches = keep_first(matches, [column], [*order, "id"], area_columns)
    top_match_lookup = Lookup.of(
        top_matches.toDF(column, "winner_id", "winner_code", "winner_name"), column
    )
    candidates = matches.select(column, *area_columns).toDF(
        column, "other_id", "other_code", "other_name"
    )
    return (
        top_match_lookup.join(candidates, "other_id")
        .filter(col("other_id") != col("winner_id"))
        .drop("winner_id")
    )


def _select_cities(areas: DataFrame) -> DataFrame:
    return filter_areas_by_level(areas, CITY_LEVEL).select(
        col("name").alias("_city"), "code"
    )


def _find_city_candidates(df: DataFrame, column: str, cities: DataFrame) -> DataFrame:
    return containment_join(
        df.select(column).distinct(), cities, column, "_city", either_way=True
    )


def _find_containing_areas(df: DataFrame, column: str, areas: DataFrame) -> DataFrame:
    candidates = areas.select("id", "code", col("name").alias("matched_name"), "level")
    pairs = containment_join(
        df.select(column).distinct(), candidates, column, "matched_name"
    )
    return pairs.filter(col("matched_name").isNotNull())
