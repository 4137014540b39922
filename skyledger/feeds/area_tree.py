"""Parse the administrative hierarchy from nested JSON files and derive city slugs from it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_prepend,
    coalesce,
    col,
    collect_list,
    concat,
    get,
    length,
    lit,
    posexplode,
    sort_array,
    split,
    struct,
    to_json,
    when,
)

from skyledger.feeds.records import to_records
from skyledger.functions.text import drop_last_character
from skyledger.functions.trees import parse_tree_nodes
from skyledger.operators.lookup import Lookup
from skyledger.schemas import AREAS, SAVED_FILES


def flatten_trees(files: DataFrame) -> DataFrame:
    """Flatten each parseable file to one row per node, with its depth, parent code and post-order position."""
    nodes = parse_tree_nodes(files).filter(col("depth") > 0)
    return nodes.select(
        "file_id", "post_order", *AREAS.data_columns, "depth", "parent_code"
    )


def build_area_records(files: DataFrame) -> DataFrame:
    """Build area table records in post-order, flagging malformed files and incomplete nodes as bad records."""
    is_node = col("depth") > 0
    is_incomplete = col("code").isNull() | col("name").isNull() | col("level").isNull()
    return to_records(
        parse_tree_nodes(files),
        SAVED_FILES,
        *AREAS.data_columns,
        position=when(is_node, col("post_order")),
        reason=when(~is_node, "bad_json").when(is_incomplete, "incomplete_node"),
        detail=coalesce("failed_body", to_json(struct(*AREAS.data_columns))),
    )


def extract_province_cities(files: DataFrame, provinces: DataFrame) -> DataFrame:
    """Return the distinct ``city`` names directly under the roots in ``provinces``, with the last character removed."""
    children = parse_tree_nodes(files).filter(col("depth") == 2)
    roots = Lookup.of(provinces.select(col("name").alias("parent_name")), "parent_name")
    city_nodes = roots.join(children, "post_order", "left_semi")
    return (
        city_nodes.select(drop_last_character(col("name")).alias("city"))
        .filter(col("city") != "")
        .distinct()
    )


def city_slugs(cities: DataFrame, readings: DataFrame) -> DataFrame:
    """Transliterate each distinct ``city`` into a toneless pinyin ``slug``.

    A whole-name reading takes precedence over per-character readings, since many characters are pronounced
    differently in place names. Without one, the slug is null if any character has no reading.
    """
    lookup_keys = array_prepend(split("city", ""), col("city"))
    tokens = cities.select("city", posexplode(lookup_keys).alias("place", "hanzi"))
    city_readings = (
        tokens.join(readings, "hanzi", "left")
        .groupBy("city")
        .agg(
            sort_array(collect_list(struct("place", "reading")))["reading"].alias(
                "readings"
            )
        )
    )
    fallback_slug = aggregate(
        F.slice("readings", 2, length("city")), lit(""), lambda acc, x: concat(acc, x)
    )
    return city_readings.select(
        "city", coalesce(get("readings", 0), fallback_slug).alias("slug")
    )
