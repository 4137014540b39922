"""Reports on the administrative hierarchy and the railway stations within it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bitwise_not,
    col,
    concat,
    count_if,
    element_at,
    inline,
    length,
    lit,
    posexplode,
    struct,
    when,
)

from skyledger.analytics.first_rows import deduplicate_areas, deduplicate_stations
from skyledger.feeds.places import ADCODE_PADDING
from skyledger.functions.trees import parse_tree_nodes
from skyledger.operators.graph import build_ancestor_chains
from skyledger.operators.keys import keep_first
from skyledger.operators.lookup import Lookup
from skyledger.schemas import PROVINCE_LEVEL
from skyledger.session import checkpoint_and_measure

SHORT_CODE_LENGTH = 6


def station_area_code() -> Column:
    """Return a station's area code, padding the geocoder's short codes to full length."""
    adcode = col("adcode")
    return when(
        length(adcode) == SHORT_CODE_LENGTH, concat(adcode, lit(ADCODE_PADDING))
    ).otherwise(adcode)


def area_ancestors(areas: DataFrame) -> DataFrame:
    """Build the closure table: each area paired with itself and every ancestor, with the ``distance`` in hops."""
    ancestor_details = deduplicate_areas(areas, "name", "level").toDF(
        "ancestor_code", "ancestor_name", "ancestor_level"
    )
    ancestor_pairs = _build_area_ancestor_chains(areas).select(
        "code", posexplode("chain").alias("distance", "ancestor_code")
    )
    return (
        Lookup.of(ancestor_details, "ancestor_code")
        .join(ancestor_pairs, "code")
        .select("code", *ancestor_details.columns, "distance")
    )


def diff_area_hierarchy(areas: DataFrame, files: DataFrame) -> DataFrame:
    """Compare the stored areas with the hierarchy ``files``, using the latest file that contains each code.

    Loads are insert-only, so a stored area is not updated when it is ``renamed``, ``moved`` to another
    parent, ``relevelled`` or ``unlisted``. A field missing from a node does not count as a change. If any
    file is unreadable, areas absent from the remaining files are reported as ``unknown``.
    """
    change_fields = {"renamed": "name", "moved": "pcode", "relevelled": "level"}
    flattened = parse_tree_nodes(files).select(
        "file_id", "post_order", "depth", "code", *change_fields.values()
    )
    nodes, metrics = checkpoint_and_measure(
        flattened, unreadable=count_if(col("depth") == 0)
    )
    latest_nodes = keep_first(
        nodes.filter(col("code").isNotNull()),
        ["code"],
        [bitwise_not("file_id"), "post_order"],
    )
    joined = (
        deduplicate_areas(areas, *change_fields.values())
        .alias("stored")
        .join(latest_nodes.alias("present"), "code", "left")
    )

    def build_change(kind: str, condition: Column, field: str) -> Column:
        values = (
            col(f"{side}.{field}").cast("string").alias(f"{side}_value")
            for side in ("stored", "present")
        )
        return when(condition, struct(lit(kind).alias("change"), *values))

    changes = [
        build_change(kind, col(f"stored.{name}") != col(f"present.{name}"), name)
        for kind, name in change_fields.items()
    ]
    changes.append(
        build_change(
            "unknown" if metrics["unreadable"] else "unlisted",
            col("file_id").isNull(),
            "name",
        )
    )
    return joined.select("code", inline(array_compact(array(*changes))))


def count_stations_by_area(areas: DataFrame, stations: DataFrame) -> DataFrame:
    """Count the stations in each area, both directly and including all its descendants."""
    station_codes = deduplicate_stations(stations, "adcode").select(
        station_area_code().alias("code")
    )
    ancestor_counts = (
        station_codes.groupBy("code")
        .count()
        .join(_build_area_ancestor_chains(areas), "code")
        .select("count", posexplode("chain").alias("distance", "code"))
    )
    totals = ancestor_counts.groupBy("code").agg(
        F.sum(when(col("distance") == 0, col("count"))).alias("direct_stations"),
        F.sum("count").alias("total_stations"),
    )
    area_counts = deduplicate_areas(areas, "name", "level").join(totals, "code", "left")
    return area_counts.fillna(0, ["direct_stations", "total_stations"])


def audit_station_areas(stations: DataFrame, areas: DataFrame) -> DataFrame:
    """Validate each station's area code and province name against the hierarchy."""
    unique_areas = deduplicate_areas(areas, "name", "level", "pcode")
    is_province = col("level") == PROVINCE_LEVEL
    # Null out the provinces' parent codes so that each chain ends at its nearest province, if it has one.
    chains = build_ancestor_chains(
        unique_areas.withColumn("pcode", when(~is_province, col("pcode"))),
        "code",
        "pcode",
    )
    provinces = unique_areas.filter(is_province).select(
        col("code").alias("top"), col("name").alias("province")
    )
    roots = chains.select("code", element_at("chain", -1).alias("top"))
    names = unique_areas.select("code", col("name").alias("area_name"))
    area_provinces = (
        Lookup.of(provinces, "top").join(roots, "code", "left").join(names, "code")
    )
    state = (
        when(col("adcode") == "", "no_code")
        .when(col("area_name").isNull(), "unknown_code")
        .when(col("province").isNull(), "broken_chain")
        .when(col("province") != col("pname"), "other_province")
        .otherwise("ok")
    )
    audited = Lookup.of(area_provinces, "code").join(
        stations.withColumn("code", station_area_code()), "id", "left"
    )
    return audited.select(
        "id", "station_name", "code", "area_name", "province", state.alias("state")
    )


def _build_area_ancestor_chains(areas: DataFrame) -> DataFrame:
    return build_ancestor_chains(deduplicate_areas(areas, "pcode"), "code", "pcode")
