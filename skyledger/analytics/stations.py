"""Railway station analytics: geocoding progress, site clustering and weather at each station."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    date_add,
    explode,
    get,
    greatest,
    lit,
    map_from_entries,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from skyledger.analytics.climate import HOT_DAY_THRESHOLD, SNOW
from skyledger.analytics.first_rows import deduplicate_daily, deduplicate_stations
from skyledger.analytics.hourly import get_latest_per_area
from skyledger.feeds.city_codes import resolve_city_codes
from skyledger.feeds.places import (
    build_geocoded_records,
    search_outcomes,
    with_candidates,
)
from skyledger.functions.geo import is_valid_coordinate, to_point
from skyledger.functions.times import truncate_to_month
from skyledger.operators.cover import greedy_set_cover
from skyledger.operators.coverage import day_bit
from skyledger.operators.lookup import Lookup
from skyledger.operators.spatial import (
    find_nearest_sites,
    cluster_by_proximity,
    find_sites_in_range,
)
from skyledger.plans.stations import plan_searches
from skyledger.session import checkpoint

# Geocoding search stages, ordered from most to least advanced.
SEARCH_STAGES = ("stored", "rejected", "answered", "failed", "unrequested")
CITY_PREFIX_LENGTH, CITY_PADDING = 4, "00000000"
TEMPERATURE_COLUMNS = ("max_temp", "min_temp")
MAX_DAYS_IN_MONTH = 31


def summarize_geocode_progress(
    entries: DataFrame, stations: DataFrame, rejected: DataFrame, replies: DataFrame
) -> DataFrame:
    """Count the searches at each stage for every city in the station list."""
    stored_stage, rejected_stage, answered_stage, failed_stage, unrequested_stage = map(
        lit, range(len(SEARCH_STAGES))
    )
    reply_stage = when(col("failure").isNull(), answered_stage).otherwise(failed_stage)
    search_stages = (
        stations.select(
            col("station_name").alias("keywords"), stored_stage.alias("stage")
        )
        .union(rejected.select("keywords", rejected_stage))
        .union(with_candidates(replies).select("keywords", reply_stage))
        .groupBy("keywords")
        .agg(F.min("stage").alias("stage"))
    )
    stage = coalesce("stage", unrequested_stage)
    counts = (
        count_if(stage == index).alias(name) for index, name in enumerate(SEARCH_STAGES)
    )
    searches = plan_searches(entries).join(search_stages, "keywords", "left")
    return searches.groupBy("city_name").agg(count("*").alias("wanted"), *counts)


def find_stuck_searches(pending: DataFrame, replies: DataFrame) -> DataFrame:
    """Return the pending searches that already have a response but will be requested again on every run.

    A search completes when a station with exactly its name is stored or when it is rejected. Neither happens
    if it matches a station with a different name (``other_name``), or if the selected candidate cannot be stored.
    """
    geocoded = build_geocoded_records(
        search_outcomes(with_candidates(replies)).join(pending, "keywords"), "keywords"
    )
    cause = coalesce(
        "reason", when(col("station_name") != col("keywords"), "other_name")
    )
    stuck = geocoded.withColumn("cause", cause).filter(col("cause").isNotNull())
    return stuck.selectExpr(
        "keywords", "record_id as reply_id", "cause", "station_name as found_name"
    )


def summarize_monthly_weather(
    stations: DataFrame, areas: DataFrame, daily: DataFrame
) -> DataFrame:
    """Count the recorded, frost, heat and snow days in each station's city, by month."""
    conditions = {
        "days": lit(True),
        "frost_days": col("min_temp") < 0,
        "heat_days": col("max_temp") >= HOT_DAY_THRESHOLD,
        "snow_days": col("snow") == 1,
    }

    def build_day_bitmask(condition: Column) -> Column:
        return bit_or(when(condition, day_bit(col("wdate"))).otherwise(0))

    flagged = daily.withColumn("snow", col("weather").contains(SNOW).cast("int"))
    # Day bitmasks, unlike counts, can be merged across a city's aliases without double counting.
    monthly = (
        deduplicate_daily(flagged, "min_temp", "max_temp", "snow")
        .groupBy("area_name", truncate_to_month(col("wdate")).alias("month_start"))
        .agg(
            *(
                build_day_bitmask(condition).alias(name)
                for name, condition in conditions.items()
            )
        )
        .join(resolve_city_codes(daily, "area_name", areas), "area_name")
        .groupBy(col("code").alias("city_code"), "month_start")
        .agg(*(bit_count(bit_or(name)).alias(name) for name in conditions))
    )
    city_code = concat(substring("adcode", 1, CITY_PREFIX_LENGTH), lit(CITY_PADDING))
    stations_with_city = deduplicate_stations(stations, "adcode").withColumn(
        "city_code", city_code
    )
    by_station = Lookup.of(monthly, "city_code").join(
        stations_with_city, "station_name"
    )
    return by_station.select("station_name", "month_start", "city_code", *conditions)


def get_nearest_conditions(
    stations: DataFrame, catalog: DataFrame, hourly: DataFrame, radius_km: float = 100
) -> DataFrame:
    """Return the latest temperature of the nearest observed city for each station, or nulls if none is in range."""
    readings = hourly.filter(col("temperature").isNotNull()).select(
        "area", "id", "obs_time", "temperature"
    )
    latest = Lookup.of(get_latest_per_area(readings), "area")
    cities = latest.join(
        catalog.withColumnRenamed("location_name_zh", "area"), "location_id"
    )
    # Embed each city's reading in its id struct, after location_id, which is the tie-breaker.
    sites = _to_cartesian_points(
        cities, struct("location_id", "obs_time", "temperature")
    )
    unique_stations = deduplicate_stations(stations, "latitude", "longitude")
    nearest = find_nearest_sites(
        _to_cartesian_points(unique_stations, col("station_name")), sites, radius_km
    )
    return unique_stations.join(
        nearest.withColumnRenamed("probe", "station_name"), "station_name", "left"
    ).select(
        "station_name",
        "site.location_id",
        "distance_km",
        "site.obs_time",
        "site.temperature",
    )


def compute_poll_coverage(
    catalog: DataFrame, stations: DataFrame, hourly: DataFrame, radius_km: float
) -> DataFrame:
    """Assign each station the nearest location in range that is already observed or should be polled.

    A station is ``covered`` by an observed city, or else by an ``added`` location, chosen by greedy set cover
    from the catalogue locations with a unique name. The other states are ``unreachable`` and ``no_coordinates``.
    """
    observed_names = hourly.filter(col("temperature").isNotNull()).select(
        col("area").alias("location_name_zh")
    )
    observed = Lookup.of(observed_names.distinct(), "location_name_zh")
    location_id = col("location_id")
    unique_stations = checkpoint(
        deduplicate_stations(stations, "latitude", "longitude")
    )
    probes = _to_cartesian_points(unique_stations, col("station_name"))
    cities = _to_cartesian_points(
        observed.join(catalog, "location_id", "left_semi"), location_id
    )
    covered = checkpoint(find_nearest_sites(probes, cities, radius_km))

    uncovered = checkpoint(
        probes.join(covered.select(col("probe").alias("id")), "id", "left_anti")
    )
    candidates = checkpoint(
        _to_cartesian_points(
            observed.join(_filter_unique_names(catalog), "location_id", "left_anti"),
            location_id,
        )
    )
    selected = greedy_set_cover(
        find_sites_in_range(uncovered, candidates, radius_km).withColumnRenamed(
            "probe", "client"
        )
    )
    added = find_nearest_sites(
        uncovered, candidates.join(selected.toDF("id"), "id"), radius_km
    )

    assigned = covered.withColumn("state", lit("covered")).union(
        added.withColumn("state", lit("added"))
    )
    fallback_state = when(
        is_valid_coordinate(col("latitude"), col("longitude")), "unreachable"
    ).otherwise("no_coordinates")
    return unique_stations.join(
        assigned.withColumnRenamed("probe", "station_name"), "station_name", "left"
    ).select(
        "station_name",
        coalesce("state", fallback_state).alias("state"),
        col("site").alias("location_id"),
        "distance_km",
    )


def interpolate_station_temperatures(
    stations: DataFrame,
    catalog: DataFrame,
    daily: DataFrame,
    neighbours: int = 3,
    radius_km: float = 200,
) -> DataFrame:
    """Interpolate each station's daily temperatures from its nearest areas, weighted by inverse squared distance.

    The neighbours are fixed across all days. A neighbour contributes only on days when ``max_temp >= min_temp``.
    """
    area_names = daily.select(col("area_name").alias("location_name_zh")).distinct()
    area_locations = _filter_unique_names(catalog).join(area_names, "location_name_zh")
    probes = _to_cartesian_points(
        deduplicate_stations(stations, "latitude", "longitude"), col("station_name")
    )
    sites = _to_cartesian_points(
        area_locations, struct("location_id", "location_name_zh")
    )
    nearest = find_nearest_sites(probes, sites, radius_km, neighbours)
    nearest = nearest.selectExpr(
        "probe as station_name", "site.location_name_zh as area_name", "distance_km"
    )
    monthly = Lookup.of(
        _pack_monthly_arrays(
            deduplicate_daily(daily, *TEMPERATURE_COLUMNS).filter(
                "max_temp >= min_temp"
            )
        ),
        "area_name",
    )
    # Repartition by station before the join fans out by month, and explode into days only after the last shuffle.
    repartitioned = checkpoint(nearest).repartition(
        stations.sparkSession.sparkContext.defaultParallelism, "station_name"
    )
    neighbour_months = monthly.join(repartitioned, "station_name").repartition(
        "station_name"
    )
    neighbour = struct(
        "distance_km",
        (greatest("distance_km", lit(1)) ** -2).alias("weight"),
        *TEMPERATURE_COLUMNS,
    )
    sorted_neighbours = sort_array(collect_list(neighbour)).alias("around")
    return _compute_weighted_daily_means(
        neighbour_months.groupBy("station_name", "month_start").agg(sorted_neighbours),
        neighbours,
    )


def cluster_nearby_stations(stations: DataFrame, radius_km: float = 0.5) -> DataFrame:
    """Cluster station records that are transitively within ``radius_km``, such as the halls of one station."""
    clusters = cluster_by_proximity(
        _to_cartesian_points(stations, col("id")), radius_km
    )
    return stations.join(clusters, "id", "left").select(
        "id",
        "station_name",
        coalesce("cluster", "id").alias("site_id"),
        coalesce("size", lit(1)).alias("site_size"),
    )


def _pack_monthly_arrays(daily: DataFrame) -> DataFrame:
    """Return one row per area and month, with each temperature as an array indexed by day and null for missing days."""
    entry = struct(zeroifnull(F.day("wdate") - 1), struct(*TEMPERATURE_COLUMNS))
    monthly = (
        daily.withColumn("month_start", truncate_to_month(col("wdate")))
        .repartition("area_name", "month_start")
        .groupBy("area_name", "month_start")
        .agg(map_from_entries(collect_list(entry)).alias("by_day"))
        .withColumn(
            "days", transform(_day_offsets(), lambda day: try_element_at("by_day", day))
        )
    )
    return monthly.select(
        "area_name",
        "month_start",
        *(col(f"days.{name}").alias(name) for name in TEMPERATURE_COLUMNS),
    )


def _compute_weighted_daily_means(monthly: DataFrame, neighbours: int) -> DataFrame:
    """Explode the monthly arrays in ``around`` (nearest first) into daily weighted means, dropping days without data."""
    day = col("day")
    neighbour_areas = [get("around", index) for index in range(max(neighbours, 1))]

    def get_contributor_values(field: str) -> list[Column]:
        return [
            when(get(area["max_temp"], day).isNotNull(), area[field])
            for area in neighbour_areas
        ]

    def compute_weighted_mean(name: str) -> Column:
        weighted_sum = sum(
            zeroifnull(area["weight"] * get(area[name], day))
            for area in neighbour_areas
        )
        return try_divide(
            weighted_sum, sum(map(zeroifnull, get_contributor_values("weight")))
        ).alias(name)

    daily = monthly.withColumn("day", explode(_day_offsets())).select(
        "station_name",
        date_add("month_start", day).alias("wdate"),
        sum(
            weight.isNotNull().cast("int")
            for weight in get_contributor_values("weight")
        ).alias("contributors"),
        coalesce(*get_contributor_values("distance_km")).alias("nearest_km"),
        *map(compute_weighted_mean, TEMPERATURE_COLUMNS),
    )
    return daily.filter(col("contributors") > 0)


def _day_offsets() -> Column:
    return sequence(lit(0), lit(MAX_DAYS_IN_MONTH - 1))


def _filter_unique_names(catalog: DataFrame) -> DataFrame:
    by_name = catalog.filter(col("location_name_zh").isNotNull()).groupBy(
        "location_name_zh"
    )
    aggregates = (
        F.min(name).alias(name) for name in ("location_id", "latitude", "longitude")
    )
    return (
        by_name.agg(count("*").alias("namesakes"), *aggregates)
        .filter("namesakes = 1")
        .drop("namesakes")
    )


def _to_cartesian_points(df: DataFrame, id_column: Column) -> DataFrame:
    latitude = col("latitude")
    longitude = col("longitude")
    valid_df = df.filter(is_valid_coordinate(latitude, longitude))
    return valid_df.select(
        id_column.alias("id"), to_point(latitude, longitude).alias("point")
    )
