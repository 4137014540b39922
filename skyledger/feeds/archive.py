"""Parse the hourly archive feed: one JSON file per city and month, in imperial units."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    lit,
    posexplode_outer,
    to_json,
    when,
    zeroifnull,
)

from skyledger.feeds.city_codes import match_cities
from skyledger.feeds.records import to_records
from skyledger.functions.documents import parse_listing
from skyledger.functions.times import from_epoch_seconds, truncate_to_month
from skyledger.functions.units import to_celsius, to_kilometres_per_hour
from skyledger.operators.frames import with_column_evaluated_once
from skyledger.operators.lookup import Lookup
from skyledger.schemas import ARCHIVE_FILES, ARCHIVE_SOURCE

# Integer fields are also declared as doubles, because Spark would parse 75.0 as null in an integer field.
OBSERVATION_SCHEMA = """struct<
    valid_time_gmt: double, temp: double, feels_like: double, dewPt: double, rh: double, wdir_cardinal: string,
    wdir: double, wspd: double, pressure: double, precip_total: double, wx_phrase: string>"""


def with_observations(files: DataFrame, schema: str = "struct<>") -> DataFrame:
    """Add each file's ``observations`` array, and a ``failure`` reason if it is missing.

    Only the fields in ``schema`` are parsed; the default schema has none.
    """
    parsed = with_column_evaluated_once(
        files, "_document", parse_listing(col("body"), "observations", schema)
    )
    observations = col("_document.observations")
    failure = (
        when(col("body").isNull(), "no_answer")
        .when(col("_document").isNull(), "bad_json")
        .when(observations.isNull(), "no_observations")
    )
    return parsed.withColumns({"observations": observations, "failure": failure}).drop(
        "_document"
    )


def is_complete() -> Column:
    """Check whether a file was fetched after its month ended. Files with no fetch time are treated as complete."""
    return col("fetched_at").isNull() | (
        truncate_to_month(col("fetched_at")) > col("month_start")
    )


def with_city_codes(files: DataFrame, areas: DataFrame) -> DataFrame:
    """Add each file's city ``code`` and match ``state``. The code is null unless the match is unique."""
    return Lookup.of(match_cities(files, "city", areas).drop("matches"), "city").join(
        files, "file_id"
    )


def archive_records(
    files: DataFrame, time_zone: str, *passthrough_columns: str
) -> DataFrame:
    """Build hourly table records in metric units from the output of ``with_city_codes``.

    Pressure and precipitation stay in inches. Unusable files, files without a unique city code and observations
    without a timestamp are flagged as bad records. Each record keeps the ``passthrough_columns`` of its file.
    """
    parsed = with_observations(files, OBSERVATION_SCHEMA)
    failure = coalesce(
        "failure", when(col("code").isNull(), concat("state", lit("_city")))
    )
    observations = parsed.select(
        "file_id",
        "city",
        "code",
        *passthrough_columns,
        failure.alias("failure"),
        when(failure.isNotNull(), col("body")).alias("failed_body"),
        when(failure.isNull(), col("observations")).alias("observations"),
    ).select("*", posexplode_outer("observations").alias("index", "seen"))
    observation = col("seen")
    return to_records(
        observations.filter(
            col("index").isNotNull() | col("failure").isNotNull()
        ).withColumn(
            "obs_time", from_epoch_seconds(observation["valid_time_gmt"], time_zone)
        ),
        ARCHIVE_FILES,
        col("city").alias("area"),
        "code",
        "obs_time",
        to_celsius(observation["temp"]).alias("temperature"),
        to_celsius(observation["feels_like"]).alias("feels_like"),
        to_celsius(observation["dewPt"]).alias("dewpoint"),
        observation["rh"].try_cast("int").alias("humidity"),
        observation["wdir_cardinal"].alias("wind"),
        observation["wdir"].try_cast("int").alias("wind_dir"),
        to_kilometres_per_hour(observation["wspd"]).alias("wind_speed"),
        observation["pressure"].alias("pressure"),
        coalesce(observation["precip_total"], lit(0.0)).alias("precip"),
        observation["wx_phrase"].alias("weather"),
        lit(ARCHIVE_SOURCE).alias("source"),
        *passthrough_columns,
        position=col("index") + 1,
        reason=coalesce("failure", when(col("obs_time").isNull(), "no_time")),
        detail=coalesce("failed_body", to_json(observation)),
    )


def extract_observation_times(files: DataFrame, time_zone: str) -> DataFrame:
    """Return ``city``, ``file_id`` and ``obs_time`` for every observation with a timestamp."""
    epoch_seconds = with_observations(files, "struct<valid_time_gmt: double>").select(
        "city", "file_id", explode("observations.valid_time_gmt").alias("second")
    )
    timestamps = epoch_seconds.select(
        "city",
        "file_id",
        from_epoch_seconds(col("second"), time_zone).alias("obs_time"),
    )
    return timestamps.filter(col("obs_time").isNotNull())


def profile_fields(files: DataFrame) -> DataFrame:
    """Count populated, null and absent values per month and JSON field, including fields outside the schema."""
    fields = (
        with_observations(files, "map<string, string>")
        .select("month_start", explode("observations").alias("seen"))
        .filter(col("seen").isNotNull())
        .select(
            "month_start", posexplode_outer("seen").alias("index", "field", "value")
        )
    )
    # Count each observation once, on its row with index 0 (or a null index if the observation is empty).
    counts = fields.groupBy("month_start", "field").agg(
        count("value").alias("filled"),
        count_if(col("value").isNull()).alias("nulls"),
        count_if(zeroifnull("index") == 0).alias("opened"),
    )
    observation_count = F.sum("opened").over(Window.partitionBy("month_start"))
    return (
        counts.withColumn("absent", observation_count - col("filled") - col("nulls"))
        .filter(col("field").isNotNull())
        .drop("opened")
    )
