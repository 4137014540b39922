"""Parse the current conditions feed: one small JSON response per poll, with every value encoded as a string."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, to_json, when

from skyledger.feeds.records import to_records, transport_failure_reason
from skyledger.functions.documents import parse_object
from skyledger.functions.text import parse_decimal, parse_integer
from skyledger.functions.times import parse_offset_time
from skyledger.operators.frames import with_column_evaluated_once
from skyledger.operators.lookup import Lookup
from skyledger.schemas import CURRENT_REPLIES, CURRENT_SOURCE

SUCCESS_CODE = "200"

# (hourly table column, field in the response's "now" object, parser). Every field must parse.
REQUIRED_FIELDS = (
    ("obs_time", "obsTime", parse_offset_time),
    ("temperature", "temp", parse_integer),
    ("feels_like", "feelsLike", parse_integer),
    ("dewpoint", "dew", parse_integer),
    ("humidity", "humidity", parse_integer),
    ("wind_dir", "wind360", parse_integer),
    ("wind_speed", "windSpeed", parse_integer),
    ("precip", "precip", parse_decimal),
)
# Nullable fields that are copied without parsing.
TEXT_FIELDS = (("wind", "windDir"), ("weather", "text"))

OBSERVED_COLUMNS = [column for column, *_ in REQUIRED_FIELDS + TEXT_FIELDS]
_NOW_FIELDS_DDL = ", ".join(
    f"{field}: string" for _, field, *_ in REQUIRED_FIELDS + TEXT_FIELDS
)
# Read code as a variant to distinguish the number 200 from the string "200", which indicates success.
REPLY_SCHEMA = f"struct<code: variant, now: struct<{_NOW_FIELDS_DDL}>>"


def with_parsed_reply(replies: DataFrame) -> DataFrame:
    """Add the parsed ``reply``, and a ``failure`` reason for transport errors, malformed JSON and provider errors."""
    parsed = with_column_evaluated_once(
        replies, "reply", parse_object(col("body"), REPLY_SCHEMA)
    )
    failure = (
        transport_failure_reason()
        .when(col("reply").isNull(), "bad_json")
        .when(~to_json("reply.code").eqNullSafe(f'"{SUCCESS_CODE}"'), "provider_error")
    )
    return parsed.withColumn("failure", failure)


def with_observation(replies: DataFrame) -> DataFrame:
    """Add the typed observation columns. ``failure`` also reports the first required field that fails to parse."""
    now = col("reply.now")
    typed = with_parsed_reply(replies).withColumns(
        {
            **{column: parse(now[field]) for column, field, parse in REQUIRED_FIELDS},
            **{column: now[field] for column, field in TEXT_FIELDS},
        }
    )
    parse_failures = (
        when(col(column).isNull(), f"bad_{column}") for column, *_ in REQUIRED_FIELDS
    )
    return typed.withColumn("failure", coalesce("failure", *parse_failures))


def build_current_records(replies: DataFrame, locations: DataFrame) -> DataFrame:
    """Build hourly table records from the responses for the tracked ``locations`` (``location_id``, ``area``)."""
    tracked_replies = Lookup.of(
        locations.select("location_id", "area"), "location_id"
    ).join(replies, "reply_id")
    return to_records(
        with_observation(tracked_replies),
        CURRENT_REPLIES,
        "area",
        lit(None).cast("string").alias("code"),
        *OBSERVED_COLUMNS,
        lit(None).cast("double").alias("pressure"),
        lit(CURRENT_SOURCE).alias("source"),
        reason=col("failure"),
        detail=col("body"),
    )
