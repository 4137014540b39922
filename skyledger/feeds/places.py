"""Parse place search results: ranked geocoder candidates for a station name, from API responses or saved dumps."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    get,
    lit,
    min_by,
    posexplode,
    posexplode_outer,
    regexp_extract,
    replace,
    size,
    split,
    struct,
    to_json,
    transform,
    when,
)

from skyledger.feeds.records import to_records, transport_failure_reason
from skyledger.functions.documents import (
    parse_elements,
    parse_fields,
    parse_listing,
    parse_strict,
)
from skyledger.functions.text import parse_decimal
from skyledger.operators.frames import with_column_evaluated_once
from skyledger.schemas import PLACE_REPLIES, SAVED_FILES, STATIONS

# Geocoder type codes: the exact railway station code, the prefix of all railway types, and the types to search for.
RAILWAY_STATION_TYPECODE = "150200"
RAILWAY_TYPECODE_PREFIX = "1502"
SEARCH_TYPES = "150200|150600"
# Pattern for a remark in a candidate's name, and the padding that extends a six-character adcode to an area code.
PARENTHETICAL_PATTERN = r"(?d)\((.+?)\)"
ADCODE_PADDING = "000000"

CANDIDATE_SCHEMA = """struct<
    name: string, typecode: string, pname: string, cityname: string, adname: string, adcode: string,
    address: string, location: string>"""

PICKED = "picked"
EMPTY = "empty"
NO_RAILWAY = "no_railway"
RETRY = "retry"


def is_railway_station(candidate: Column) -> Column:
    """Check whether the type code exactly matches the railway station code."""
    return candidate["typecode"] == RAILWAY_STATION_TYPECODE


def is_railway(candidate: Column) -> Column:
    """Check whether the type code has the railway prefix, which also matches station halls, exits and yards."""
    return candidate["typecode"].startswith(RAILWAY_TYPECODE_PREFIX)


def first_matching_candidate(
    candidates: Column, predicate: Callable[[Column], Column]
) -> Column:
    """Return the highest-ranked candidate that satisfies ``predicate``, or null if none does."""
    return get(F.filter(candidates, predicate), 0)


def with_candidates(responses: DataFrame) -> DataFrame:
    """Add each response's parsed ``candidates``, and a ``failure`` reason if the response is unusable."""
    parsed = with_column_evaluated_once(
        responses, "_document", parse_listing(col("body"), "pois", CANDIDATE_SCHEMA)
    )
    candidates = col("_document.pois")
    failure = (
        transport_failure_reason()
        .when(col("_document").isNull(), "bad_json")
        .when(candidates.isNull(), "no_pois")
    )
    return parsed.withColumns({"candidates": candidates, "failure": failure}).drop(
        "_document"
    )


def explode_ranked_candidates(responses: DataFrame) -> DataFrame:
    """Return one row per candidate, flagging each response's first exact match and first prefix match."""
    successful = with_candidates(responses).filter(col("failure").isNull())
    exploded = successful.select(
        "reply_id",
        "keywords",
        "candidates",
        array_position(transform("candidates", is_railway_station), True).alias(
            "exact"
        ),
        array_position(transform("candidates", is_railway), True).alias("prefix"),
    ).select("*", posexplode("candidates").alias("index", "candidate"))
    position = col("index") + 1
    return exploded.select(
        "reply_id",
        position.alias("position"),
        "keywords",
        "candidate.name",
        "candidate.typecode",
        (position == col("exact")).alias("exact_pick"),
        (position == col("prefix")).alias("prefix_pick"),
    )


def search_outcomes(parsed_responses: DataFrame) -> DataFrame:
    """Resolve each search from its first successful response. Takes batch or streaming ``with_candidates`` output.

    ``outcome`` is ``picked`` (with the selected candidate in ``pick``), ``empty``, ``no_railway``, or ``retry``
    if every response so far has failed.
    """
    successful_reply_id = when(col("failure").isNull(), col("reply_id"))
    match_result = struct(
        size("candidates").alias("offered"),
        first_matching_candidate(col("candidates"), is_railway).alias("pick"),
    )
    searches = parsed_responses.groupBy("keywords").agg(
        count("*").alias("replies"),
        count("failure").alias("failures"),
        F.min(successful_reply_id).alias("deciding_reply_id"),
        min_by(match_result, successful_reply_id).alias("verdict"),
    )
    outcome = (
        when(col("deciding_reply_id").isNull(), RETRY)
        .when(col("verdict.offered") == 0, EMPTY)
        .when(col("verdict.pick").isNull(), NO_RAILWAY)
        .otherwise(PICKED)
    )
    return searches.withColumns({"outcome": outcome, "pick": col("verdict.pick")}).drop(
        "verdict"
    )


def find_unmatched_searches(outcomes: DataFrame) -> DataFrame:
    """Return the ``keywords`` that matched no railway station, with the ``reason``."""
    return outcomes.filter(col("outcome").isin(EMPTY, NO_RAILWAY)).select(
        "keywords", col("outcome").alias("reason")
    )


def build_geocoded_records(
    outcomes: DataFrame, *passthrough_columns: str, pad_adcode: bool = True
) -> DataFrame:
    """Build records for the station table from the searches that matched a candidate."""
    matches = outcomes.filter(col("outcome") == PICKED).withColumnRenamed(
        "deciding_reply_id", "reply_id"
    )
    return to_records(
        _with_station_columns(matches, pad_adcode),
        PLACE_REPLIES,
        *STATIONS.data_columns,
        *passthrough_columns,
        reason=_candidate_rejection_reason(),
        detail=to_json("pick"),
    )


def build_dump_records(files: DataFrame, pad_adcode: bool = False) -> DataFrame:
    """Build records for the station table from dumps, which are JSON objects mapping a name to its candidates.

    Malformed files, entries without an exact railway station match and matches that fail validation are rejected.
    """
    dumps = with_column_evaluated_once(
        files, "dump", parse_strict(col("body"), "map<string, string>")
    )
    is_malformed = col("unreadable")
    entries = (
        dumps.withColumn("unreadable", col("dump").isNull())
        .withColumn("failed_body", when(is_malformed, col("body")))
        .select(
            "file_id",
            "unreadable",
            "failed_body",
            posexplode_outer("dump").alias("index", "searched", "found"),
        )
        .filter(is_malformed | col("index").isNotNull())
    )
    candidates = parse_elements(
        parse_fields(col("found"), "array<string>"), CANDIDATE_SCHEMA
    )
    matches = with_column_evaluated_once(
        entries, "pick", first_matching_candidate(candidates, is_railway_station)
    )
    return to_records(
        _with_station_columns(matches, pad_adcode),
        SAVED_FILES,
        *STATIONS.data_columns,
        position=col("index") + 1,
        reason=when(is_malformed, "bad_json")
        .when(col("pick").isNull(), NO_RAILWAY)
        .otherwise(_candidate_rejection_reason()),
        detail=coalesce("failed_body", concat_ws(": ", "searched", "found")),
    )


def _with_station_columns(matches: DataFrame, pad_adcode: bool) -> DataFrame:
    name = col("pick.name")
    coordinates = split("pick.location", ",")
    longitude, latitude = (
        when(
            size(coordinates) == 2,
            parse_decimal(get(coordinates, index), "decimal(9,6)"),
        )
        for index in range(2)
    )
    return matches.withColumns(
        {
            "station_name": replace(
                name, regexp_extract(name, PARENTHETICAL_PATTERN, 0)
            ),
            "pname": col("pick.pname"),
            "city_name": col("pick.cityname"),
            "adname": col("pick.adname"),
            "address": col("pick.address"),
            "adcode": concat("pick.adcode", lit(ADCODE_PADDING if pad_adcode else "")),
            "longitude": longitude,
            "latitude": latitude,
            "remark": regexp_extract(name, PARENTHETICAL_PATTERN, 1),
        }
    )


def _candidate_rejection_reason() -> Column:
    missing_coordinates = col("longitude").isNull() | col("latitude").isNull()
    return when(col("station_name").isNull(), "no_name").when(
        missing_coordinates, "bad_location"
    )
