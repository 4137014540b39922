"""DuckDB reference SQL for the station queries."""

from skyledger.queries.areas_sql import AREA_ANCESTORS
from skyledger.queries.shared_sql import (
    FIRST_CONCLUSIVE_REPLIES,
    SEARCH_REPLIES,
    UNIQUE_AREAS,
    UNIQUE_DAYS,
    UNIQUE_STATIONS,
    city_codes_sql,
    unique_list_entries_sql,
    deduplicate_sql,
    month_start_sql,
    list_names_sql,
    with_parsed_json_sql,
)

_REJECTED_NAMES = list_names_sql("rejected_stations")
_REQUESTED_STATIONS = f"(SELECT name || '站' AS keywords, entry_id, detail AS city_name FROM {unique_list_entries_sql('station_list')})"
HAS_VALID_COORDINATES = "latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180"
DISTANCE_KM = """2 * 6371 * asin(least(1, sqrt(
    sin(radians(a.latitude::DOUBLE - b.latitude::DOUBLE) / 2) ^ 2 + cos(radians(a.latitude)) * cos(radians(b.latitude))
    * sin(radians(a.longitude::DOUBLE - b.longitude::DOUBLE) / 2) ^ 2)))"""


def _pending_searches_sql(stations_table: str) -> str:
    return f"""(
        FROM {_REQUESTED_STATIONS} WHERE keywords NOT IN (SELECT station_name FROM {stations_table}) AND keywords NOT IN {_REJECTED_NAMES})"""


def _new_stations_sql(
    selected_candidates: str, adcode_suffix: str, order_by: str, stations_table: str
) -> str:
    cleaned = rf"""(
        SELECT *, replace(pick ->> 'name', regexp_extract(pick ->> 'name', '\(.+?\)'), '') AS station_name,
            string_split(pick ->> 'location', ',') AS place,
            TRY_CAST(place[1] AS DECIMAL(9, 6)) AS longitude, TRY_CAST(place[2] AS DECIMAL(9, 6)) AS latitude
        FROM {selected_candidates} WHERE station_name IS NOT NULL AND len(place) = 2 AND longitude + latitude IS NOT NULL)"""
    return rf"""
        SELECT station_name, coalesce(pick ->> 'pname', '') AS pname, coalesce(pick ->> 'cityname', '') AS city_name,
            coalesce(pick ->> 'adname', '') AS adname, coalesce(pick ->> 'address', '') AS address,
            coalesce((pick ->> 'adcode') || '{adcode_suffix}', '') AS adcode, longitude, latitude,
            regexp_extract(pick ->> 'name', '\((.+?)\)', 1) AS remark
        FROM {deduplicate_sql(cleaned, "station_name", order_by)} offered ANTI JOIN {stations_table} held USING (station_name)"""


def geocoded_stations_sql(stations_table: str) -> str:
    selected_candidates = f"(FROM {_pending_searches_sql(stations_table)} pending JOIN {FIRST_CONCLUSIVE_REPLIES} replies USING (keywords))"
    return _new_stations_sql(selected_candidates, "000000", "entry_id", stations_table)


STATION_SEARCH_PLAN = (
    f"SELECT *, '150200|150600' AS types FROM {_pending_searches_sql('stations')}"
)

PLACE_CANDIDATES = f"""
    WITH listed AS (
        SELECT reply_id, keywords, unnest(pois) AS poi, generate_subscripts(pois, 1)::INT AS place
        FROM {SEARCH_REPLIES} WHERE conclusive),
    typed AS (SELECT *, poi ->> 'name' AS name, poi ->> 'typecode' AS typecode FROM listed)
    SELECT reply_id, place AS "position", keywords, name, typecode,
        place IS NOT DISTINCT FROM min(place) FILTER (typecode = '150200') OVER reply AS exact_pick,
        place IS NOT DISTINCT FROM min(place) FILTER (starts_with(typecode, '1502')) OVER reply AS prefix_pick
    FROM typed WINDOW reply AS (PARTITION BY reply_id)"""

STATION_GEOCODE = geocoded_stations_sql("stations")

STATION_DUMP_LOAD = _new_stations_sql(
    f"""(
    SELECT file_id, entry_no,
        list_filter(json_extract(found, '$[*]'), lambda poi: (poi ->> 'typecode') = '150200')[1] AS pick
    FROM (SELECT file_id, unnest(entries) AS found, generate_subscripts(entries, 1) AS entry_no
        FROM (SELECT file_id, doc -> '$.*' AS entries
            FROM {with_parsed_json_sql("(FROM saved_files WHERE kind = 'station_dump')")})))""",
    "",
    "file_id, entry_no",
    "stations",
)

STATION_REJECT_LEDGER = f"""
    SELECT name AS keywords, false AS is_new, NULL::VARCHAR AS reason FROM {_REJECTED_NAMES}
    UNION ALL
    SELECT keywords, true, if(len(pois) = 0, 'empty', 'no_railway')
    FROM {_pending_searches_sql("stations")} pending JOIN {FIRST_CONCLUSIVE_REPLIES} replies USING (keywords) WHERE pick IS NULL"""

STATION_GEOCODE_PROGRESS = f"""
    SELECT city_name, count(*) AS wanted, count(*) FILTER (stage = 'stored') AS "stored",
        count(*) FILTER (stage = 'rejected') AS rejected, count(*) FILTER (stage = 'answered') AS answered,
        count(*) FILTER (stage = 'failed') AS failed, count(*) FILTER (stage = 'unrequested') AS unrequested
    FROM (SELECT city_name, CASE
            WHEN keywords IN (SELECT station_name FROM stations) THEN 'stored'
            WHEN keywords IN {_REJECTED_NAMES} THEN 'rejected'
            WHEN keywords IN (SELECT keywords FROM {SEARCH_REPLIES} WHERE conclusive) THEN 'answered'
            WHEN keywords IN (SELECT keywords FROM place_replies) THEN 'failed' ELSE 'unrequested' END AS stage
        FROM {_REQUESTED_STATIONS})
    GROUP BY city_name"""

STATION_ENDLESS_SEARCHES = rf"""
    WITH picks AS (
        SELECT keywords, reply_id, coalesce(pick ->> 'location', '') AS place,
            replace(pick ->> 'name', regexp_extract(pick ->> 'name', '\(.+?\)'), '') AS found_name
        FROM {_pending_searches_sql("stations")} pending JOIN {FIRST_CONCLUSIVE_REPLIES} replies USING (keywords) WHERE pick IS NOT NULL)
    SELECT keywords, reply_id, CASE WHEN found_name IS NULL THEN 'no_name'
        WHEN NOT regexp_full_match(place, '-?[\d.]+,-?[\d.]+') THEN 'bad_location'
        WHEN found_name <> keywords THEN 'other_name' END AS cause, found_name
    FROM picks WHERE cause IS NOT NULL"""

STATION_AREA_AUDIT = f"""
    WITH provinces AS {deduplicate_sql(f"(FROM ({AREA_ANCESTORS}) WHERE ancestor_level = 1)", "code", "distance")}
    SELECT coded.id, station_name, code, known.name AS area_name, ancestor_name AS province,
        CASE WHEN adcode = '' THEN 'no_code' WHEN known.id IS NULL THEN 'unknown_code'
            WHEN province IS NULL THEN 'broken_chain'
            WHEN province <> pname THEN 'other_province' ELSE 'ok' END AS state
    FROM (SELECT *, if(length(adcode) = 6, adcode || '000000', adcode) AS code FROM stations) coded
    LEFT JOIN {UNIQUE_AREAS} known USING (code) LEFT JOIN provinces USING (code)"""

STATION_MONTHLY_WEATHER = f"""
    SELECT station_name, {month_start_sql("wdate")} AS month_start, code AS city_code, count(DISTINCT wdate)::INT AS days,
        (count(DISTINCT wdate) FILTER (min_temp < 0))::INT AS frost_days,
        (count(DISTINCT wdate) FILTER (max_temp >= 35))::INT AS heat_days,
        (count(DISTINCT wdate) FILTER (contains(weather, '雪')))::INT AS snow_days
    FROM {UNIQUE_STATIONS} placed
    JOIN {city_codes_sql("SELECT area_name FROM weather_daily")} codes ON code = left(adcode, 4) || '00000000'
    JOIN {UNIQUE_DAYS} counted ON area_name = codes.name
    GROUP BY ALL"""

STATION_NEAREST_CONDITIONS = f"""
    WITH counted AS {UNIQUE_STATIONS},
    latest AS {deduplicate_sql("(FROM weather_hourly WHERE temperature IS NOT NULL)", "area", "obs_time DESC, id")},
    in_range AS (
        SELECT station_name, location_id, {DISTANCE_KM} AS distance_km, obs_time, temperature
        FROM (FROM counted WHERE {HAS_VALID_COORDINATES}) a,
            (FROM city_catalog JOIN latest ON area = location_name_zh WHERE {HAS_VALID_COORDINATES}) b
        WHERE distance_km <= 100)
    SELECT station_name, location_id, distance_km, obs_time, temperature
    FROM counted LEFT JOIN {deduplicate_sql("in_range", "station_name", "round(distance_km, 9), location_id")} nearest
        USING (station_name)"""

STATION_DAILY_INTERPOLATION = f"""
    WITH located AS (
        FROM city_catalog WHERE location_name_zh IN (SELECT area_name FROM weather_daily)
        QUALIFY count(*) OVER (PARTITION BY location_name_zh) = 1),
    neighbours AS (
        SELECT station_name, location_name_zh AS area_name, {DISTANCE_KM} AS km, 1 / greatest(km, 1) ^ 2 AS weight
        FROM (FROM {UNIQUE_STATIONS} WHERE {HAS_VALID_COORDINATES}) a, (FROM located WHERE {HAS_VALID_COORDINATES}) b WHERE km <= 200
        QUALIFY row_number() OVER (PARTITION BY station_name ORDER BY round(km, 9), location_id) <= 3)
    SELECT station_name, wdate, count(*)::INT AS contributors, min(km) AS nearest_km,
        sum(weight * max_temp) / sum(weight) AS max_temp, sum(weight * min_temp) / sum(weight) AS min_temp
    FROM neighbours JOIN (FROM {UNIQUE_DAYS} WHERE max_temp >= min_temp) sound USING (area_name) GROUP BY ALL"""

STATION_SITE_CLUSTERS = f"""
    WITH RECURSIVE placed AS (FROM stations WHERE {HAS_VALID_COORDINATES}),
    neighbours AS MATERIALIZED (SELECT a.id, b.id AS other FROM placed a, placed b WHERE {DISTANCE_KM} <= 0.5),
    reached AS (
        SELECT id, id AS other FROM stations
        UNION SELECT reached.id, neighbours.other FROM reached JOIN neighbours ON neighbours.id = reached.other)
    SELECT id, station_name, min(other) AS site_id, count(*) AS site_size FROM stations JOIN reached USING (id)
    GROUP BY ALL"""
