"""DuckDB reference SQL for the hourly feed queries."""

from skyledger.queries.shared_sql import (
    ARCHIVE_OBSERVATIONS,
    HOURLY_COLUMNS,
    POLLS,
    TIMED_OBSERVATIONS,
    TODAY,
    city_codes_sql,
    unique_list_entries_sql,
    deduplicate_sql,
    month_start_sql,
    list_names_sql,
    with_parsed_json_sql,
)

_USABLE_FILES = f"""(
    SELECT *, fetched_at IS NULL OR {month_start_sql("fetched_at")} > month_start AS complete
    FROM {with_parsed_json_sql("archive_files")} WHERE json_type(doc, '$.observations') = 'ARRAY')"""

_CSV_LINES = r"""(
    SELECT file_id, line_no, line, list_transform(string_split(line, ','), lambda f: nullif(nullif(f, 'None'), '')) AS f
    FROM (SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
        FROM (SELECT file_id, string_split_regex(body, '\r?\n') AS lines FROM saved_files WHERE kind = 'hourly_csv'))
    WHERE line_no > 1 AND line <> '')"""

_NUMERIC_LINES = rf"""(
    FROM {_CSV_LINES}
    WHERE len(f) = 14
        AND len(list_filter([f[4], f[5], f[6], f[7], f[9], f[10]], lambda v: NOT regexp_full_match(v, '[+-]?\d+'))) = 0
        AND len(list_filter([f[11], f[12]], lambda v: NOT regexp_full_match(v, '[+-]?\d+(\.\d+)?'))) = 0)"""


def _new_observations_sql(incoming_rows: str, order_by: str) -> str:
    return f"""
        SELECT {HOURLY_COLUMNS} FROM {deduplicate_sql(incoming_rows, "area, obs_time", order_by)} offered
        ANTI JOIN weather_hourly USING (area, obs_time)"""


def _archive_rows_sql(areas_table: str) -> str:
    def to_celsius_sql(field: str) -> str:
        return f"round_even(((seen ->> '{field}')::DOUBLE - 32) / 1.8::DOUBLE, 0)::INT"

    return f"""(
        SELECT file_id, element_no, city AS area, code, obs_time, {to_celsius_sql("temp")} AS temperature,
            {to_celsius_sql("feels_like")} AS feels_like, {to_celsius_sql("dewPt")} AS dewpoint, (seen ->> 'rh')::INT AS humidity,
            seen ->> 'wdir_cardinal' AS wind, (seen ->> 'wdir')::INT AS wind_dir,
            round_even((seen ->> 'wspd')::DOUBLE * 1.609344::DOUBLE, 0)::INT AS wind_speed,
            (seen ->> 'pressure')::DOUBLE AS pressure, coalesce((seen ->> 'precip_total')::DOUBLE, 0) AS precip,
            seen ->> 'wx_phrase' AS weather, '0' AS source
        FROM {TIMED_OBSERVATIONS} observations
        JOIN {city_codes_sql("SELECT city FROM archive_files", areas_table)} codes ON codes.name = city)"""


def new_archive_rows_sql(areas_table: str) -> str:
    return _new_observations_sql(_archive_rows_sql(areas_table), "file_id, element_no")


ARCHIVE_LOCATION_IDS = rf"""
    WITH answered AS (
        SELECT area_name, page_id, nullif(regexp_extract(body, 'class="station-id">\((.+?)\)', 1), '') AS station
        FROM web_pages WHERE kind = 'location' AND status < 400)
    SELECT name AS city, detail AS slug, station || ':9:CN' AS location_id, page_id,
        CASE WHEN station IS NOT NULL THEN 'found'
            WHEN name IN (SELECT area_name FROM answered) THEN 'no_id' ELSE 'no_page' END AS state
    FROM {unique_list_entries_sql("archive_cities")} cities
    LEFT JOIN {deduplicate_sql("(FROM answered WHERE station IS NOT NULL)", "area_name", "page_id DESC")} newest
        ON area_name = name"""

ARCHIVE_REQUEST_PLAN = f"""
    SELECT city, month_start, location_id, 'e' AS units, strftime(month_start, '%Y%m%d') AS start_date,
        strftime(last_day(month_start), '%Y%m%d') AS end_date, strftime(month_start, '%Y-%-m.json') AS file_name
    FROM (SELECT city, location_id, month::DATE AS month_start
        FROM ({ARCHIVE_LOCATION_IDS}), range(DATE '2012-01-01', {TODAY}, INTERVAL 1 MONTH) months(month)
        WHERE state = 'found') wanted
    ANTI JOIN (FROM {_USABLE_FILES} WHERE complete) landed USING (city, month_start)"""

ARCHIVE_REFETCH_PLAN = f"""
    SELECT requests.*, if(held.city IS NULL, 'absent', 'fetched_early') AS reason
    FROM ({ARCHIVE_REQUEST_PLAN}) requests
    LEFT JOIN (SELECT city, {month_start_sql("month_start")} AS first_day, bool_or(complete) AS landed
        FROM {_USABLE_FILES} GROUP BY ALL) held ON held.city = requests.city AND first_day = month_start
    WHERE landed IS NOT TRUE"""

ARCHIVE_STORE_PAYLOADS = f"""
    SELECT city, year(month_start)::INT AS year, month(month_start)::INT AS month, file_id, complete,
        json_array_length(doc, '$.observations')::INT AS observations, sha256(body) AS body_sha256
    FROM {deduplicate_sql(_USABLE_FILES, "city, year(month_start), month(month_start)", "complete DESC, file_id")}"""

ARCHIVE_FIELD_PROFILE = f"""
    WITH objects AS (FROM {ARCHIVE_OBSERVATIONS} WHERE json_type(seen) = 'OBJECT'),
    fields AS (
        SELECT month_start, field, count(seen ->> field) AS filled, count(*) AS present
        FROM (SELECT month_start, seen, unnest(json_keys(seen)) AS field FROM objects) GROUP BY ALL)
    SELECT month_start, field, filled, present - filled AS "nulls", total - present AS absent
    FROM fields JOIN (SELECT month_start, count(*) AS total FROM objects GROUP BY ALL) totals USING (month_start)"""

ARCHIVE_LOAD_HOURLY = new_archive_rows_sql("areas")

ARCHIVE_APPEND_CSV = f"""
    SELECT {HOURLY_COLUMNS} FROM {deduplicate_sql(_archive_rows_sql("areas"), "area, obs_time", "file_id, element_no")}
    WHERE area NOT IN (SELECT split_part(line, ',', 1) FROM {_CSV_LINES})"""

HOURLY_CSV_MERGE = _new_observations_sql(
    f"""(
    SELECT file_id, line_no, f[1] AS area, f[2] AS code, try_strptime(f[3], '%Y-%m-%d %H:%M:%S') AS obs_time,
        f[4]::INT AS temperature, f[5]::INT AS feels_like, f[6]::INT AS dewpoint, f[7]::INT AS humidity, f[8] AS wind,
        f[9]::INT AS wind_dir, f[10]::INT AS wind_speed, f[11]::DOUBLE AS pressure, f[12]::DOUBLE AS precip,
        f[13] AS weather, f[14] AS source
    FROM {_NUMERIC_LINES} WHERE area IS NOT NULL AND obs_time IS NOT NULL AND source IS NOT NULL)""",
    "file_id, line_no",
)

HOURLY_CSV_QUOTED_EXPORT = f"""
    SELECT array_to_string(list_transform(f, lambda v, i: CASE
        WHEN v IS NULL THEN '""'
        WHEN i IN (4, 5, 6, 7, 9, 10) THEN v::INT::VARCHAR
        WHEN i IN (11, 12) THEN v::DOUBLE::VARCHAR
        ELSE '"' || replace(v, '"', '""') || '"' END), ',') AS line
    FROM {_NUMERIC_LINES}"""

CITY_LOOKUP = f"""
    SELECT *, CASE matches WHEN 0 THEN 'missing' WHEN 1 THEN 'single' ELSE 'multiple' END AS state
    FROM (SELECT name, location_id, (count(location_id) OVER (PARTITION BY name))::INT AS matches
        FROM {list_names_sql("current_areas")} allowed LEFT JOIN city_catalog ON location_name_zh = name)"""

CURRENT_REQUEST_PLAN = f"SELECT name AS area, location_id, 'en' AS lang FROM ({CITY_LOOKUP}) WHERE matches = 1"

CURRENT_INGEST = _new_observations_sql(
    rf"""(
    WITH texts AS (
        SELECT reply_id, area, doc -> 'now' AS seen, seen ->> 'obsTime' AS time_text,
            seen ->> ['temp', 'feelsLike', 'dew', 'humidity', 'wind360', 'windSpeed'] AS number_texts
        FROM {POLLS} polls JOIN ({CURRENT_REQUEST_PLAN}) tracked USING (location_id) WHERE succeeded)
    SELECT reply_id, area, NULL::VARCHAR AS code, try_strptime(time_text[:16], '%Y-%m-%dT%H:%M') AS obs_time,
        list_transform(number_texts, lambda v: TRY_CAST(regexp_extract(v, '^[+-]?\d+$') AS INT)) AS n,
        n[1] AS temperature, n[2] AS feels_like, n[3] AS dewpoint, n[4] AS humidity, seen ->> 'windDir' AS wind,
        n[5] AS wind_dir, n[6] AS wind_speed, NULL::DOUBLE AS pressure, TRY_CAST(seen ->> 'precip' AS DOUBLE) AS precip,
        seen ->> 'text' AS weather, '1' AS source
    FROM texts
    WHERE obs_time IS NOT NULL AND regexp_full_match(time_text[17:], 'Z|[+-]\d\d:?\d\d')
        AND list_count(n) = 6 AND isfinite(precip))""",
    "reply_id",
)
