"""DuckDB SQL for the results of the cross-table queries."""

from skyledger.queries.areas_sql import AREA_TREE_LOAD
from skyledger.queries.daily_sql import DAILY_FULL_BACKFILL, DAILY_INCREMENTAL_UPDATE
from skyledger.queries.feeds_sql import CURRENT_INGEST, new_archive_rows_sql
from skyledger.queries.shared_sql import with_parsed_json_sql
from skyledger.queries.stations_sql import STATION_DUMP_LOAD, geocoded_stations_sql


def _duplicate_rows_sql(table: str, key: str, value_columns: str) -> str:
    return f"""
        SELECT '{table}' AS table_name, id, first(id) OVER by_id AS kept_id,
            ({value_columns}) IS NOT DISTINCT FROM first(({value_columns})) OVER by_id AS identical
        FROM {table} WINDOW by_id AS (PARTITION BY {key} ORDER BY id) QUALIFY id <> kept_id"""


def _length_violations_sql(table: str, **max_lengths: int) -> str:
    return " UNION ALL ".join(
        f"""
        SELECT '{table}' AS table_name, id, '{column}' AS column_name, {max_length} AS max_length,
            length({column})::INT AS actual_length, {column} AS bad_value
        FROM {table} WHERE length({column}) > {max_length}"""
        for column, max_length in max_lengths.items()
    )


def _null_counts_sql(table: str) -> str:
    return f"""
        SELECT '{table}' AS table_name, id, list_sum(list_value(*COLUMNS('_is_null')))::INT AS null_values
        FROM (SELECT id, (COLUMNS(lambda name: name <> 'flags') IS NULL)::INT AS "\\0_is_null" FROM {table})"""


REFRESH_ALL_TABLES = f"""
    WITH new_areas AS MATERIALIZED ({AREA_TREE_LOAD}),
    all_areas AS (SELECT code, name, level FROM areas UNION ALL SELECT code, name, level FROM new_areas),
    backfilled AS MATERIALIZED ({DAILY_FULL_BACKFILL}),
    updated AS (FROM ({DAILY_INCREMENTAL_UPDATE}) offered ANTI JOIN backfilled USING (area_name, wdate)),
    archived AS MATERIALIZED ({new_archive_rows_sql("all_areas")}),
    polled AS (FROM ({CURRENT_INGEST}) offered ANTI JOIN archived USING (area, obs_time)),
    dumped AS MATERIALIZED ({STATION_DUMP_LOAD}),
    all_stations AS (SELECT station_name FROM stations UNION ALL SELECT station_name FROM dumped),
    geocoded AS ({geocoded_stations_sql("all_stations")}),
    loads(step, job, target, held, added) AS (VALUES
        (1, 'area_tree_load', 'areas', (SELECT count(*) FROM areas), (SELECT count(*) FROM new_areas)),
        (2, 'daily_full_backfill', 'weather_daily',
            (SELECT count(*) FROM weather_daily), (SELECT count(*) FROM backfilled)),
        (3, 'daily_incremental_update', 'weather_daily',
            (SELECT count(*) FROM weather_daily), (SELECT count(*) FROM updated)),
        (4, 'archive_load_hourly', 'weather_hourly',
            (SELECT count(*) FROM weather_hourly), (SELECT count(*) FROM archived)),
        (5, 'current_ingest', 'weather_hourly', (SELECT count(*) FROM weather_hourly), (SELECT count(*) FROM polled)),
        (6, 'station_dump_load', 'stations', (SELECT count(*) FROM stations), (SELECT count(*) FROM dumped)),
        (7, 'station_geocode', 'stations', (SELECT count(*) FROM stations), (SELECT count(*) FROM geocoded))),
    runs AS (SELECT *, if(run = 1, added, 0) AS appended FROM loads, (VALUES (1), (2)) numbers(run)),
    totals AS (
        SELECT *, (held + sum(appended) OVER (PARTITION BY target ORDER BY run, step))::BIGINT AS rows_after FROM runs)
    SELECT run, job, target, rows_after - appended AS rows_before, rows_after, appended FROM totals"""

RESPONSE_QUARANTINE = f"""
    WITH responses AS (
        SELECT 'web_pages' AS feed, page_id AS response_id, status, body FROM web_pages
        UNION SELECT 'archive_files', file_id, 200, body FROM archive_files
        UNION SELECT 'current_replies', reply_id, status, body FROM current_replies
        UNION SELECT 'place_replies', reply_id, status, body FROM place_replies)
    SELECT feed, response_id, CASE
        WHEN status >= 400 THEN 'http_error'
        WHEN status IS NULL OR body IS NULL THEN 'no_answer'
        WHEN feed <> 'web_pages' AND doc IS NULL THEN 'bad_json'
        WHEN feed = 'current_replies' AND (doc ->> 'code') IS DISTINCT FROM '200' THEN 'provider_error'
        WHEN feed = 'place_replies' AND json_type(doc, '$.pois') IS DISTINCT FROM 'ARRAY' THEN 'no_pois'
        WHEN feed = 'archive_files' AND json_type(doc, '$.observations') IS DISTINCT FROM 'ARRAY'
            THEN 'no_observations' END AS reason, body
    FROM {with_parsed_json_sql("responses")} WHERE reason IS NOT NULL"""

UNANSWERED_REQUESTS = f"""
    WITH responses AS (
        SELECT 'web_pages' AS feed, page_id AS response_id, kind, area_name AS subject, month_start, fetched_at
        FROM web_pages
        UNION ALL SELECT 'archive_files', file_id, 'archive', city, month_start, fetched_at FROM archive_files
        UNION ALL SELECT 'place_replies', reply_id, 'place', keywords, NULL, fetched_at FROM place_replies)
    SELECT kind, subject, month_start, count(*) AS attempts, max(fetched_at) AS last_attempt,
        first(reason ORDER BY fetched_at DESC NULLS LAST, response_id DESC) AS last_reason
    FROM responses LEFT JOIN ({RESPONSE_QUARANTINE}) failed USING (feed, response_id)
    GROUP BY ALL HAVING count(reason) = count(*)"""

_STATION_VALUE_COLUMNS = (
    "pname, city_name, adname, address, adcode, longitude, latitude, remark"
)
SURPLUS_STORED_ROWS = f"""
    {_duplicate_rows_sql("areas", "code", "name, level, pcode")}
    UNION ALL {_duplicate_rows_sql("weather_daily", "area_name, wdate", "max_temp, min_temp, weather, wind")}
    UNION ALL {_duplicate_rows_sql("stations", "station_name", _STATION_VALUE_COLUMNS)}"""

SCHEMA_VIOLATIONS = f"""
    {_length_violations_sql("areas", code=12, name=15, pcode=12)}
    UNION ALL {_length_violations_sql("weather_daily", area_name=31, weather=31, wind=31)}
    UNION ALL {_length_violations_sql("weather_hourly", area=31, code=12, wind=4, weather=31, source=1)}
    UNION ALL {_length_violations_sql("stations", station_name=7, pname=15, city_name=15, adname=15, adcode=12)}
    UNION ALL {_length_violations_sql("stations", address=255, remark=255)}"""

RECORD_LABELS = """
    SELECT 'areas' AS table_name, id, name AS label FROM areas
    UNION ALL SELECT 'weather_daily', id, area_name || strftime(wdate, ': %Y-%m-%d') FROM weather_daily
    UNION ALL SELECT 'weather_hourly', id, area || strftime(obs_time, ': %Y-%m-%d %H:%M:%S') FROM weather_hourly
    UNION ALL SELECT 'stations', id,
        pname || '-' || city_name || '-' || adname || '-' || station_name || if(remark = '', '', '(' || remark || ')')
    FROM stations"""

DATABASE_PUBLISH = f"""
    SELECT table_name, id, label, null_values
    FROM ({RECORD_LABELS}) labels
    JOIN ({" UNION ALL ".join(map(_null_counts_sql, ("areas", "weather_daily", "weather_hourly", "stations")))}) counts
        USING (table_name, id)
    ANTI JOIN ({SCHEMA_VIOLATIONS}) refused USING (table_name, id)"""
