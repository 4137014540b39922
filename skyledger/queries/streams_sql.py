"""DuckDB reference SQL for the output of the streaming queries after all input has been processed."""

from skyledger.queries.daily_sql import new_days_sql
from skyledger.queries.feeds_sql import ARCHIVE_LOAD_HOURLY, CURRENT_INGEST
from skyledger.queries.shared_sql import (
    FIRST_CONCLUSIVE_REPLIES,
    POLLS,
    SEARCH_REPLIES,
    TIMED_OBSERVATIONS,
    month_start_sql,
)

STREAM_DAILY_FILL = new_days_sql("area_name IS NOT NULL")

STREAM_ARCHIVE_LOAD = ARCHIVE_LOAD_HOURLY

STREAM_CURRENT_INGEST = CURRENT_INGEST

STREAM_ARCHIVE_COVERAGE = f"""
    SELECT city, {month_start_sql("obs_time")} AS month_start, count(DISTINCT obs_time) AS observations,
        count(DISTINCT obs_time::DATE)::INT AS days, min(obs_time) AS first_time, max(obs_time) AS last_time,
        count(DISTINCT file_id) AS files
    FROM {TIMED_OBSERVATIONS} GROUP BY 1, 2"""

STREAM_STATION_OUTCOMES = f"""
    SELECT keywords, replies, failures, reply_id AS deciding_reply_id,
        CASE WHEN reply_id IS NULL THEN 'retry' WHEN len(pois) = 0 THEN 'empty'
            WHEN pick IS NOT NULL THEN 'picked' ELSE 'no_railway' END AS outcome,
        pick ->> 'name' AS picked_name
    FROM (SELECT keywords, count(*) AS replies, count(*) FILTER (NOT conclusive) AS failures
        FROM {SEARCH_REPLIES} GROUP BY keywords) searches
    LEFT JOIN {FIRST_CONCLUSIVE_REPLIES} deciding USING (keywords)"""

STREAM_LATEST_CONDITIONS = """
    SELECT area, id, obs_time, temperature, humidity, wind_speed, weather, source FROM weather_hourly
    QUALIFY row_number() OVER (PARTITION BY area ORDER BY obs_time DESC, id) = 1"""

STREAM_POLL_HEALTH = f"""
    SELECT date_trunc('hour', fetched_at) AS hour_start, count(*) AS replies,
        count(*) FILTER (NOT succeeded) AS failures, failures / replies AS failure_rate,
        count(DISTINCT location_id) FILTER (succeeded) AS locations_reached
    FROM {POLLS} GROUP BY 1"""

STREAM_FAILURE_BURSTS = f"""
    WITH failed AS (
        SELECT location_id, fetched_at, lag(fetched_at) OVER (PARTITION BY location_id ORDER BY fetched_at) AS previous,
            fetched_at >= previous + INTERVAL 90 MINUTE AS opens
        FROM {POLLS} WHERE NOT succeeded)
    SELECT location_id, min(fetched_at) AS first_failure, max(fetched_at) AS last_failure, count(*) AS failures
    FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY location_id ORDER BY fetched_at) AS burst FROM failed)
    GROUP BY location_id, burst HAVING count(*) >= 3"""
