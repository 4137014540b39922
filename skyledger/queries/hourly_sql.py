"""DuckDB reference SQL for the queries on the hourly table."""

from skyledger.queries.shared_sql import (
    HOURLY_COLUMNS,
    UNIQUE_HOURS,
    city_codes_sql,
    deduplicate_sql,
)

_LAGGED_READINGS = f"""(
    SELECT *, lag(obs_time) OVER series AS previous_time, lag(temperature) OVER series AS previous_temperature,
        lead(obs_time) OVER series AS next_time, lead(temperature) OVER series AS next_temperature
    FROM {UNIQUE_HOURS} WHERE temperature IS NOT NULL WINDOW series AS (PARTITION BY area ORDER BY obs_time))"""

HOURLY_REPEATED_KEYS = """
    SELECT area, obs_time, count(*) AS copies, count(DISTINCT source)::INT AS sources, min(id) AS first_id,
        count(DISTINCT (temperature, feels_like, dewpoint, humidity, wind, wind_dir, wind_speed, pressure, precip,
            weather)) > 1 AS conflicting
    FROM weather_hourly GROUP BY area, obs_time HAVING count(*) > 1"""

HOURLY_KEEP_FIRST = f"SELECT id, {HOURLY_COLUMNS}, create_time FROM {UNIQUE_HOURS}"

HOURLY_CODE_BACKFILL = f"""
    SELECT id, area, obs_time, codes.code
    FROM weather_hourly LEFT JOIN {city_codes_sql("SELECT area FROM weather_hourly")} codes ON name = area
    WHERE weather_hourly.code IS NULL"""

HOURLY_QUALITY_FLAGS = f"""
    WITH counted AS {UNIQUE_HOURS}
    SELECT id, 'humidity_range' AS flag, area, obs_time FROM counted WHERE humidity NOT BETWEEN 0 AND 100
    UNION ALL SELECT id, 'wind_dir_range', area, obs_time FROM counted WHERE wind_dir NOT BETWEEN 0 AND 360
    UNION ALL SELECT id, 'negative_amount', area, obs_time FROM counted WHERE wind_speed < 0 OR precip < 0
    UNION ALL SELECT id, 'dewpoint_above_temperature', area, obs_time FROM counted WHERE dewpoint > temperature
    UNION ALL SELECT id, 'temperature_spike', area, obs_time FROM {_LAGGED_READINGS}
    WHERE previous_time >= obs_time - INTERVAL 6 HOUR AND next_time <= obs_time + INTERVAL 6 HOUR
        AND (temperature > greatest(previous_temperature, next_temperature) + 15
            OR temperature < least(previous_temperature, next_temperature) - 15)"""

HOURLY_OUTAGES = """
    SELECT area, last_before, first_after, date_sub('second', last_before, first_after) AS gap_seconds
    FROM (SELECT area, lag(obs_time) OVER (PARTITION BY area ORDER BY obs_time) AS last_before, obs_time AS first_after
        FROM weather_hourly)
    WHERE first_after > last_before + INTERVAL 6 HOUR"""

HOURLY_FEED_AGREEMENT = f"""
    WITH counted AS {deduplicate_sql("weather_hourly", "area, source, obs_time")}
    SELECT polled.area, polled.obs_time, archived.obs_time AS archive_time,
        polled.temperature - archived.temperature AS temperature_diff,
        polled.humidity - archived.humidity AS humidity_diff,
        polled.wind_speed - archived.wind_speed AS wind_speed_diff
    FROM (FROM counted WHERE source = '1') polled
    LEFT JOIN (FROM counted WHERE source = '0') archived ON archived.area = polled.area
        AND archived.obs_time BETWEEN polled.obs_time - INTERVAL 90 MINUTE AND polled.obs_time + INTERVAL 90 MINUTE
    QUALIFY row_number() OVER (PARTITION BY polled.id
        ORDER BY abs(epoch_us(polled.obs_time) - epoch_us(archived.obs_time)), archived.obs_time) = 1"""

HOURLY_METRIC_UNITS = f"""
    SELECT area, obs_time, source, temperature, wind_speed, if(source = '0', precip * 25.4, precip) AS precip_mm,
        if(source = '0', pressure * 33.8639, pressure) AS pressure_hpa
    FROM {UNIQUE_HOURS}"""

HOURLY_TO_DAILY = f"""
    SELECT area, source, obs_time::DATE AS wdate, count(*) AS observations, max(temperature) AS max_temp,
        min(temperature) AS min_temp, avg(temperature) AS mean_temp, avg(humidity) AS mean_humidity,
        max(wind_speed) AS max_wind_speed, sum(precip) AS precip_sum,
        first(weather ORDER BY mentions DESC, weather) AS weather
    FROM (SELECT *, count(weather) OVER (PARTITION BY area, source, obs_time::DATE, weather) AS mentions
        FROM {UNIQUE_HOURS})
    GROUP BY area, source, obs_time::DATE"""

HOURLY_REGULAR_SERIES = f"""
    WITH readings AS {_LAGGED_READINGS}
    SELECT area, obs_time AS hour_time, temperature::DOUBLE AS temperature, false AS interpolated
    FROM readings WHERE obs_time = date_trunc('hour', obs_time)
    UNION ALL
    SELECT area, date_trunc('hour', obs_time) + to_hours(step) AS hour_time,
        temperature + (next_temperature - temperature)::DOUBLE * (epoch_us(hour_time) - epoch_us(obs_time))
            / (epoch_us(next_time) - epoch_us(obs_time)), true
    FROM readings, range(1, 7) steps(step)
    WHERE next_time <= obs_time + INTERVAL 6 HOUR AND hour_time < next_time"""

HOURLY_ROLLING_DAY = f"""
    SELECT area, obs_time, count(temperature) OVER last_day AS reading_count,
        min(temperature) OVER last_day AS min_temp, max(temperature) OVER last_day AS max_temp,
        avg(temperature) OVER last_day AS mean_temp
    FROM {UNIQUE_HOURS}
    WINDOW last_day AS (
        PARTITION BY area ORDER BY epoch_us(obs_time) RANGE BETWEEN 86400000000 - 1 PRECEDING AND CURRENT ROW)"""

WIND_ROSE = f"""
    SELECT area, sector, count(*) AS observations, avg(wind_speed) AS mean_speed,
        count(*) / sum(count(*)) OVER (PARTITION BY area) AS share
    FROM (SELECT *, if(wind_speed = 0, 'CALM',
            ['N', 'NE', 'E', 'SE', 'S', 'SW', 'W', 'NW', 'N'][(wind_dir + 22) // 45 + 1]) AS sector
        FROM {UNIQUE_HOURS} WHERE wind_speed = 0 OR (wind_speed > 0 AND wind_dir BETWEEN 0 AND 360))
    GROUP BY area, sector"""
