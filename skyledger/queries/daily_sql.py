"""DuckDB reference SQL for the daily queries."""

from skyledger.queries.hourly_sql import HOURLY_QUALITY_FLAGS
from skyledger.queries.shared_sql import (
    HISTORY_START,
    INDEX_LINKS,
    ITEMS_IN_OWN_MONTH,
    PAGE_ITEMS,
    TODAY,
    UNIQUE_CITIES,
    UNIQUE_DAYS,
    UNIQUE_HOURS,
    city_codes_sql,
    deduplicate_sql,
    month_start_sql,
    list_names_sql,
)

_TRACKED_AREAS = list_names_sql("daily_areas")
_FINISHED_AREAS = list_names_sql("finished_areas")
_LISTED_AREAS = f"(SELECT DISTINCT area_name FROM {INDEX_LINKS} WHERE area_name IN {_TRACKED_AREAS})"
_RECENT_MONTHS_FILTER = "month_start BETWEEN DATE '2013-02-01' AND DATE '2013-04-01'"


def new_days_sql(condition: str) -> str:
    """Build SQL that selects the days not yet in the daily table from pages matching ``condition``."""
    candidates_sql = (
        f"(FROM {ITEMS_IN_OWN_MONTH} WHERE wdate <= {TODAY} AND {condition})"
    )
    return f"""
        SELECT area_name, wdate, max_temp, min_temp, weather, wind
        FROM {deduplicate_sql(candidates_sql, "area_name, wdate", "page_id, item_no")} offered
        ANTI JOIN weather_daily USING (area_name, wdate)"""


INDEX_CITY_LINKS = f"SELECT * FROM {INDEX_LINKS}"

DAILY_PAGE_ITEMS = f"SELECT * EXCLUDE (month_start) FROM {PAGE_ITEMS}"

DAILY_MISSING_DAYS = f"""
    SELECT area_name, wdate, {month_start_sql("wdate")} AS month_start
    FROM (SELECT name AS area_name, day::DATE AS wdate
        FROM {_TRACKED_AREAS}, generate_series({HISTORY_START}, {TODAY}, INTERVAL 1 DAY) days(day)) due
    ANTI JOIN weather_daily USING (area_name, wdate)"""

_GAPS = f"""(
    SELECT area_name, month_start, count(*)::INT AS missing_days,
        min(wdate) AS first_missing, max(wdate) AS last_missing
    FROM ({DAILY_MISSING_DAYS}) GROUP BY ALL)"""

DAILY_REQUEST_PLAN = f"""
    SELECT mode, area_name, month_start, slug || strftime(month_start, '/%Y%m.html') AS path, missing_days
    FROM {_GAPS} gaps
    JOIN {deduplicate_sql(f"(FROM {INDEX_LINKS} WHERE slug IS NOT NULL)", "area_name", "page_id, link_no")} links
        USING (area_name),
    (VALUES ('full'), ('incremental')) modes(mode)
    WHERE CASE mode WHEN 'full' THEN area_name NOT IN {_FINISHED_AREAS} ELSE {_RECENT_MONTHS_FILTER} END"""

DAILY_FULL_BACKFILL = new_days_sql(
    f"month_start >= {HISTORY_START} AND area_name IN {_LISTED_AREAS} AND area_name NOT IN {_FINISHED_AREAS}"
)

DAILY_INCREMENTAL_UPDATE = new_days_sql(
    f"{_RECENT_MONTHS_FILTER} AND area_name IN {_LISTED_AREAS}"
)

DAILY_FILL_REPORT = f"""
    WITH answers AS (
        SELECT area_name, month_start, count(*) AS pages FROM web_pages
        WHERE kind = 'daily' AND status < 400 GROUP BY ALL),
    supply AS (
        SELECT area_name, month_start, count(*) AS days
        FROM ({DAILY_MISSING_DAYS}) missing SEMI JOIN {ITEMS_IN_OWN_MONTH} items USING (area_name, wdate)
        GROUP BY ALL)
    SELECT area_name, month_start, missing_days AS wanted, coalesce(answers.pages, 0) AS pages,
        coalesce(days, 0)::INT AS filled, wanted - filled AS missed
    FROM {_GAPS} gaps
    LEFT JOIN answers USING (area_name, month_start) LEFT JOIN supply USING (area_name, month_start)"""

DAILY_BACKFILL_RESUME = f"""
    WITH report AS (
        SELECT area_name, sum(filled) AS filled, min(pages) AS fewest_pages FROM ({DAILY_FILL_REPORT}) GROUP BY ALL),
    held AS (SELECT area_name, count(*) AS held_rows FROM weather_daily GROUP BY ALL)
    SELECT area_name, coalesce(held_rows, 0) AS rows_before,
        (coalesce(held_rows, 0) + if(area_name IN {_FINISHED_AREAS}, 0, coalesce(filled, 0)))::BIGINT AS rows_after,
        CASE WHEN area_name IN {_FINISHED_AREAS} THEN 'skipped' WHEN fewest_pages = 0 THEN 'open' ELSE 'finished' END AS state
    FROM {_LISTED_AREAS} listed LEFT JOIN report USING (area_name) LEFT JOIN held USING (area_name)"""

DAILY_DATABASE_SYNC = f"SELECT area_name, wdate, max_temp, min_temp, weather, wind, update_time FROM {UNIQUE_DAYS}"

DAILY_MONTH_COVERAGE = f"""
    WITH grid AS (
        SELECT name AS area_name, month::DATE AS month_start
        FROM {_TRACKED_AREAS}, generate_series({HISTORY_START}, {TODAY}, INTERVAL 1 MONTH) months(month)),
    held AS (
        SELECT area_name, {month_start_sql("wdate")} AS month_start, count(*) AS held_rows, count(DISTINCT wdate) AS days
        FROM weather_daily GROUP BY ALL)
    SELECT area_name, month_start, day(last_day(month_start))::INT AS days_in_month,
        coalesce(held_rows, 0) AS stored_rows, coalesce(days, 0)::INT AS stored_days,
        stored_days = days_in_month AS complete, stored_rows > stored_days AS has_duplicates,
        coalesce(missing_days, 0) AS missing_days, first_missing, last_missing
    FROM grid LEFT JOIN held USING (area_name, month_start) LEFT JOIN {_GAPS} gaps USING (area_name, month_start)"""

DAILY_GAP_RUNS = f"""
    SELECT area_name, min(wdate) AS first_day, max(wdate) AS last_day, count(*)::INT AS days,
        CASE WHEN first_day = {HISTORY_START} AND last_day = {TODAY} THEN 'all'
            WHEN first_day = {HISTORY_START} THEN 'leading'
            WHEN last_day = {TODAY} THEN 'trailing' ELSE 'inner' END AS kind
    FROM (SELECT *, wdate - (row_number() OVER (PARTITION BY area_name ORDER BY wdate))::INT AS run
        FROM ({DAILY_MISSING_DAYS}))
    GROUP BY area_name, run"""

DAILY_RANGE_EXTRACT = f"""
    SELECT id, area_name, wdate, max_temp, min_temp, weather, wind, update_time FROM weather_daily
    WHERE area_name IN {_TRACKED_AREAS} AND wdate BETWEEN DATE '2012-02-01' AND DATE '2012-04-30'"""

DAILY_PAGE_REVISIONS = f"""
    SELECT area_name, wdate, measure,
        if(measure = 'max_temp', held.max_temp, held.min_temp) AS stored_value,
        if(measure = 'max_temp', shown.max_temp, shown.min_temp) AS page_value, page_id
    FROM {UNIQUE_DAYS} held
    JOIN {deduplicate_sql(ITEMS_IN_OWN_MONTH, "area_name, wdate", "page_id DESC, item_no")} shown USING (area_name, wdate),
    (VALUES ('max_temp'), ('min_temp')) measures(measure)
    WHERE page_value IS NOT NULL AND stored_value IS DISTINCT FROM page_value"""

DAILY_GAP_FILL = f"""
    WITH known AS (
        SELECT area_name, wdate, measure, if(measure = 'max_temp', max_temp, min_temp) AS value
        FROM {UNIQUE_DAYS}, (VALUES ('max_temp'), ('min_temp')) measures(measure) WHERE value IS NOT NULL),
    steps AS (
        SELECT area_name, measure, wdate AS day_before, value,
            lead(wdate) OVER series AS day_after, lead(value) OVER series AS next_value
        FROM known WINDOW series AS (PARTITION BY area_name, measure ORDER BY wdate))
    SELECT area_name, day_before + step::INT AS wdate, measure,
        value + (next_value - value)::DOUBLE * step / (day_after - day_before) AS estimate, day_before, day_after
    FROM steps, range(1, 8) offsets(step)
    WHERE day_after - day_before <= 8 AND step < day_after - day_before"""

DAILY_FILL_FROM_HOURLY = f"""
    WITH codes AS {city_codes_sql(f"FROM {_TRACKED_AREAS} UNION SELECT area FROM weather_hourly")}
    SELECT area_name, wdate, wanted.code, count(*) AS observations,
        max(temperature) AS max_temp, min(temperature) AS min_temp
    FROM ({DAILY_MISSING_DAYS}) missing JOIN codes wanted ON wanted.name = area_name
    JOIN codes observed ON observed.code = wanted.code
    JOIN {UNIQUE_HOURS} counted ON area = observed.name AND obs_time::DATE = wdate
    WHERE temperature BETWEEN -60 AND 60
        AND counted.id NOT IN (SELECT id FROM ({HOURLY_QUALITY_FLAGS}) WHERE flag = 'temperature_spike')
    GROUP BY ALL HAVING count(DISTINCT hour(obs_time) // 6) = 4"""

DAILY_TEXT_DECODE = f"""
    WITH split AS (
        SELECT area_name, wdate,
            if(regexp_full_match(weather, '[^转~]+([转~][^转~]+)?'), string_split_regex(weather, '[转~]'), NULL) AS kinds,
            split_part(wind, ' ', 1) AS direction,
            if(contains(wind, ' '), wind[strpos(wind, ' ') + 1:], '') AS strength,
            CASE WHEN strength IN ('微风', '<3级') THEN [0, 2]
                WHEN regexp_full_match(strength, '[0-9][0-9]?(~[0-9][0-9]?)?级')
                THEN regexp_extract_all(strength, '[0-9][0-9]?')::INT[] END AS forces
        FROM {UNIQUE_DAYS})
    SELECT area_name, wdate, kinds[1] AS weather_from, kinds[-1] AS weather_to,
        (list_position(['北风', '东北风', '东风', '东南风', '南风', '西南风', '西风', '西北风'], direction) - 1)::INT * 45
            AS wind_dir,
        forces[1] AS force_min, forces[-1] AS force_max
    FROM split"""

DAILY_NEIGHBOUR_SCREENING = f"""
    WITH placed AS (
        SELECT area_name, wdate, pcode, max_temp, min_temp
        FROM {UNIQUE_DAYS} counted
        JOIN {city_codes_sql("SELECT area_name FROM weather_daily")} codes ON codes.name = area_name
        JOIN {UNIQUE_CITIES} cities ON cities.code = codes.code),
    levelled AS (
        SELECT *, median(stored_value) OVER (PARTITION BY area_name, measure, {month_start_sql("wdate")}) AS level
        FROM (UNPIVOT placed ON max_temp, min_temp INTO NAME measure VALUE stored_value))
    SELECT area_name, wdate, measure, stored_value, level + median(stored_value - level) OVER same_day AS expected,
        (count(*) OVER same_day)::INT AS compared
    FROM levelled WINDOW same_day AS (PARTITION BY pcode, wdate, measure)
    QUALIFY compared >= 3 AND abs(stored_value - expected) > 8"""
