"""DuckDB reference SQL for the area hierarchy queries."""

from skyledger.queries.daily_sql import DAILY_REQUEST_PLAN
from skyledger.queries.feeds_sql import (
    ARCHIVE_LOCATION_IDS,
    ARCHIVE_REQUEST_PLAN,
    CURRENT_REQUEST_PLAN,
)
from skyledger.queries.shared_sql import (
    UNIQUE_AREAS,
    UNIQUE_CITIES,
    UNIQUE_DAYS,
    UNIQUE_HOURS,
    UNIQUE_STATIONS,
    city_codes_sql,
    deduplicate_sql,
    list_names_sql,
    with_parsed_json_sql,
)

_FEED_CODES = city_codes_sql(
    "SELECT area_name FROM weather_daily UNION SELECT area FROM weather_hourly"
)
_CONTAINING_AREAS = """(
    SELECT area_name, areas.* FROM (SELECT DISTINCT area_name FROM weather_daily WHERE area_name <> '') used
    JOIN areas ON contains(areas.name, area_name))"""

AREA_TREE_FLATTEN = f"""
    WITH RECURSIVE nodes AS (
        SELECT file_id, []::BIGINT[] AS path, json_object('children', doc) AS node, NULL::VARCHAR AS parent_code
        FROM {with_parsed_json_sql("(FROM saved_files WHERE kind = 'area_tree')", "ARRAY")}
        UNION ALL
        SELECT file_id, list_append(path, generate_subscripts(children, 1)), unnest(children), code
        FROM (SELECT file_id, path, node ->> 'code' AS code, json_extract(node, '$.children[*]') AS children
            FROM nodes))
    SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY list_append(path, 1000000000)) AS post_order,
        node ->> 'code' AS code, node ->> 'name' AS name, (node ->> 'level')::INT AS level, node ->> 'pcode' AS pcode,
        len(path)::INT AS depth, parent_code
    FROM nodes WHERE len(path) > 0"""

_COMPLETE_NODES = f"(FROM ({AREA_TREE_FLATTEN}) WHERE code IS NOT NULL AND name IS NOT NULL AND level IS NOT NULL)"

AREA_TREE_LOAD = f"""
    SELECT code, name, level, coalesce(pcode, '') AS pcode
    FROM {deduplicate_sql(_COMPLETE_NODES, "code", "file_id, post_order")} offered ANTI JOIN areas USING (code)"""

AREA_TREE_CHANGES = f"""
    WITH held AS {UNIQUE_AREAS}, present AS {deduplicate_sql(f"({AREA_TREE_FLATTEN})", "code", "file_id DESC, post_order")},
    unreadable AS (FROM {with_parsed_json_sql("(FROM saved_files WHERE kind = 'area_tree')", "ARRAY")} WHERE doc IS NULL)
    SELECT code, if(EXISTS (FROM unreadable), 'unknown', 'unlisted') AS change, name AS stored_value,
        NULL::VARCHAR AS present_value
    FROM held ANTI JOIN present USING (code)
    UNION ALL SELECT code, 'renamed', held.name, present.name
    FROM held JOIN present USING (code) WHERE held.name <> present.name
    UNION ALL SELECT code, 'moved', held.pcode, present.pcode
    FROM held JOIN present USING (code) WHERE held.pcode <> present.pcode
    UNION ALL SELECT code, 'relevelled', held.level::VARCHAR, present.level::VARCHAR
    FROM held JOIN present USING (code) WHERE held.level <> present.level"""

CITY_SLUG_MAP = f"""
    WITH roots AS (
        SELECT unnest(json_extract(doc, '$[*]')) AS node
        FROM {with_parsed_json_sql("(FROM saved_files WHERE kind = 'area_tree')", "ARRAY")}),
    cities AS (
        SELECT DISTINCT child[:-2] AS city
        FROM (SELECT unnest(node ->> '$.children[*].name') AS child FROM roots
            WHERE (node ->> 'name') IN {list_names_sql("provinces")})
        WHERE length(child) > 1),
    spelled AS (
        SELECT city, CASE WHEN count(reading) = count(*) THEN string_agg(reading, '' ORDER BY place) END AS by_character
        FROM (SELECT city, unnest(generate_series(1, length(city))) AS place FROM cities) places
        LEFT JOIN readings ON hanzi = city[place] GROUP BY city)
    SELECT city, coalesce(reading, by_character) AS slug FROM spelled LEFT JOIN readings ON hanzi = city"""

_ALLOWLISTS = "['archive_cities', 'daily_areas', 'current_areas']"


def _substitute_new_lists(plan_sql: str) -> str:
    return f"({plan_sql.replace('name_lists', 'new_lists')})"


PROVINCE_ONBOARDING = f"""
    WITH onboarded AS ({CITY_SLUG_MAP}),
    new_lists AS (
        FROM name_lists WHERE list_name NOT IN {_ALLOWLISTS}
        UNION ALL SELECT 0, unnest({_ALLOWLISTS}), city, slug FROM onboarded),
    months AS {_substitute_new_lists(ARCHIVE_REQUEST_PLAN)}, monthly_pages AS {_substitute_new_lists(DAILY_REQUEST_PLAN)}
    SELECT city, onboarded.slug, located.location_id AS archive_location_id, polled.location_id AS current_location_id,
        (SELECT count(*) FROM months WHERE months.city = onboarded.city) AS archive_requests,
        (SELECT count(*) FROM monthly_pages WHERE area_name = onboarded.city AND mode = 'full') AS daily_requests,
        city NOT IN (SELECT name FROM name_lists WHERE list_name IN {_ALLOWLISTS}) AS is_new
    FROM onboarded LEFT JOIN {_substitute_new_lists(ARCHIVE_LOCATION_IDS)} located USING (city)
    LEFT JOIN {_substitute_new_lists(CURRENT_REQUEST_PLAN)} polled ON area = city"""

AREA_ANCESTORS = f"""
    WITH RECURSIVE known AS {UNIQUE_AREAS},
    walk AS (
        SELECT code, code AS ancestor_code, name, level, pcode, [code] AS visited FROM known
        UNION ALL
        SELECT walk.code, known.code, known.name, known.level, known.pcode, list_append(visited, known.code)
        FROM walk JOIN known ON known.code = walk.pcode WHERE NOT list_contains(visited, known.code))
    SELECT code, ancestor_code, name AS ancestor_name, level AS ancestor_level, (len(visited) - 1)::INT AS distance
    FROM walk"""

AREA_STATION_TOTALS = f"""
    WITH credits AS (
        SELECT ancestor_code, distance FROM {UNIQUE_STATIONS} counted
        JOIN ({AREA_ANCESTORS}) above ON code = if(length(adcode) = 6, adcode || '000000', adcode))
    SELECT code, name, level, count(*) FILTER (distance = 0) AS direct_stations, count(distance) AS total_stations
    FROM {UNIQUE_AREAS} known LEFT JOIN credits ON ancestor_code = code GROUP BY ALL"""

CITY_CODE_MATCH = """
    SELECT city, count(DISTINCT areas.code)::INT AS matches,
        CASE matches WHEN 0 THEN 'unmatched' WHEN 1 THEN 'unique' ELSE 'ambiguous' END AS state,
        CASE matches WHEN 1 THEN min(areas.code) END AS code
    FROM (SELECT city FROM archive_files UNION SELECT area FROM weather_hourly) used
    LEFT JOIN areas ON level = 2 AND name <> '' AND city <> '' AND (contains(name, city) OR contains(city, name))
    GROUP BY city"""

DAILY_AREA_CODE_MAP = f"""
    SELECT area_name, code, name AS matched_name, level FROM {deduplicate_sql(_CONTAINING_AREAS, "area_name")}"""

DAILY_AREA_CODE_CONFLICTS = f"""
    SELECT area_name, id AS other_id, code AS other_code, name AS other_name,
        first(code) OVER by_id AS winner_code, first(name) OVER by_id AS winner_name
    FROM {_CONTAINING_AREAS} WINDOW by_id AS (PARTITION BY area_name ORDER BY id)
    QUALIFY row_number() OVER by_id > 1"""

AREA_FEED_CROSSWALK = f"""
    WITH used AS (
        SELECT area_name AS spelling, 'daily' AS feed FROM weather_daily
        UNION SELECT area, source FROM weather_hourly WHERE source IN ('0', '1')),
    coded AS (SELECT spelling, feed, code FROM used JOIN {_FEED_CODES} codes ON name = spelling)
    SELECT code, name,
        string_agg(spelling, '|' ORDER BY spelling) FILTER (feed = 'daily') AS daily_names,
        string_agg(spelling, '|' ORDER BY spelling) FILTER (feed = '0') AS archive_names,
        string_agg(spelling, '|' ORDER BY spelling) FILTER (feed = '1') AS current_names,
        count(DISTINCT spelling)::INT AS spellings
    FROM {UNIQUE_CITIES} cities LEFT JOIN coded USING (code) GROUP BY code, name"""

DAILY_HOURLY_RECONCILIATION = f"""
    WITH codes AS {_FEED_CODES},
    observed AS (
        SELECT codes.code, obs_time::DATE AS wdate, count(*) AS observations,
            max(temperature) AS hourly_max, min(temperature) AS hourly_min
        FROM {UNIQUE_HOURS} counted JOIN codes ON name = area WHERE temperature IS NOT NULL GROUP BY ALL)
    SELECT area_name, wdate, code, observations, hourly_max, hourly_min,
        max_temp - hourly_max AS max_diff, min_temp - hourly_min AS min_diff
    FROM {UNIQUE_DAYS} counted JOIN codes ON name = area_name JOIN observed USING (code, wdate)"""
