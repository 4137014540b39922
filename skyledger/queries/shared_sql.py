"""Shared subqueries and helpers for the DuckDB reference SQL that tests use to verify the queries.

The SQL favors simplicity over performance, including cross joins, and shares no logic with the Spark
code. Its HTML regexes cover only the markup that the site is known to emit.
"""

TODAY = "DATE '2013-03-15'"
HISTORY_START = "DATE '2011-01-01'"
HOURLY_COLUMNS = """area, code, obs_time, temperature, feels_like, dewpoint, humidity, wind, wind_dir,
    wind_speed, pressure, precip, weather, source"""


def list_names_sql(list_name: str) -> str:
    return f"(SELECT DISTINCT name FROM name_lists WHERE list_name = '{list_name}')"


def unique_list_entries_sql(list_name: str) -> str:
    return deduplicate_sql(
        f"(FROM name_lists WHERE list_name = '{list_name}')", "name", "entry_id"
    )


def deduplicate_sql(table: str, key: str, order_by: str = "id") -> str:
    return f"(SELECT * FROM {table} QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order_by}) = 1)"


def month_start_sql(date_expr: str) -> str:
    return f"date_trunc('month', {date_expr})::DATE"


def strip_whitespace_sql(text_expr: str) -> str:
    return rf"regexp_replace({text_expr}, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')"


def with_parsed_json_sql(table: str, root_type: str = "OBJECT") -> str:
    """Return a subquery that parses ``body`` into a ``doc`` column, null unless it is valid JSON of ``root_type``."""
    return f"""(
        SELECT *, CASE WHEN json_valid(body) THEN
            CASE WHEN json_type(body) = '{root_type}' THEN body::JSON END END AS doc
        FROM {table})"""


UNIQUE_AREAS = deduplicate_sql("areas", "code")
UNIQUE_CITIES = deduplicate_sql("(FROM areas WHERE level = 2)", "code")
UNIQUE_DAYS = deduplicate_sql("weather_daily", "area_name, wdate")
UNIQUE_HOURS = deduplicate_sql("weather_hourly", "area, obs_time")
UNIQUE_STATIONS = deduplicate_sql("stations", "station_name")


def city_codes_sql(names_query: str, areas_table: str = "areas") -> str:
    """Return a subquery of ``name`` and ``code`` for the names that match exactly one city code.

    ``names_query`` must select a single column.
    """
    return f"""(
        SELECT n.name, min(a.code) AS code
        FROM (SELECT DISTINCT name FROM ({names_query}) given(name)) n
        JOIN {areas_table} a ON contains(a.name, n.name) OR contains(n.name, a.name)
        WHERE a.level = 2 AND a.name <> '' AND n.name <> ''
        GROUP BY n.name HAVING count(DISTINCT a.code) = 1)"""


_LINK_TEXT = "nullif(regexp_extract(link, '>([^<]+)', 1), '')"
_LINK_TARGET = """regexp_extract(link, 'href=["'']([^"'']*)', 1)"""
INDEX_LINKS = f"""(
    SELECT page_id, link_no::INT AS link_no, {strip_whitespace_sql(_LINK_TEXT)} AS area_name,
        string_split({strip_whitespace_sql(_LINK_TARGET)}, '/')[-2] AS slug
    FROM web_pages,
        unnest(regexp_extract_all(regexp_extract(body, '(?is)class="tablebox.*</table>'), '(?is)<li>(<a.*?</a>)', 1))
            WITH ORDINALITY links(link, link_no)
    WHERE kind = 'index' AND status < 400)"""

_DECODED_CELL = "replace(replace(replace(replace(cell, '&#8451;', '℃'), '&nbsp;', ' '), '&lt;', '<'), '&amp;', '&')"
PAGE_ITEMS = rf"""(
    WITH listed AS (
        SELECT page_id, area_name, month_start, regexp_extract(
            regexp_replace(body, '(?s)<!--.*?-->|<div class="main_right">.*', '', 'g'),
            '(?s)<div class="tian_three"><ul[^>]*>(.*?)</ul>', 1) AS days
        FROM web_pages WHERE kind = 'daily' AND status < 400),
    raw_cells AS (
        SELECT page_id, area_name, month_start, item_no, list_transform(
            regexp_extract_all(item, '(?is)<div[^>]*>(?:<[bi][ >].*?</[bi]>)?([^<]*)', 1),
            lambda cell: CASE WHEN cell <> '' THEN {strip_whitespace_sql(_DECODED_CELL)} END) AS cells
        FROM listed, unnest(string_split(days, '<li>')[2:]) WITH ORDINALITY items(item, item_no))
    SELECT page_id, item_no::INT AS item_no, area_name, month_start,
        try_strptime(split_part(cells[1], ' ', 1), '%Y-%m-%d')::DATE AS wdate,
        TRY_CAST(regexp_extract(cells[2], '^([+-]?\d+).$', 1) AS INT) AS max_temp,
        TRY_CAST(regexp_extract(cells[3], '^([+-]?\d+).$', 1) AS INT) AS min_temp,
        cells[4] AS weather, cells[5] AS wind
    FROM raw_cells)"""

ITEMS_IN_OWN_MONTH = (
    f"(FROM {PAGE_ITEMS} WHERE {month_start_sql('wdate')} = month_start)"
)

ARCHIVE_OBSERVATIONS = f"""(
    SELECT file_id, city, month_start, unnest(listed) AS seen, generate_subscripts(listed, 1) AS element_no
    FROM (SELECT file_id, city, month_start, json_extract(doc, '$.observations[*]') AS listed
        FROM {with_parsed_json_sql("archive_files")}))"""

# A fixed offset is safe: Asia/Shanghai has been UTC+8 with no daylight saving time since 1992.
TIMED_OBSERVATIONS = f"""(
    SELECT *, make_timestamp(((seen ->> 'valid_time_gmt')::BIGINT + 8 * 3600) * 1000000) AS obs_time
    FROM {ARCHIVE_OBSERVATIONS} WHERE (seen ->> 'valid_time_gmt') IS NOT NULL)"""

POLLS = f"""(
    SELECT *, coalesce(status < 400 AND (doc -> 'code')::VARCHAR = '"200"', false) AS succeeded
    FROM {with_parsed_json_sql("(SELECT DISTINCT * FROM current_replies)")})"""

SEARCH_REPLIES = f"""(
    SELECT reply_id, keywords, coalesce(status < 400 AND json_type(doc, '$.pois') = 'ARRAY', false) AS conclusive,
        json_extract(doc, '$.pois[*]') AS pois,
        list_filter(pois, lambda poi: starts_with(poi ->> 'typecode', '1502'))[1] AS pick
    FROM {with_parsed_json_sql("place_replies")})"""

FIRST_CONCLUSIVE_REPLIES = deduplicate_sql(
    f"(FROM {SEARCH_REPLIES} WHERE conclusive)", "keywords", "reply_id"
)
