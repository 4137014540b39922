"""DuckDB reference SQL for the climate summaries. Most estimates and trained models have no exact SQL equivalent."""

from skyledger.queries.shared_sql import (
    HISTORY_START,
    UNIQUE_CITIES,
    UNIQUE_DAYS,
    UNIQUE_HOURS,
    city_codes_sql,
    month_start_sql,
)

_TEMPERATURE_AGGREGATES = """avg(max_temp) AS mean_max, avg(min_temp) AS mean_min, max(max_temp) AS highest,
    min(min_temp) AS lowest"""

MONTHLY_CLIMATE = f"""
    WITH months AS (
        SELECT area_name, {month_start_sql("wdate")} AS month_start, count(*)::INT AS days, {_TEMPERATURE_AGGREGATES},
            (count(*) FILTER (contains(weather, '雨')))::INT AS rain_days,
            (count(*) FILTER (contains(weather, '雪')))::INT AS snow_days
        FROM {UNIQUE_DAYS} GROUP BY ALL)
    SELECT months.*, earlier.mean_max AS mean_max_last_year
    FROM months LEFT JOIN months earlier
        ON earlier.area_name = months.area_name AND earlier.month_start + INTERVAL 12 MONTH = months.month_start"""

PROVINCE_CLIMATE_ROLLUP = f"""
    SELECT scope, CASE scope WHEN 'city' THEN cities.code WHEN 'province' THEN pcode ELSE '' END AS code,
        {month_start_sql("wdate")} AS month_start, count(DISTINCT cities.code) AS cities, count(*) AS area_days,
        {_TEMPERATURE_AGGREGATES}
    FROM {UNIQUE_DAYS} counted
    JOIN {city_codes_sql("SELECT area_name FROM weather_daily")} codes ON codes.name = area_name
    JOIN {UNIQUE_CITIES} cities ON cities.code = codes.code,
    (VALUES ('city'), ('province'), ('all')) scopes(scope)
    GROUP BY 1, 2, 3"""

DAILY_TEMPERATURE_ANOMALIES = f"""
    SELECT *, (max_temp - normal) / nullif(spread, 0) AS z_score
    FROM (SELECT area_name, wdate, max_temp, avg(max_temp) OVER same_month AS normal,
            stddev_samp(max_temp) OVER same_month AS spread
        FROM {UNIQUE_DAYS} WHERE max_temp IS NOT NULL WINDOW same_month AS (PARTITION BY area_name, month(wdate)))"""

HEAT_WAVES = f"""
    SELECT area_name, min(wdate) AS first_day, max(wdate) AS last_day, count(*)::INT AS days,
        max(max_temp) AS peak_temp, first(wdate ORDER BY max_temp DESC, wdate) AS peak_day
    FROM (SELECT *, wdate - (row_number() OVER (PARTITION BY area_name ORDER BY wdate))::INT AS run
        FROM {UNIQUE_DAYS} WHERE max_temp >= 35)
    GROUP BY area_name, run HAVING count(*) >= 3"""

DAILY_RECORD_DAYS = f"""
    WITH counted AS {UNIQUE_DAYS}
    SELECT area_name, 'hottest' AS kind,
        (row_number() OVER (PARTITION BY area_name ORDER BY max_temp DESC, wdate))::INT AS place,
        wdate, max_temp AS temperature
    FROM counted WHERE max_temp IS NOT NULL QUALIFY place <= 5
    UNION ALL
    SELECT area_name, 'coldest', (row_number() OVER (PARTITION BY area_name ORDER BY min_temp, wdate))::INT AS place,
        wdate, min_temp
    FROM counted WHERE min_temp IS NOT NULL QUALIFY place <= 5"""

# Orthogonalizing the sine term against the cosine term reduces the fit to two simple regressions with the same solution.
SEASONAL_TEMPERATURE_FIT = f"""
    WITH terms AS (
        SELECT area_name, max_temp AS y, 2 * pi() * (wdate - {HISTORY_START}) / 365.25 AS x, cos(x) AS c, sin(x) AS s
        FROM {UNIQUE_DAYS} WHERE max_temp IS NOT NULL QUALIFY count(*) OVER (PARTITION BY area_name) >= 365),
    separated AS (SELECT *, s - c * regr_slope(s, c) OVER (PARTITION BY area_name) AS own_s FROM terms),
    with_sin AS (SELECT *, regr_slope(y, own_s) OVER (PARTITION BY area_name) AS sin_coef FROM separated),
    fitted AS (
        SELECT *, regr_slope(y - sin_coef * s, c) OVER (PARTITION BY area_name) AS cos_coef,
            regr_intercept(y - sin_coef * s, c) OVER (PARTITION BY area_name) AS base
        FROM with_sin)
    SELECT area_name, count(*)::INT AS days, min(base) AS base, min(cos_coef) AS cos_coef, min(sin_coef) AS sin_coef,
        sqrt(avg((y - base - cos_coef * c - sin_coef * s) ^ 2)) AS rmse
    FROM fitted GROUP BY area_name"""

# Omits the model's confidence columns, margin and reliable.
PHRASE_ASSOCIATIONS = f"""
    WITH codes AS {city_codes_sql("SELECT area_name FROM weather_daily UNION SELECT area FROM weather_hourly")},
    terms AS (
        SELECT code, wdate, list(DISTINCT term) AS terms
        FROM {UNIQUE_DAYS} counted JOIN codes ON name = area_name, unnest(string_split_regex(weather, '[转~]')) t(term)
        WHERE term <> '' GROUP BY ALL),
    phrases AS (
        SELECT if(source = '0', 'archive', 'current') AS feed, codes.code, obs_time::DATE AS wdate,
            list(DISTINCT weather) AS phrases
        FROM {UNIQUE_HOURS} counted JOIN codes ON name = area
        WHERE source IN ('0', '1') AND weather <> '' GROUP BY ALL),
    days AS (FROM phrases JOIN terms USING (code, wdate)),
    presence AS (
        SELECT feed, phrase, daily_term, (phrase IN phrases)::INT AS has_phrase, (daily_term IN terms)::INT AS has_term
        FROM (SELECT DISTINCT feed, phrase, daily_term
            FROM days, unnest(phrases) p(phrase), unnest(terms) t(daily_term))
        JOIN days USING (feed))
    SELECT feed, phrase, sum(has_phrase)::BIGINT AS phrase_days, daily_term,
        sum(has_phrase * has_term)::BIGINT AS shared_days, shared_days / phrase_days AS share,
        if(var_pop(has_phrase) * var_pop(has_term) > 0, corr(has_phrase, has_term), 0) AS association
    FROM presence GROUP BY feed, phrase, daily_term
    QUALIFY row_number() OVER (PARTITION BY feed, phrase ORDER BY round(association, 12) DESC, daily_term) = 1"""
