"""Result SQL (DuckDB dialect) stating what the weather jobs return with default parameters."""

LATEST_DOWNLOADS = """
latest AS (
  SELECT f.*, CASE WHEN regexp_matches(datetime, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                   THEN TRY_CAST(datetime AS DATE) END AS day
  FROM forecast_days f
  JOIN (SELECT city_id, semana, max(fetched_at) AS m FROM forecast_days GROUP BY ALL) x
    ON f.city_id = x.city_id AND f.semana = x.semana AND f.fetched_at = x.m
),
readable AS (SELECT * FROM latest WHERE day IS NOT NULL)"""

WEATHER_TEMPERATURES_SQL = "WITH" + LATEST_DOWNLOADS + """
SELECT city_id, semana, day, tempmin, temp, tempmax FROM readable
"""

WEATHER_CONDITIONS_SQL = "WITH" + LATEST_DOWNLOADS + """
SELECT city_id, semana, day, description, icon FROM readable
"""

WEATHER_WEEKLY_LOAD_SQL = "WITH" + LATEST_DOWNLOADS + """
SELECT city_id, semana, day, name, tempmin, temp, tempmax, feelslike, humidity, precip, precipprob,
       preciptype, windspeed, conditions, description, icon
FROM readable
"""

LATEST_FORECAST_PER_DAY_SQL = "WITH" + LATEST_DOWNLOADS + """
SELECT city_id, day, semana, tempmin, temp, tempmax, icon FROM (
  SELECT *, row_number() OVER (PARTITION BY city_id, day ORDER BY semana DESC) AS rn FROM readable
) WHERE rn = 1
"""

FORECAST_HORIZON_SQL = "WITH" + LATEST_DOWNLOADS + """,
pick AS (
  SELECT city_id, min(semana) AS start FROM forecast_days
  WHERE city_id = (SELECT min(city_id) FROM forecast_days) GROUP BY city_id
)
SELECT semana, day, tempmin, temp, tempmax, icon
FROM readable JOIN pick USING (city_id)
WHERE day BETWEEN pick.start AND pick.start + 7
"""

WEATHER_QUALITY_CHECK_SQL = """
WITH d AS (
  SELECT *, CASE WHEN regexp_matches(datetime, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                 THEN TRY_CAST(datetime AS DATE) END AS day
  FROM forecast_days
)
SELECT city_id, semana, fetched_at, datetime, reason FROM (
  SELECT *, CASE
      WHEN day IS NULL THEN 'bad_date'
      WHEN day < semana OR day > semana + 7 THEN 'out_of_range'
      WHEN tempmin IS NULL OR temp IS NULL OR tempmax IS NULL THEN 'null_temperature'
      WHEN tempmin > tempmax THEN 'min_above_max'
      WHEN temp < tempmin OR temp > tempmax THEN 'mean_outside'
    END AS reason
  FROM d
) WHERE reason IS NOT NULL
"""

CITY_NAME_CHECK_SQL = """
SELECT f.city_id, bool_or(c.city_id IS NOT NULL) AS known, count(*)::BIGINT AS n_rows,
       count(*) FILTER (WHERE c.city_id IS NULL
                        OR lower(nfc_normalize(trim(f.name))) <> lower(nfc_normalize(trim(c.name))))::BIGINT AS n_mismatch,
       count(DISTINCT f.name)::BIGINT AS n_raw_variants
FROM forecast_days f LEFT JOIN cities c USING (city_id)
GROUP BY f.city_id
"""

MISSING_FORECAST_WEEKS_SQL = """
WITH b AS (SELECT (SELECT min(tracked_from) FROM cities) AS lo, (SELECT max(semana) FROM forecast_days) AS hi),
expected AS (
  SELECT c.city_id, d::DATE AS semana
  FROM cities c, b, generate_series(b.lo, b.hi, INTERVAL 1 DAY) AS g(d)
  WHERE dayofweek(d) = 1 AND c.tracked_from <= d::DATE
)
SELECT city_id, semana FROM expected e
WHERE NOT EXISTS (SELECT 1 FROM forecast_days f WHERE f.city_id = e.city_id AND f.semana = e.semana)
"""

WEATHER_REQUESTS_SQL = """
WITH b AS (SELECT min(tracked_from) AS lo, max(tracked_from) + INTERVAL 84 DAY AS hi FROM cities)
SELECT c.city_id, d::DATE AS semana, (d::DATE + 7) AS range_end,
       'https://weather.example.com/timeline/' || replace(url_encode(c.name), '+', '%20') || '/'
         || strftime(d, '%Y-%m-%d') || '/' || strftime(d::DATE + 7, '%Y-%m-%d')
         || '?unitGroup=metric&include=days&contentType=csv' AS url
FROM cities c, b, generate_series(b.lo, b.hi, INTERVAL 1 DAY) AS g(d)
WHERE dayofweek(d) = 1 AND c.tracked_from <= d::DATE
"""

FORECAST_REVISIONS_SQL = """
WITH rows AS (
  SELECT *, CASE WHEN regexp_matches(datetime, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                 THEN TRY_CAST(datetime AS DATE) END AS day,
         dense_rank() OVER (PARTITION BY city_id, semana ORDER BY fetched_at DESC) AS rk
  FROM forecast_days
),
n AS (SELECT * FROM rows WHERE rk = 1 AND day IS NOT NULL),
o AS (SELECT * FROM rows WHERE rk = 2 AND day IS NOT NULL)
SELECT n.city_id, n.semana, n.day, o.fetched_at AS previous_fetched_at, n.fetched_at AS latest_fetched_at,
       n.tempmin - o.tempmin AS tempmin_change, n.temp - o.temp AS temp_change, n.tempmax - o.tempmax AS tempmax_change
FROM n JOIN o ON n.city_id = o.city_id AND n.semana = o.semana AND n.day = o.day
"""
