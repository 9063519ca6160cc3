"""Result SQL (DuckDB dialect) stating what the market jobs return with default parameters."""

LATEST_BARS = """
latest AS (
  SELECT ticker, ts, open, high, low, close, volume, n_landings FROM (
    SELECT *, count(*) OVER (PARTITION BY ticker, ts) AS n_landings,
           row_number() OVER (PARTITION BY ticker, ts ORDER BY fetched_at DESC) AS rn
    FROM hourly_bars
  ) WHERE rn = 1
)"""

PRICE_WINDOW_SQL = "WITH" + LATEST_BARS + """
SELECT ticker, ts, open, high, low, close, volume FROM latest
"""

CLEAN_HOURLY_BARS_SQL = """
WITH ranked AS (
  SELECT *, count(*) OVER (PARTITION BY ticker, ts) AS n_landings,
         row_number() OVER (PARTITION BY ticker, ts ORDER BY fetched_at DESC) AS rn
  FROM hourly_bars
)
SELECT ticker, ts, open, high, low, close, volume, n_landings::BIGINT AS n_landings
FROM ranked
WHERE rn = 1 AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
  AND NOT (low > least(open, close)) AND NOT (high < greatest(open, close)) AND NOT (volume < 0)
"""

DAILY_BARS_SQL = "WITH" + LATEST_BARS + """
SELECT ticker, CAST(ts AS DATE) AS day, arg_min(open, ts) AS open, max(high) AS high,
       min(low) AS low, arg_max(close, ts) AS close, sum(volume)::BIGINT AS volume,
       count(*)::BIGINT AS n_bars
FROM latest
WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
GROUP BY ALL
"""

TICK_BARS = """
ticks AS (
  SELECT seq, ticker, ts, price, volume FROM (
    SELECT *, row_number() OVER (PARTITION BY seq ORDER BY received_at) AS rn FROM trade_ticks
  ) WHERE rn = 1
),
tick_bars AS (
  SELECT ticker, date_trunc('hour', ts) AS bar_start,
         arg_min(price, (ts, seq)) AS open, max(price) AS high, min(price) AS low,
         arg_max(price, (ts, seq)) AS close, sum(volume)::BIGINT AS volume, count(*)::BIGINT AS n_ticks
  FROM ticks WHERE price IS NOT NULL GROUP BY ALL
)"""

TICK_BARS_SQL = "WITH" + TICK_BARS + """
SELECT * FROM tick_bars
"""

BARS_RECONCILIATION_SQL = "WITH" + LATEST_BARS + "," + TICK_BARS + """
SELECT coalesce(p.ticker, t.ticker) AS ticker, coalesce(p.ts, t.bar_start) AS bar_start,
       p.close AS provider_close, t.close AS tick_close, t.close - p.close AS close_diff,
       CASE WHEN p.ticker IS NOT NULL AND t.ticker IS NOT NULL THEN 'both'
            WHEN p.ticker IS NOT NULL THEN 'provider_only' ELSE 'ticks_only' END AS status
FROM latest p FULL OUTER JOIN tick_bars t ON p.ticker = t.ticker AND p.ts = t.bar_start
"""

LATEST_LANDINGS = """
landed AS (
  SELECT b.* FROM hourly_bars b
  JOIN (SELECT ticker, ds, max(fetched_at) AS f FROM hourly_bars GROUP BY ALL) m
    ON b.ticker = m.ticker AND b.ds = m.ds AND b.fetched_at = m.f
)"""

INCOMPLETE_PRICE_DAYS_SQL = "WITH" + LATEST_LANDINGS + """,
per_day AS (
  SELECT l.ticker, l.ds, s.asset_class,
         count(DISTINCT CASE WHEN l.ts >= l.ds - 1 AND l.ts < l.ds THEN l.ts END) AS n_bars,
         count(DISTINCT CASE WHEN l.ts >= l.ds - 1 AND l.ts < l.ds
                              AND (open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL) THEN l.ts END) AS n_null_price
  FROM landed l JOIN symbols s USING (ticker) GROUP BY ALL
)
SELECT ticker, ds, n_bars::BIGINT AS n_bars,
       (CASE asset_class WHEN 'crypto' THEN 24 WHEN 'stock' THEN 16 END)::BIGINT AS n_expected,
       n_null_price::BIGINT AS n_null_price
FROM per_day
WHERE n_bars < (CASE asset_class WHEN 'crypto' THEN 24 WHEN 'stock' THEN 16 END) OR n_null_price > 0
"""

PRICE_COVERAGE_SUMMARY_SQL = "WITH" + LATEST_BARS + """,
ds_stats AS (
  SELECT ticker, count(*) AS n_ds, count(*) FILTER (WHERE n_fetch > 1) AS n_relanded
  FROM (SELECT ticker, ds, count(DISTINCT fetched_at) AS n_fetch FROM hourly_bars GROUP BY ALL) GROUP BY ticker
),
bar_stats AS (
  SELECT ticker, min(ts) AS first_bar, max(ts) AS last_bar, count(*) AS n_bars,
         count(*) FILTER (WHERE open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL) AS n_null_price
  FROM latest GROUP BY ticker
)
SELECT s.ticker, s.asset_class, b.first_bar, b.last_bar,
       coalesce(d.n_ds, 0)::BIGINT AS n_ds, coalesce(d.n_relanded, 0)::BIGINT AS n_relanded,
       coalesce(b.n_bars, 0)::BIGINT AS n_bars, coalesce(b.n_null_price, 0)::BIGINT AS n_null_price
FROM symbols s LEFT JOIN ds_stats d USING (ticker) LEFT JOIN bar_stats b USING (ticker)
"""

RUN_DATES = """
bounds AS (SELECT min(ds) AS lo, max(ds) AS hi FROM hourly_bars),
expected AS (
  SELECT s.ticker, s.asset_class, d::DATE AS ds
  FROM symbols s, bounds, generate_series(bounds.lo, bounds.hi, INTERVAL 1 DAY) AS g(d)
  WHERE s.tracked_from <= d::DATE - 1 AND (s.tracked_to IS NULL OR d::DATE - 1 < s.tracked_to)
    AND (s.asset_class = 'crypto' OR (s.asset_class = 'stock' AND dayofweek(d) BETWEEN 2 AND 6))
)"""

MISSING_PRICE_PARTITIONS_SQL = "WITH" + RUN_DATES + """
SELECT ticker, ds, asset_class FROM expected e
WHERE NOT EXISTS (SELECT 1 FROM hourly_bars b WHERE b.ticker = e.ticker AND b.ds = e.ds)
"""

EXPAND_PRICE_REQUESTS_SQL = """
WITH bounds AS (
  SELECT min(tracked_from) + 1 AS lo,
         greatest(max(coalesce(tracked_to, tracked_from)) + 1, min(tracked_from) + 1) AS hi
  FROM symbols
)
SELECT s.ticker, s.asset_class, d::DATE AS ds,
       (d::DATE - 1)::TIMESTAMPTZ AS window_start, d::DATE::TIMESTAMPTZ AS window_end,
       '1h' AS interval, true AS prepost
FROM symbols s, bounds, generate_series(bounds.lo, bounds.hi, INTERVAL 1 DAY) AS g(d)
WHERE s.tracked_from <= d::DATE - 1 AND (s.tracked_to IS NULL OR d::DATE - 1 < s.tracked_to)
  AND (s.asset_class = 'crypto' OR (s.asset_class = 'stock' AND dayofweek(d) BETWEEN 2 AND 6))
"""

MARKET_DAILY_LOAD_SQL = "WITH" + LATEST_LANDINGS + """
SELECT DISTINCT ON (ticker, ds, ts) ds, ticker, ts, open, high, low, close, volume
FROM landed WHERE ticker IN (SELECT ticker FROM symbols) AND ts >= ds - 1 AND ts < ds
"""

PRICE_RANGE_EXPORT_SQL = "WITH" + LATEST_LANDINGS + """
SELECT ticker, ts, open, high, low, close, volume FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker, ts ORDER BY fetched_at DESC) AS rn FROM landed
) WHERE rn = 1
"""

DAILY_RETURNS_SQL = "WITH d AS (" + DAILY_BARS_SQL + """)
SELECT ticker, day, close, lag(close) OVER w AS prev_close,
       CASE WHEN lag(close) OVER w <> 0 THEN close / lag(close) OVER w - 1 END AS daily_return
FROM d WINDOW w AS (PARTITION BY ticker ORDER BY day)
"""
