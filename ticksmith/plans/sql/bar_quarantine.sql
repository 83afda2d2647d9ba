-- Symbols failing the clean-bar gates with the size of each defect.
WITH fc AS (
  SELECT DISTINCT holiday AS date FROM exchange_holidays
  WHERE exchange = 'NYSE' AND kind = 'full_close'
), span AS (
  SELECT make_date(min(year(holiday)), 1, 1) AS lo, make_date(max(year(holiday)), 12, 31) AS hi
  FROM exchange_holidays WHERE exchange = 'NYSE'
), cal AS (
  SELECT CAST(g.d AS DATE) AS date, row_number() OVER (ORDER BY g.d) AS session_no
  FROM span, generate_series(CAST(span.lo AS TIMESTAMP), CAST(span.hi AS TIMESTAMP), INTERVAL 1 DAY) AS g(d)
  WHERE isodow(g.d) <= 5 AND CAST(g.d AS DATE) NOT IN (SELECT date FROM fc)
), b AS (
  SELECT underlying, date,
         CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
         CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
         CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
         CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
         CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END AS adj_close,
         volume
  FROM daily_bars
), bounds AS (
  SELECT underlying, min(date) AS lo, max(date) AS hi FROM b GROUP BY underlying
), grid AS (
  SELECT bo.underlying, c.date, c.session_no FROM bounds bo JOIN cal c ON c.date BETWEEN bo.lo AND bo.hi
)
, health AS (
  SELECT g.underlying, g.date, count(b.date) > 0 AS has_bar,
         bool_or(b.open IS NULL OR b.high IS NULL OR b.low IS NULL OR b.close IS NULL) AS null_price
  FROM grid g LEFT JOIN b ON b.underlying = g.underlying AND b.date = g.date
  GROUP BY g.underlying, g.date
), stats AS (
  SELECT bo.underlying,
         (SELECT count(*) FROM (SELECT date FROM b WHERE b.underlying = bo.underlying
                                GROUP BY date HAVING count(*) > 1)) AS n_duplicate_dates,
         (SELECT count(*) FROM health h WHERE h.underlying = bo.underlying AND NOT h.has_bar) AS n_missing_sessions,
         (SELECT count(*) FROM health h WHERE h.underlying = bo.underlying AND h.has_bar AND h.null_price) AS n_null_price_sessions
  FROM bounds bo
)
SELECT underlying,
       CASE WHEN n_duplicate_dates > 0 THEN 'duplicate_dates' ELSE 'missing_prices' END AS reason,
       n_duplicate_dates, n_missing_sessions, n_null_price_sessions
FROM stats
WHERE n_duplicate_dates > 0 OR n_missing_sessions > 0 OR n_null_price_sessions > 0
