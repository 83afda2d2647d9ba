-- Per symbol and price field: sessions lacking the price, first 8 dates.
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
, aligned AS (
  SELECT g.underlying, g.date, b.open, b.high, b.low, b.close
  FROM grid g LEFT JOIN b ON b.underlying = g.underlying AND b.date = g.date
), m AS (
  SELECT underlying, date, 'open' AS field FROM aligned GROUP BY underlying, date HAVING bool_or(open IS NULL)
  UNION ALL SELECT underlying, date, 'high' FROM aligned GROUP BY underlying, date HAVING bool_or(high IS NULL)
  UNION ALL SELECT underlying, date, 'low' FROM aligned GROUP BY underlying, date HAVING bool_or(low IS NULL)
  UNION ALL SELECT underlying, date, 'close' FROM aligned GROUP BY underlying, date HAVING bool_or(close IS NULL)
)
SELECT underlying, field, count(*) AS n_missing, list(date ORDER BY date)[1:8] AS sample_dates
FROM m GROUP BY underlying, field
