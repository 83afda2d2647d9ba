-- Each distinct split with the session bar it takes effect on.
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
, sp AS (
  SELECT DISTINCT underlying, date AS split_date, ratio FROM stock_splits
), cand AS (
  SELECT DISTINCT d.underlying, d.date FROM daily_bars d JOIN cal USING (date)
), aligned AS (
  SELECT sp.*,
         (SELECT min(c.date) FROM cand c WHERE c.underlying = sp.underlying AND c.date >= sp.split_date) AS nxt,
         (SELECT max(c.date) FROM cand c WHERE c.underlying = sp.underlying) AS lst
  FROM sp
)
SELECT underlying, split_date, ratio, coalesce(nxt, lst) AS bar_date,
       CASE WHEN lst IS NULL THEN NULL ELSE nxt IS NULL END AS clamped
FROM aligned
