-- Clean bars with forward split arithmetic: divide by splits up to each bar.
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
, dup AS (
  SELECT DISTINCT underlying FROM b GROUP BY underlying, date HAVING count(*) > 1
), miss AS (
  SELECT DISTINCT g.underlying FROM grid g
  LEFT JOIN b ON b.underlying = g.underlying AND b.date = g.date
  WHERE b.date IS NULL OR b.open IS NULL OR b.high IS NULL OR b.low IS NULL OR b.close IS NULL
), ok AS (
  SELECT underlying FROM bounds
  WHERE underlying NOT IN (SELECT underlying FROM dup) AND underlying NOT IN (SELECT underlying FROM miss)
), cb AS (
  SELECT b.* FROM b JOIN ok USING (underlying) JOIN cal USING (date)
), sp AS (
  SELECT DISTINCT underlying, date AS split_date, ratio FROM stock_splits
), cand AS (
  SELECT DISTINCT d.underlying, d.date FROM daily_bars d JOIN cal USING (date)
), aligned AS (
  SELECT sp.*,
         (SELECT min(c.date) FROM cand c WHERE c.underlying = sp.underlying AND c.date >= sp.split_date) AS nxt,
         (SELECT max(c.date) FROM cand c WHERE c.underlying = sp.underlying) AS lst
  FROM sp
)
, eff AS (
  SELECT underlying, ratio, coalesce(nxt, lst) AS eff_date FROM aligned WHERE lst IS NOT NULL
), fac AS (
  SELECT cb.*, coalesce((SELECT product(e.ratio) FROM eff e
                         WHERE e.underlying = cb.underlying AND e.eff_date <= cb.date), 1.0) AS factor,
         (SELECT count(*) FROM cb c2 WHERE c2.underlying = cb.underlying AND c2.adj_close IS NOT NULL) AS n_adj,
         (SELECT count(*) FROM stock_splits s WHERE s.underlying = cb.underlying) AS n_splits
  FROM cb
)
SELECT underlying, date,
       CASE WHEN factor = 0 THEN NULL ELSE open / factor END AS open,
       CASE WHEN factor = 0 THEN NULL ELSE high / factor END AS high,
       CASE WHEN factor = 0 THEN NULL ELSE low / factor END AS low,
       CASE WHEN factor = 0 THEN NULL ELSE close / factor END AS close,
       CASE WHEN n_adj > 0 THEN adj_close
            WHEN n_splits > 0 THEN (CASE WHEN factor = 0 THEN NULL ELSE close / factor END)
       END AS adj_close,
       volume
FROM fac
