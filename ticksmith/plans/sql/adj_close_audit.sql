-- Per symbol: raw bars whose adjusted close differs from the close by more than 1e-6.
WITH b AS (
  SELECT underlying, date,
         CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
         CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END AS adj_close
  FROM daily_bars
), m AS (
  SELECT * FROM b WHERE close IS NOT NULL AND adj_close IS NOT NULL AND abs(adj_close - close) > 1e-6
)
SELECT s.underlying, true AS present,
       (SELECT count(*) FROM m WHERE m.underlying = s.underlying) AS n_mismatches,
       coalesce((SELECT list({'date': date, 'close': close, 'adj_close': adj_close, 'diff': adj_close - close}
                             ORDER BY date, close, adj_close)[1:8]
                 FROM m WHERE m.underlying = s.underlying), []) AS sample_mismatches
FROM (SELECT DISTINCT underlying FROM daily_bars) s
