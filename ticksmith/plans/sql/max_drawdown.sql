-- Largest peak-to-trough fall of each symbol's clean close.
WITH c AS {{clean_bars}},
f AS (
  SELECT underlying, date, close,
         max(close) OVER (PARTITION BY underlying ORDER BY date ROWS UNBOUNDED PRECEDING) AS high
  FROM c WHERE close IS NOT NULL
), d AS (SELECT *, close / high - 1 AS dd FROM f),
w AS (SELECT underlying, min(dd) AS max_drawdown FROM d GROUP BY underlying),
t AS (
  SELECT d.underlying, w.max_drawdown, min(d.date) AS trough_date, arg_min(d.high, d.date) AS peak_close
  FROM d JOIN w ON d.underlying = w.underlying AND d.dd = w.max_drawdown GROUP BY ALL
)
SELECT t.underlying, t.max_drawdown,
       (SELECT min(f.date) FROM f WHERE f.underlying = t.underlying AND f.date <= t.trough_date
                                    AND f.close = t.peak_close) AS peak_date,
       t.trough_date
FROM t
