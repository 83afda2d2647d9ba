-- Daily log returns of clean closes, each symbol's first bar excluded.
WITH clean AS {{clean_bars}},
r AS (
  SELECT underlying, date, close, lag(close) OVER w AS prev_close, lag(date) OVER w AS prev_date
  FROM clean WINDOW w AS (PARTITION BY underlying ORDER BY date)
)
SELECT underlying, date,
       CASE WHEN close > 0 AND prev_close > 0 THEN ln(close / prev_close) END AS ret
FROM r WHERE prev_date IS NOT NULL
