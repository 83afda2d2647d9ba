-- Run days for the range 2018-01-01 to 2025-12-31: its NYSE sessions.
WITH fc AS (
  SELECT DISTINCT holiday AS date FROM exchange_holidays WHERE exchange = 'NYSE' AND kind = 'full_close'
)
SELECT CAST(g.d AS DATE) AS date
FROM generate_series(TIMESTAMP '2018-01-01', TIMESTAMP '2025-12-31', INTERVAL 1 DAY) AS g(d)
WHERE isodow(g.d) <= 5 AND CAST(g.d AS DATE) NOT IN (SELECT date FROM fc)
