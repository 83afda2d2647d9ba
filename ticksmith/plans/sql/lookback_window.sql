-- First and last NYSE session in the 365 days up to 2025-12-31.
WITH fc AS (
  SELECT DISTINCT holiday AS date FROM exchange_holidays WHERE exchange = 'NYSE' AND kind = 'full_close'
)
SELECT DATE '2025-12-31' AS as_of, min(CAST(g.d AS DATE)) AS start_date, max(CAST(g.d AS DATE)) AS end_date
FROM generate_series(TIMESTAMP '2024-12-31', TIMESTAMP '2025-12-31', INTERVAL 1 DAY) AS g(d)
WHERE isodow(g.d) <= 5 AND CAST(g.d AS DATE) NOT IN (SELECT date FROM fc)
