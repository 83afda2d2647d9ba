-- Realised volatility per symbol and calendar month.
WITH r AS {{daily_log_returns}}
SELECT underlying, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS n_returns,
       sqrt(252 * avg(ret * ret)) AS realized_vol
FROM r WHERE ret IS NOT NULL GROUP BY ALL
