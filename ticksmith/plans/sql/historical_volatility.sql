-- Annualised sample volatility of the last 21, 63 and 252 daily log returns.
WITH r AS {{daily_log_returns}}
SELECT underlying, date,
       CASE WHEN count(*) OVER w21 = 21 AND count(ret) OVER w21 = 21 THEN stddev_samp(ret) OVER w21 * sqrt(252) END AS hv_21,
       CASE WHEN count(*) OVER w63 = 63 AND count(ret) OVER w63 = 63 THEN stddev_samp(ret) OVER w63 * sqrt(252) END AS hv_63,
       CASE WHEN count(*) OVER w252 = 252 AND count(ret) OVER w252 = 252 THEN stddev_samp(ret) OVER w252 * sqrt(252) END AS hv_252
FROM r
WINDOW w21 AS (PARTITION BY underlying ORDER BY date ROWS BETWEEN 20 PRECEDING AND CURRENT ROW),
       w63 AS (PARTITION BY underlying ORDER BY date ROWS BETWEEN 62 PRECEDING AND CURRENT ROW),
       w252 AS (PARTITION BY underlying ORDER BY date ROWS BETWEEN 251 PRECEDING AND CURRENT ROW)
