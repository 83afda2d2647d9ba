-- Pairwise return correlation over 2025 for pairs with at least 60 common dates.
WITH r AS {{daily_log_returns}},
v AS (SELECT underlying, date, ret FROM r WHERE ret IS NOT NULL AND date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'),
p AS (
  SELECT a.underlying AS underlying_a, b.underlying AS underlying_b, count(*) AS n_common,
         min(a.ret) AS min_a, max(a.ret) AS max_a, min(b.ret) AS min_b, max(b.ret) AS max_b,
         corr(a.ret, b.ret) AS c
  FROM v a JOIN v b ON a.date = b.date AND a.underlying < b.underlying
  GROUP BY ALL
)
SELECT underlying_a, underlying_b, n_common,
       CASE WHEN min_a = max_a OR min_b = max_b THEN NULL ELSE c END AS corr
FROM p WHERE n_common >= 60
