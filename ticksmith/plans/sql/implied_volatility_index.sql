-- A 30-day volatility index per snapshot from the prices of out-of-the-money options.
WITH k AS (
  SELECT underlying, date, expiry, strike, max(CASE WHEN cp = 'C' THEN (bid + ask) / 2 END) AS c,
         max(CASE WHEN cp = 'P' THEN (bid + ask) / 2 END) AS p
  FROM {{clean_options}} WHERE cp IN ('C', 'P') AND strike > 0 AND expiry > date GROUP BY ALL
), least AS (
  SELECT underlying, date, expiry, min(abs(c - p)) AS gap FROM k GROUP BY ALL
), fwd AS (
  SELECT underlying, date, expiry, arg_min(strike + c - p, strike) AS f
  FROM k JOIN least USING (underlying, date, expiry) WHERE abs(c - p) <= gap + 0.000001 GROUP BY ALL
), centre AS (
  SELECT underlying, date, expiry, f, max(strike) AS k0 FROM k JOIN fwd USING (underlying, date, expiry)
  WHERE c IS NOT NULL AND p IS NOT NULL AND strike <= f + 0.000001 GROUP BY ALL
), used AS (
  SELECT k.*, f, k0, CASE WHEN strike < k0 THEN p WHEN strike > k0 THEN c ELSE (c + p) / 2 END AS price
  FROM k JOIN centre USING (underlying, date, expiry)
), spaced AS (
  SELECT *, strike - lag(strike) OVER w AS below, lead(strike) OVER w - strike AS above
  FROM used WHERE price IS NOT NULL WINDOW w AS (PARTITION BY underlying, date, expiry ORDER BY strike)
), v AS (
  SELECT underlying, date, expiry, expiry - date AS days,
         2 * sum(price * coalesce((below + above) / 2, below, above) / (strike * strike)) - (f / k0 - 1) ** 2 AS v
  FROM spaced GROUP BY underlying, date, expiry, f, k0 HAVING count(*) > 1
), around AS (
  SELECT s.underlying, s.date, max(CASE WHEN days <= 30 THEN v.expiry END) AS near_expiry,
         min(CASE WHEN days > 30 THEN v.expiry END) AS next_expiry
  FROM (SELECT DISTINCT underlying, date FROM k) s LEFT JOIN v USING (underlying, date) GROUP BY ALL
), v30 AS (
  SELECT a.*, n.v + (x.v - n.v) * (30 - n.days) / (x.days - n.days) AS v30
  FROM around a LEFT JOIN v n ON n.underlying = a.underlying AND n.date = a.date AND n.expiry = near_expiry
  LEFT JOIN v x ON x.underlying = a.underlying AND x.date = a.date AND x.expiry = next_expiry
)
SELECT underlying, date, near_expiry, next_expiry,
       CASE WHEN v30 >= 0 THEN sqrt(greatest(v30, 0) * 365 / 30) END AS vol_index
FROM v30
