-- Median implied volatility per snapshot, tenor and moneyness bucket.
WITH c AS {{clean_quotes_with_spot}},
f AS (
  SELECT underlying, date, implied_vol, expiry - date AS days,
         least(7, CAST(floor(moneyness * 20) AS BIGINT) - 16) AS k
  FROM c WHERE moneyness BETWEEN 0.80 AND 1.20 AND implied_vol > 0 AND expiry - date >= 0
)
SELECT underlying, date,
       CASE WHEN days <= 30 THEN '0-30' WHEN days <= 90 THEN '31-90' WHEN days <= 180 THEN '91-180'
            WHEN days <= 365 THEN '181-365' ELSE '366+' END AS tenor,
       round(0.80 + 0.05 * k, 2) AS moneyness_lo, count(*) AS n, median(implied_vol) AS median_iv
FROM f GROUP BY ALL
