-- Per raw snapshot: drop counts by rule and by deduplication, with a status.
WITH q AS (
  SELECT underlying, date, expiry,
         CASE WHEN isnan(strike) THEN NULL ELSE strike END AS strike,
         upper(regexp_replace(cp, '^\s+|\s+$', '', 'g')) AS cp,
         CASE WHEN isnan(bid) THEN NULL ELSE bid END AS bid,
         CASE WHEN isnan(ask) THEN NULL ELSE ask END AS ask,
         volume, open_interest
  FROM option_quotes
), f AS (
  SELECT *, coalesce(bid > 0 AND ask > 0 AND bid <= ask AND (volume <> 0 OR open_interest <> 0), false) AS passes
  FROM q
), c AS (
  SELECT date, underlying,
         count(*) FILTER (WHERE coalesce(bid <= 0, true)) AS by_bid_le_zero,
         count(*) FILTER (WHERE coalesce(ask <= 0, true)) AS by_ask_le_zero,
         count(*) FILTER (WHERE coalesce(bid > ask, false)) AS by_bid_gt_ask,
         count(*) FILTER (WHERE coalesce(volume = 0 AND open_interest = 0, false)) AS by_zero_vol_oi,
         count(*) FILTER (WHERE coalesce(bid > 0 AND ask > 0 AND bid <= ask, false)
                            AND (volume <> 0 OR open_interest <> 0) IS NULL) AS by_null_liquidity,
         count(*) FILTER (WHERE passes) AS kept,
         count(*) AS initial
  FROM f GROUP BY date, underlying
), a AS (
  SELECT date, underlying, count(*) AS after
  FROM (SELECT DISTINCT date, underlying, expiry, cp, strike FROM f WHERE passes AND strike IS NOT NULL)
  GROUP BY date, underlying
)
SELECT c.date, c.underlying, 'ok' AS status, by_bid_le_zero, by_ask_le_zero, by_bid_gt_ask,
       by_zero_vol_oi, by_null_liquidity, kept, initial, kept AS before, coalesce(after, 0) AS after,
       kept - coalesce(after, 0) AS deduped, coalesce(after, 0) AS rows_out
FROM c LEFT JOIN a USING (date, underlying)
