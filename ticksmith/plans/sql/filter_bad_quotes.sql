-- Raw quotes with positive, uncrossed sides and known liquidity; NaN as null.
WITH q AS (
  SELECT source_seq, underlying, date, expiry,
         CASE WHEN isnan(strike) THEN NULL ELSE strike END AS strike, cp,
         CASE WHEN isnan(bid) THEN NULL ELSE bid END AS bid,
         CASE WHEN isnan(ask) THEN NULL ELSE ask END AS ask,
         CASE WHEN isnan(mid) THEN NULL ELSE mid END AS mid,
         volume, open_interest,
         CASE WHEN isnan(implied_vol) THEN NULL ELSE implied_vol END AS implied_vol
  FROM option_quotes
)
SELECT * FROM q WHERE bid > 0 AND ask > 0 AND bid <= ask AND (volume <> 0 OR open_interest <> 0)
