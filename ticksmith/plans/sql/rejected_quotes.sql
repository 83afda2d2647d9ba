-- Raw quotes that cleaning drops, with every reason flagged.
WITH q AS (
  SELECT source_seq, underlying, date, expiry,
         CASE WHEN isnan(strike) THEN NULL ELSE strike END AS strike,
         upper(regexp_replace(cp, '^\s+|\s+$', '', 'g')) AS cp,
         CASE WHEN isnan(bid) THEN NULL ELSE bid END AS bid,
         CASE WHEN isnan(ask) THEN NULL ELSE ask END AS ask,
         volume, open_interest, coalesce(open_interest, 0) AS oi
  FROM option_quotes
), f AS (
  SELECT *, coalesce(bid > 0 AND ask > 0 AND bid <= ask AND (volume <> 0 OR open_interest <> 0), false) AS passes
  FROM q
), r AS (
  SELECT *, row_number() OVER (PARTITION BY underlying, date, expiry, cp, strike
                               ORDER BY oi DESC, source_seq) AS rn
  FROM f WHERE passes AND strike IS NOT NULL
)
SELECT f.source_seq, f.underlying, f.date,
       coalesce(f.bid <= 0, true) AS bid_le_zero,
       coalesce(f.ask <= 0, true) AS ask_le_zero,
       coalesce(f.bid > f.ask, false) AS bid_gt_ask,
       coalesce(f.volume = 0 AND f.open_interest = 0, false) AS zero_vol_oi,
       (f.volume <> 0 OR f.open_interest <> 0) IS NULL AS null_liquidity,
       f.passes AND f.strike IS NULL AS null_strike,
       coalesce(r.rn > 1, false) AS superseded
FROM f LEFT JOIN r ON f.source_seq = r.source_seq
WHERE r.rn IS NULL OR r.rn > 1
