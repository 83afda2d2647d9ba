-- Clean option snapshots: quote rules, contract dedupe, same-day spot, moneyness.
WITH q AS (
  SELECT source_seq, underlying, date, expiry,
         CASE WHEN isnan(strike) THEN NULL ELSE strike END AS strike, cp,
         CASE WHEN isnan(bid) THEN NULL ELSE bid END AS bid,
         CASE WHEN isnan(ask) THEN NULL ELSE ask END AS ask,
         CASE WHEN isnan(mid) THEN NULL ELSE mid END AS mid,
         volume, open_interest,
         CASE WHEN isnan(implied_vol) THEN NULL ELSE implied_vol END AS implied_vol
  FROM option_quotes
), kept AS (
  SELECT source_seq, underlying, date, expiry, strike,
         upper(regexp_replace(cp, '^\s+|\s+$', '', 'g')) AS cp,
         bid, ask, mid, volume, coalesce(open_interest, 0) AS open_interest, implied_vol
  FROM q
  WHERE bid > 0 AND ask > 0 AND bid <= ask AND (volume <> 0 OR open_interest <> 0)
    AND strike IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY underlying, date, expiry, cp, strike
                               ORDER BY open_interest DESC, source_seq) AS rn
  FROM kept
), spot AS (
  SELECT underlying, date, CASE WHEN min(c) = max(c) THEN min(c) END AS spot
  FROM (SELECT underlying, date, CASE WHEN isnan(close) THEN NULL ELSE close END AS c
        FROM daily_bars)
  GROUP BY underlying, date
)
SELECT r.date, r.expiry, r.strike, r.cp, r.bid, r.ask, r.mid, r.volume, r.open_interest,
       r.implied_vol,
       CASE WHEN s.spot IS NULL OR s.spot = 0 THEN NULL ELSE r.strike / s.spot END AS moneyness,
       r.underlying
FROM ranked r LEFT JOIN spot s ON r.underlying = s.underlying AND r.date = s.date
WHERE r.rn = 1
