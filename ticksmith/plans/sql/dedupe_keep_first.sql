-- First-arriving raw quote per contract exactly as stored.
SELECT source_seq, underlying, date, expiry, strike, cp, bid, ask, mid, volume, open_interest, implied_vol
FROM (
  SELECT *, row_number() OVER (PARTITION BY underlying, date, expiry, cp,
                                            CASE WHEN isnan(strike) THEN NULL ELSE strike END
                               ORDER BY source_seq) AS rn
  FROM option_quotes
) WHERE rn = 1
