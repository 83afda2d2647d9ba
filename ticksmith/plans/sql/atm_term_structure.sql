-- At-the-money implied volatility per snapshot and unexpired expiry.
WITH c AS {{clean_quotes_with_spot}},
f AS (SELECT *, abs(strike - spot) AS dist, expiry - date AS days FROM c
      WHERE spot IS NOT NULL AND expiry - date > 0),
a AS (
  SELECT underlying, date, expiry, min(days) AS days,
         arg_min(strike, [dist, strike]) AS atm_strike
  FROM f GROUP BY underlying, date, expiry
)
SELECT a.underlying, a.date, a.expiry, CAST(a.days AS INTEGER) AS days, a.atm_strike,
       (SELECT avg(implied_vol) FROM f WHERE f.underlying = a.underlying AND f.date = a.date
          AND f.expiry = a.expiry AND f.strike = a.atm_strike AND f.cp IN ('C', 'P')
          AND f.implied_vol > 0) AS atm_iv
FROM a
