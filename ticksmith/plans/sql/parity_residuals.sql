-- Near-the-money call-put pairs with their undiscounted parity residual.
WITH p AS {{call_put_pairs}},
a AS (
  SELECT *, coalesce(spot, median(strike) OVER (PARTITION BY underlying, date, expiry)) AS atm
  FROM p
)
SELECT underlying, date, expiry, strike, atm, spot IS NULL AS atm_from_median,
       call_mid - put_mid - (atm - strike) AS residual,
       abs(call_mid - put_mid - (atm - strike)) > 0.05 AS flagged
FROM a WHERE atm <> 0 AND strike / atm BETWEEN 0.9 AND 1.1
