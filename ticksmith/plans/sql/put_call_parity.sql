-- Per clean snapshot: parity check status, flag count and first 20 flags.
WITH c AS {{clean_quotes_with_spot}},
p AS {{call_put_pairs}},
a AS (
  SELECT *, coalesce(spot, median(strike) OVER (PARTITION BY underlying, date, expiry)) AS atm
  FROM p
), r AS (
  SELECT *, call_mid - put_mid - (atm - strike) AS residual
  FROM a WHERE atm <> 0 AND strike / atm BETWEEN 0.9 AND 1.1
), s AS (SELECT DISTINCT underlying, date FROM c)
SELECT s.underlying, s.date,
       (SELECT count(*) FROM p WHERE p.underlying = s.underlying AND p.date = s.date) > 0 AS checked,
       CASE WHEN (SELECT count(*) FROM p WHERE p.underlying = s.underlying AND p.date = s.date) = 0
            THEN 'no matching call-put pairs' END AS reason,
       (SELECT count(*) FROM r WHERE r.underlying = s.underlying AND r.date = s.date
                                 AND abs(r.residual) > 0.05) AS n_flags,
       coalesce((SELECT list({'expiry': expiry, 'strike': strike, 'call_mid': call_mid,
                              'put_mid': put_mid, 'atm': atm, 'residual': residual}
                             ORDER BY expiry, strike)[1:20]
                 FROM r WHERE r.underlying = s.underlying AND r.date = s.date
                          AND abs(r.residual) > 0.05), []) AS flags
FROM s
