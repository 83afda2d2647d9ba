-- One-month at-the-money implied volatility against 21-session historical volatility.
WITH t AS {{atm_term_structure}},
h AS {{historical_volatility}},
s AS (SELECT DISTINCT underlying, date FROM t),
n AS (
  SELECT underlying, date, atm_iv,
         row_number() OVER (PARTITION BY underlying, date ORDER BY days) AS rn
  FROM t WHERE days >= 30
), m AS (
  SELECT s.underlying, s.date, n.atm_iv AS atm_iv_30
  FROM s LEFT JOIN n ON n.underlying = s.underlying AND n.date = s.date AND n.rn = 1
)
SELECT m.underlying, m.date, m.atm_iv_30, h.hv_21, m.atm_iv_30 - h.hv_21 AS spread
FROM m LEFT JOIN h ON h.underlying = m.underlying AND h.date = m.date
