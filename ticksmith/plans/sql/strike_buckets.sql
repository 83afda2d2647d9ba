-- Rank-based strike buckets (30) within each top-8 expiry of a clean snapshot.
WITH c AS {{clean_quotes_with_spot}},
t AS {{top_expiries}},
r AS (
  SELECT c.*, row_number() OVER w AS r, count(*) OVER (PARTITION BY c.underlying, c.date, c.expiry) AS n
  FROM c JOIN t USING (underlying, date, expiry)
  WINDOW w AS (PARTITION BY c.underlying, c.date, c.expiry ORDER BY c.strike, c.cp NULLS LAST)
)
SELECT underlying, date, expiry, cp, strike,
       CAST(CASE WHEN n = 1 THEN 1 ELSE greatest(1, (30 * (r - 1) + n - 2) // (n - 1)) END AS INTEGER) AS bucket
FROM r
