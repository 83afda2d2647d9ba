-- Share of null mids per top expiry and strike bucket, all 30 buckets listed.
WITH c AS {{clean_quotes_with_spot}},
t AS {{top_expiries}},
r AS (
  SELECT c.*, row_number() OVER w AS r, count(*) OVER (PARTITION BY c.underlying, c.date, c.expiry) AS n
  FROM c JOIN t USING (underlying, date, expiry)
  WINDOW w AS (PARTITION BY c.underlying, c.date, c.expiry ORDER BY c.strike, c.cp NULLS LAST)
), b AS (
  SELECT *, CASE WHEN n = 1 THEN 1 ELSE greatest(1, (30 * (r - 1) + n - 2) // (n - 1)) END AS bucket FROM r
), agg AS (
  SELECT underlying, date, expiry, bucket, count(*) AS n_rows,
         avg(CASE WHEN mid IS NULL THEN 1.0 ELSE 0.0 END) AS null_mid_share
  FROM b GROUP BY ALL
)
SELECT t.underlying, t.date, t.expiry, CAST(g.k AS INTEGER) AS bucket,
       coalesce(agg.n_rows, 0) AS n_rows, agg.null_mid_share
FROM t CROSS JOIN range(1, 31) AS g(k)
LEFT JOIN agg ON agg.underlying = t.underlying AND agg.date = t.date AND agg.expiry = t.expiry
             AND agg.bucket = g.k
