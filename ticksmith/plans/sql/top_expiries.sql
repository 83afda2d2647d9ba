-- Per clean snapshot: the eight expiries with the most contracts.
WITH c AS {{clean_quotes_with_spot}},
n AS (SELECT underlying, date, expiry, count(*) AS n FROM c GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY underlying, date ORDER BY n DESC, expiry) AS rank FROM n)
SELECT underlying, date, CAST(rank AS INTEGER) AS rank, expiry, n FROM r WHERE rank <= 8
