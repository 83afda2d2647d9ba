-- Per clean snapshot: 60 equal-width moneyness bins from minimum to maximum.
WITH c AS {{clean_quotes_with_spot}},
m AS (SELECT underlying, date, moneyness FROM c WHERE moneyness IS NOT NULL),
st AS (
  SELECT underlying, date,
         CASE WHEN min(moneyness) = max(moneyness) THEN min(moneyness) - 0.5 ELSE min(moneyness) END AS lo,
         CASE WHEN min(moneyness) = max(moneyness) THEN max(moneyness) + 0.5 ELSE max(moneyness) END AS hi
  FROM m GROUP BY underlying, date
), binned AS (
  SELECT m.underlying, m.date,
         least(60, CAST(floor(60.0 * (m.moneyness - st.lo) / (st.hi - st.lo)) AS BIGINT) + 1) AS bin
  FROM m JOIN st USING (underlying, date)
), grid AS (
  SELECT st.*, CAST(g.b AS INTEGER) AS bin FROM st, range(1, 61) AS g(b)
)
SELECT g.underlying, g.date, g.bin,
       g.lo + (g.bin - 1) * (g.hi - g.lo) / 60 AS bin_lo,
       g.lo + g.bin * (g.hi - g.lo) / 60 AS bin_hi,
       (SELECT count(*) FROM binned x WHERE x.underlying = g.underlying AND x.date = g.date
                                      AND x.bin = g.bin) AS n
FROM grid g
