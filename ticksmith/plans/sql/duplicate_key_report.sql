-- Symbol-dates with more than one raw bar, and whether all copies agree.
SELECT underlying, date, sum(c) AS n, count(*) = 1 AS identical
FROM (SELECT underlying, date, open, high, low, close, adj_close, volume, count(*) AS c
      FROM daily_bars GROUP BY ALL)
GROUP BY underlying, date
HAVING sum(c) > 1
