-- Each raw quote with its underlying's close on the same date when unambiguous.
WITH spot AS (
  SELECT underlying, date, CASE WHEN min(c) = max(c) THEN min(c) END AS spot
  FROM (SELECT underlying, date, CASE WHEN isnan(close) THEN NULL ELSE close END AS c FROM daily_bars)
  GROUP BY underlying, date
)
SELECT q.source_seq, q.underlying, q.date, s.spot
FROM option_quotes q LEFT JOIN spot s ON q.underlying = s.underlying AND q.date = s.date
