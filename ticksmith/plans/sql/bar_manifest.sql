-- Rows, columns and date range of each cleaned symbol.
WITH clean AS {{clean_bars}}
SELECT underlying, count(*) AS rows,
       ['open', 'high', 'low', 'close', 'adj_close', 'volume'] AS cols,
       min(date) AS min_date, max(date) AS max_date
FROM clean GROUP BY underlying
