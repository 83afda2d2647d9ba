-- First and last raw bar date and row count per symbol.
SELECT underlying, min(date) AS first_date, max(date) AS last_date, count(*) AS n_rows
FROM daily_bars GROUP BY underlying
