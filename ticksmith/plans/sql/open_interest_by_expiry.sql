-- Total open interest per clean snapshot and expiry.
WITH c AS {{clean_quotes_with_spot}}
SELECT underlying, date, expiry, CAST(sum(open_interest) AS BIGINT) AS total_open_interest
FROM c GROUP BY ALL
