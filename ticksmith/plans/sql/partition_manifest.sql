-- Rows and columns of each requested clean snapshot partition.
WITH c AS {{clean_options}},
n AS (SELECT date, underlying, count(*) AS rows FROM c GROUP BY ALL)
SELECT r.date, r.underlying, coalesce(n.rows, 0) AS rows,
       ['date', 'expiry', 'strike', 'cp', 'bid', 'ask', 'mid', 'volume', 'open_interest',
        'implied_vol', 'moneyness', 'underlying'] AS cols
FROM (SELECT DISTINCT date, underlying FROM option_quotes) r
LEFT JOIN n ON n.date = r.date AND n.underlying = r.underlying
