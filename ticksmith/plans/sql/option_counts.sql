-- Per clean snapshot: contracts in total, per expiry and per side.
WITH c AS {{clean_quotes_with_spot}}
SELECT underlying, date, 'total' AS level, NULL AS value, count(*) AS n FROM c GROUP BY 1, 2
UNION ALL
SELECT underlying, date, 'expiry', strftime(expiry, '%Y-%m-%d'), count(*) FROM c GROUP BY 1, 2, 4
UNION ALL
SELECT underlying, date, 'cp', cp, count(*) FROM c WHERE cp IS NOT NULL GROUP BY 1, 2, 4
