-- Per chain document: capture date in New York time and whether it is the trade date.
SELECT doc_id, underlying, trade_date,
       CAST(timezone('America/New_York', captured_at) AS DATE) AS capture_date,
       CAST(timezone('America/New_York', captured_at) AS DATE) = trade_date AS is_current
FROM chain_feed
