-- Parsed bar feed lines on the raw bar column list.
SELECT underlying, date, open, high, low, close, adj_close, volume FROM {{parse_bar_feed}}
