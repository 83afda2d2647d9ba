-- One typed row per listed contract of every landed chain document.
WITH sides AS (
  SELECT doc_id, underlying, trade_date, expiry, 'C' AS cp, unnest(calls) AS q,
         generate_subscripts(calls, 1) - 1 AS pos
  FROM chain_feed WHERE calls IS NOT NULL AND len(calls) > 0
  UNION ALL
  SELECT doc_id, underlying, trade_date, expiry, 'P' AS cp, unnest(puts) AS q,
         generate_subscripts(puts, 1) - 1 AS pos
  FROM chain_feed WHERE puts IS NOT NULL AND len(puts) > 0
)
SELECT doc_id, underlying, trade_date, TRY_CAST(substr(expiry, 1, 10) AS DATE) AS expiry, cp, CAST(pos AS INTEGER) AS pos,
       q.contractSymbol AS contract_symbol,
       CASE WHEN regexp_matches(regexp_replace(q.strike, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(q.strike, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS strike,
       CASE WHEN regexp_matches(regexp_replace(q.bid, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(q.bid, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS bid,
       CASE WHEN regexp_matches(regexp_replace(q.ask, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(q.ask, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS ask,
       CASE WHEN (CASE WHEN regexp_matches(regexp_replace(q.volume, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(q.volume, '^\s+|\s+$', '', 'g') AS DOUBLE) END) = floor(CASE WHEN regexp_matches(regexp_replace(q.volume, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(q.volume, '^\s+|\s+$', '', 'g') AS DOUBLE) END) THEN CAST(CASE WHEN regexp_matches(regexp_replace(q.volume, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(q.volume, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS BIGINT) END AS volume,
       CASE WHEN (CASE WHEN regexp_matches(regexp_replace(q.openInterest, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(q.openInterest, '^\s+|\s+$', '', 'g') AS DOUBLE) END) = floor(CASE WHEN regexp_matches(regexp_replace(q.openInterest, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(q.openInterest, '^\s+|\s+$', '', 'g') AS DOUBLE) END) THEN CAST(CASE WHEN regexp_matches(regexp_replace(q.openInterest, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(q.openInterest, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS BIGINT) END AS open_interest,
       CASE WHEN regexp_matches(regexp_replace(q.impliedVolatility, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(q.impliedVolatility, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS implied_vol
FROM sides
