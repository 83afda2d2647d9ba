-- Raw quotes from current chain documents: first arrival per contract.
-- source_seq: a range of 2^44 numbers per day, dealt to its documents in order of arrival.
WITH docs AS (
  SELECT * FROM chain_feed
  WHERE CAST(timezone('America/New_York', captured_at) AS DATE) = trade_date
), seq AS (
  SELECT doc_id, CAST(trade_date - DATE '1970-01-01' AS BIGINT) * 17592186044416 + coalesce(
           sum(2 * greatest(coalesce(len(calls), 0), coalesce(len(puts), 0))) OVER (
             PARTITION BY trade_date ORDER BY underlying, captured_at, doc_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS start
  FROM docs
), sides AS (
  SELECT doc_id, underlying, trade_date, expiry, 0 AS side, 'C' AS cp, unnest(calls) AS q,
         generate_subscripts(calls, 1) - 1 AS pos
  FROM docs WHERE calls IS NOT NULL AND len(calls) > 0
  UNION ALL
  SELECT doc_id, underlying, trade_date, expiry, 1 AS side, 'P' AS cp, unnest(puts) AS q,
         generate_subscripts(puts, 1) - 1 AS pos
  FROM docs WHERE puts IS NOT NULL AND len(puts) > 0
), typed AS (
  SELECT CAST(seq.start + s.pos * 2 + s.side AS BIGINT) AS source_seq,
         s.underlying, s.trade_date AS date, TRY_CAST(substr(s.expiry, 1, 10) AS DATE) AS expiry,
         CASE WHEN regexp_matches(regexp_replace(q.strike, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(q.strike, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS strike, s.cp,
         CASE WHEN regexp_matches(regexp_replace(q.bid, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(q.bid, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS bid,
         CASE WHEN regexp_matches(regexp_replace(q.ask, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(q.ask, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS ask,
         CASE WHEN (CASE WHEN regexp_matches(regexp_replace(q.volume, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(q.volume, '^\s+|\s+$', '', 'g') AS DOUBLE) END) = floor(CASE WHEN regexp_matches(regexp_replace(q.volume, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(q.volume, '^\s+|\s+$', '', 'g') AS DOUBLE) END) THEN CAST(CASE WHEN regexp_matches(regexp_replace(q.volume, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(q.volume, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS BIGINT) END AS volume,
         CASE WHEN (CASE WHEN regexp_matches(regexp_replace(q.openInterest, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(q.openInterest, '^\s+|\s+$', '', 'g') AS DOUBLE) END) = floor(CASE WHEN regexp_matches(regexp_replace(q.openInterest, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(q.openInterest, '^\s+|\s+$', '', 'g') AS DOUBLE) END) THEN CAST(CASE WHEN regexp_matches(regexp_replace(q.openInterest, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(q.openInterest, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS BIGINT) END AS open_interest,
         CASE WHEN regexp_matches(regexp_replace(q.impliedVolatility, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(q.impliedVolatility, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS implied_vol
  FROM sides s JOIN seq USING (doc_id)
)
SELECT source_seq, underlying, date, expiry, strike, cp, bid, ask,
       CASE WHEN bid IS NULL THEN ask WHEN ask IS NULL THEN bid ELSE (bid + ask) / 2 END AS mid,
       volume, open_interest, implied_vol
FROM (SELECT *, row_number() OVER (PARTITION BY underlying, date, expiry, cp, strike ORDER BY source_seq) AS rn
      FROM typed)
WHERE rn = 1
