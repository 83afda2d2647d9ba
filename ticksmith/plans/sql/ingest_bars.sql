-- Typed bars for the trailing year (as of 2025-12-31) from each symbol's latest download.
WITH fc AS (
  SELECT DISTINCT holiday AS date FROM exchange_holidays WHERE exchange = 'NYSE' AND kind = 'full_close'
), days AS (
  SELECT CAST(g.d AS DATE) AS date
  FROM generate_series(TIMESTAMP '2024-12-31', TIMESTAMP '2025-12-31', INTERVAL 1 DAY) AS g(d)
  WHERE isodow(g.d) <= 5 AND CAST(g.d AS DATE) NOT IN (SELECT date FROM fc)
), win AS (SELECT min(date) AS lo, max(date) AS hi FROM days),
batches AS (
  SELECT DISTINCT batch_id, underlying, pulled_for, landed_at FROM bar_feed WHERE pulled_for <= DATE '2025-12-31'
), chosen AS (
  SELECT batch_id, underlying FROM (
    SELECT *, row_number() OVER (PARTITION BY underlying ORDER BY pulled_for DESC, landed_at DESC, batch_id DESC) AS rn
    FROM batches) WHERE rn = 1
), rows AS (
  SELECT f.underlying, TRY_CAST(substr(f.date, 1, 10) AS DATE) AS date,
         CASE WHEN regexp_matches(regexp_replace(f.open, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(f.open, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS open,
         CASE WHEN regexp_matches(regexp_replace(f.high, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(f.high, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS high,
         CASE WHEN regexp_matches(regexp_replace(f.low, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(f.low, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS low,
         CASE WHEN regexp_matches(regexp_replace(f.close, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(f.close, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS close,
         CASE WHEN regexp_matches(regexp_replace(f.adj_close, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(f.adj_close, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS adj_close,
         CASE WHEN (CASE WHEN regexp_matches(regexp_replace(f.volume, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(f.volume, '^\s+|\s+$', '', 'g') AS DOUBLE) END) = floor(CASE WHEN regexp_matches(regexp_replace(f.volume, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(f.volume, '^\s+|\s+$', '', 'g') AS DOUBLE) END) THEN CAST(CASE WHEN regexp_matches(regexp_replace(f.volume, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(f.volume, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS BIGINT) END AS volume
  FROM bar_feed f JOIN chosen c ON f.batch_id = c.batch_id AND f.underlying = c.underlying
)
SELECT rows.* FROM rows, win WHERE rows.date BETWEEN win.lo AND win.hi
