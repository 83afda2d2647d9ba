-- Each symbol's bars from its newest download, dated within 365 days before its pull date.
WITH batches AS (
  SELECT DISTINCT batch_id, underlying, pulled_for, landed_at FROM bar_feed
), newest AS (
  SELECT batch_id, underlying FROM (
    SELECT *, row_number() OVER (PARTITION BY underlying ORDER BY pulled_for DESC, landed_at DESC, batch_id DESC) AS rn
    FROM batches) WHERE rn = 1
), rows AS (
  SELECT f.underlying, f.pulled_for, TRY_CAST(substr(f.date, 1, 10) AS DATE) AS date,
         CASE WHEN regexp_matches(regexp_replace(f.open, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(f.open, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS open,
         CASE WHEN regexp_matches(regexp_replace(f.high, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(f.high, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS high,
         CASE WHEN regexp_matches(regexp_replace(f.low, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(f.low, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS low,
         CASE WHEN regexp_matches(regexp_replace(f.close, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(f.close, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS close,
         CASE WHEN regexp_matches(regexp_replace(f.adj_close, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(f.adj_close, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS adj_close,
         CASE WHEN (CASE WHEN regexp_matches(regexp_replace(f.volume, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(f.volume, '^\s+|\s+$', '', 'g') AS DOUBLE) END) = floor(CASE WHEN regexp_matches(regexp_replace(f.volume, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(f.volume, '^\s+|\s+$', '', 'g') AS DOUBLE) END) THEN CAST(CASE WHEN regexp_matches(regexp_replace(f.volume, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(f.volume, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS BIGINT) END AS volume
  FROM bar_feed f JOIN newest n ON f.batch_id = n.batch_id AND f.underlying = n.underlying
)
SELECT underlying, date, open, high, low, close, adj_close, volume
FROM rows WHERE date BETWEEN pulled_for - INTERVAL 365 DAY AND pulled_for
