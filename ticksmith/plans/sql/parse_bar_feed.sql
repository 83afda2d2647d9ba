-- Every landed bar line typed: ISO date from the first ten characters, lenient numbers.
SELECT batch_id, underlying, pulled_for, landed_at, TRY_CAST(substr(date, 1, 10) AS DATE) AS date,
       CASE WHEN regexp_matches(regexp_replace(open, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(open, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS open,
       CASE WHEN regexp_matches(regexp_replace(high, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(high, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS high,
       CASE WHEN regexp_matches(regexp_replace(low, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(low, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS low,
       CASE WHEN regexp_matches(regexp_replace(close, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(close, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS close,
       CASE WHEN regexp_matches(regexp_replace(adj_close, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(adj_close, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS adj_close,
       CASE WHEN (CASE WHEN regexp_matches(regexp_replace(volume, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(volume, '^\s+|\s+$', '', 'g') AS DOUBLE) END) = floor(CASE WHEN regexp_matches(regexp_replace(volume, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(volume, '^\s+|\s+$', '', 'g') AS DOUBLE) END) THEN CAST(CASE WHEN regexp_matches(regexp_replace(volume, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(volume, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS BIGINT) END AS volume
FROM bar_feed
