-- Clean bars on a total-return basis, with the cash dividends that the adjusted closes contain.
WITH b AS (
  SELECT *, coalesce(close > 0 AND adj_close > 0, false) AS ok FROM {{clean_bars}}
), p AS (
  SELECT b.*, last_value(CASE WHEN ok THEN close END IGNORE NULLS) OVER w AS pc,
         last_value(CASE WHEN ok THEN adj_close END IGNORE NULLS) OVER w AS pa
  FROM b WINDOW w AS (PARTITION BY underlying ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT underlying, date, CASE WHEN ok THEN open * adj_close / close END AS open,
       CASE WHEN ok THEN high * adj_close / close END AS high, CASE WHEN ok THEN low * adj_close / close END AS low,
       CASE WHEN ok THEN adj_close END AS close, volume,
       CASE WHEN NOT ok THEN NULL WHEN pc * adj_close / pa - close >= 0.0001 * pc THEN pc * adj_close / pa - close
            ELSE 0 END AS dividend
FROM p
