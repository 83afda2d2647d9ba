-- Per scheduled event and symbol, the move that options implied before it and the moves that followed.
WITH b AS MATERIALIZED (
  SELECT underlying, date, close, lag(close) OVER (PARTITION BY underlying ORDER BY date) AS previous FROM {{clean_bars}}
), ev AS (
  SELECT DISTINCT upper(regexp_replace(kind, '^\s+|\s+$', '', 'g')) AS kind, date AS event_date, underlying
  FROM event_calendar
), d AS (
  SELECT ev.kind, ev.event_date, b.underlying, min(b.date) AS day0
  FROM ev JOIN b ON b.date >= ev.event_date AND (ev.underlying IS NULL OR ev.underlying = b.underlying) GROUP BY ALL
), o AS MATERIALIZED (
  SELECT underlying, date, expiry, strike, cp, spot, (bid + ask) / 2 AS mid FROM {{clean_quotes_with_spot}} WHERE spot > 0
), pairs AS (
  SELECT c.underlying, c.date, c.expiry, c.strike, c.spot, c.mid + p.mid AS cost
  FROM o c JOIN o p USING (underlying, date, expiry, strike) WHERE c.cp = 'C' AND p.cp = 'P'
), m AS (
  SELECT d.*, p.date AS snapshot_date, p.expiry, p.strike, p.cost / p.spot AS implied_move,
         row_number() OVER (PARTITION BY d.kind, d.event_date, d.underlying
                            ORDER BY p.date DESC, p.expiry, abs(p.strike - p.spot), p.strike) AS n
  FROM d JOIN pairs p ON p.underlying = d.underlying AND p.date < d.day0 AND p.expiry >= d.day0
), closes AS (
  SELECT m.*, b0.close AS c0, b0.previous, s.close AS first_close,
         CASE WHEN EXISTS (SELECT 1 FROM b x WHERE x.underlying = m.underlying AND x.date >= m.expiry) THEN
           (SELECT arg_max(coalesce(x.close, 0), x.date) FROM b x WHERE x.underlying = m.underlying AND x.date <= m.expiry)
         END AS last_close
  FROM m JOIN b b0 ON b0.underlying = m.underlying AND b0.date = m.day0
  LEFT JOIN b s ON s.underlying = m.underlying AND s.date = m.snapshot_date WHERE n = 1
)
SELECT kind, event_date, underlying, day0, snapshot_date, expiry, strike, implied_move,
       CASE WHEN c0 > 0 AND previous > 0 THEN abs(c0 / previous - 1) END AS event_move,
       CASE WHEN last_close > 0 AND first_close > 0 THEN abs(last_close / first_close - 1) END AS expiry_move
FROM closes
