-- Per clean symbol: calendar holes and extreme returns with first examples.
WITH clean AS {{clean_bars}},
fc AS (
  SELECT DISTINCT holiday AS date FROM exchange_holidays
  WHERE exchange = 'NYSE' AND kind = 'full_close'
), span AS (
  SELECT make_date(min(year(holiday)), 1, 1) AS lo, make_date(max(year(holiday)), 12, 31) AS hi
  FROM exchange_holidays WHERE exchange = 'NYSE'
), cal AS (
  SELECT CAST(g.d AS DATE) AS date, row_number() OVER (ORDER BY g.d) AS session_no
  FROM span, generate_series(CAST(span.lo AS TIMESTAMP), CAST(span.hi AS TIMESTAMP), INTERVAL 1 DAY) AS g(d)
  WHERE isodow(g.d) <= 5 AND CAST(g.d AS DATE) NOT IN (SELECT date FROM fc)
), s AS (
  SELECT c.underlying, c.date, CAST(c.date - lag(c.date) OVER w AS INTEGER) AS gap_days,
         CAST(k.session_no - lag(k.session_no) OVER w - 1 AS INTEGER) AS missing_sessions,
         CASE WHEN lag(c.close) OVER w = 0 THEN NULL ELSE c.close / lag(c.close) OVER w - 1 END AS ret
  FROM clean c LEFT JOIN cal k USING (date)
  WINDOW w AS (PARTITION BY c.underlying ORDER BY c.date)
)
SELECT underlying, count(*) AS n_rows,
       count(*) FILTER (WHERE gap_days > 1) AS n_holes,
       coalesce(list({'date_after': date, 'gap_days': gap_days, 'missing_sessions': missing_sessions}
                     ORDER BY date) FILTER (WHERE gap_days > 1), [])[1:5] AS holes_example,
       count(*) FILTER (WHERE abs(ret) > 0.2) AS n_extreme_returns,
       coalesce(list({'date': date, 'ret': ret} ORDER BY date) FILTER (WHERE abs(ret) > 0.2), [])[1:6]
         AS extreme_examples
FROM s GROUP BY underlying
