-- Rolling 63-common-date correlation of each symbol's returns with QIDX.
WITH r AS {{daily_log_returns}},
i AS (SELECT date, ret AS idx FROM r WHERE underlying = 'QIDX' AND ret IS NOT NULL),
j AS (SELECT r.underlying, r.date, r.ret, i.idx FROM r JOIN i USING (date)
      WHERE r.underlying <> 'QIDX' AND r.ret IS NOT NULL)
SELECT underlying, date,
       CASE WHEN count(*) OVER w = 63 AND max(ret) OVER w <> min(ret) OVER w
                 AND max(idx) OVER w <> min(idx) OVER w
            THEN corr(ret, idx) OVER w END AS corr_63
FROM j
WINDOW w AS (PARTITION BY underlying ORDER BY date ROWS BETWEEN 62 PRECEDING AND CURRENT ROW)
