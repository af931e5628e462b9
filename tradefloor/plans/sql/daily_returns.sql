WITH b AS ({conformed_bars} ),
r AS (
  SELECT symbol, date, close / lag(close) OVER w - 1 AS ret
  FROM b WHERE close IS NOT NULL
  WINDOW w AS (PARTITION BY symbol ORDER BY date)
)
SELECT symbol, date, ret, CASE WHEN ret > 0 THEN 1 ELSE 0 END AS direction,
       lag(ret, 1) OVER w AS lag1, lag(ret, 2) OVER w AS lag2
FROM r WINDOW w AS (PARTITION BY symbol ORDER BY date)
