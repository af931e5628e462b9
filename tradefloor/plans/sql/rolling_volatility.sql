WITH b AS ({conformed_bars} ),
r AS (
  SELECT symbol, date, close / lag(close) OVER (PARTITION BY symbol ORDER BY date) - 1 AS ret
  FROM b WHERE close IS NOT NULL
)
SELECT symbol, date, CASE WHEN count(ret) OVER w = 14 THEN stddev_samp(ret) OVER w END AS volatility_14
FROM r WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
