WITH b AS ({conformed_bars} ),
s AS (
  SELECT symbol, date, close,
         CASE WHEN count(close) OVER w5 = 5 THEN avg(close) OVER w5 END AS sma5,
         CASE WHEN count(close) OVER w20 = 20 THEN avg(close) OVER w20 END AS sma20,
         CASE WHEN count(close) OVER w50 = 50 THEN avg(close) OVER w50 END AS sma50,
         CASE WHEN count(close) OVER w200 = 200 THEN avg(close) OVER w200 END AS sma200
  FROM b WHERE close IS NOT NULL
  WINDOW w5 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
         w20 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
         w50 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW),
         w200 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 199 PRECEDING AND CURRENT ROW)
)
SELECT symbol, date, sma5, sma20, sma50, sma200, close / sma50 AS ratio_sma50, close / sma200 AS ratio_sma200 FROM s
