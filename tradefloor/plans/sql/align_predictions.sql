WITH b AS ({conformed_bars} ),
r AS (
  SELECT symbol, date, close / lag(close) OVER (PARTITION BY symbol ORDER BY date) - 1 AS ret,
         CASE WHEN volume IS NOT NULL THEN (((floor(volume / 100) % 100) + 100) % 100) / 100 END AS prob_up
  FROM b WHERE close IS NOT NULL
)
SELECT symbol, date, ret, prob_up FROM r WHERE ret IS NOT NULL
