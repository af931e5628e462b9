WITH b AS ({conformed_bars} ),
r AS (
  SELECT symbol, date, close / lag(close) OVER (PARTITION BY symbol ORDER BY date) - 1 AS ret
  FROM b WHERE close IS NOT NULL
)
SELECT symbol, date, CAST(lead(CASE WHEN ret > 0 THEN 1 ELSE 0 END) OVER (PARTITION BY symbol ORDER BY date) AS INTEGER) AS label
FROM r
