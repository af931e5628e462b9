WITH RECURSIVE s AS (
  SELECT symbol, date, close, row_number() OVER (PARTITION BY symbol ORDER BY date) AS rn
  FROM ({conformed_bars}) b0 WHERE close IS NOT NULL
),
e(symbol, rn, date, ema12, ema26) AS (
  SELECT symbol, rn, date, close, close FROM s WHERE rn = 1
  UNION ALL
  SELECT s.symbol, s.rn, s.date, (1 - 2.0 / 13) * e.ema12 + (2.0 / 13) * s.close, (1 - 2.0 / 27) * e.ema26 + (2.0 / 27) * s.close
  FROM e JOIN s ON s.symbol = e.symbol AND s.rn = e.rn + 1
)
SELECT symbol, date, ema12, ema26 FROM e
