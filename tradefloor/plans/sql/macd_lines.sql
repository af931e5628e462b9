SELECT symbol, date, rn, close, open, volume, ema12 - ema26 AS macd, signal, ema12 - ema26 - signal AS hist
FROM (
  WITH RECURSIVE s AS (
    SELECT symbol, date, close, open, volume, row_number() OVER (PARTITION BY symbol ORDER BY date) AS rn
    FROM ({conformed_bars}) b0 WHERE close IS NOT NULL
  ),
  e(symbol, rn, ema12, ema26, signal) AS (
    SELECT symbol, rn, close, close, CAST(0 AS DOUBLE) FROM s WHERE rn = 1
    UNION ALL
    SELECT s.symbol, s.rn,
           (1 - 2.0 / 13) * e.ema12 + (2.0 / 13) * s.close,
           (1 - 2.0 / 27) * e.ema26 + (2.0 / 27) * s.close,
           (1 - 2.0 / 10) * e.signal + (2.0 / 10) * (((1 - 2.0 / 13) * e.ema12 + (2.0 / 13) * s.close) - ((1 - 2.0 / 27) * e.ema26 + (2.0 / 27) * s.close))
    FROM e JOIN s ON s.symbol = e.symbol AND s.rn = e.rn + 1
  )
  SELECT s.symbol, s.date, s.rn, s.close, s.open, s.volume, e.ema12, e.ema26, e.signal
  FROM s JOIN e ON e.symbol = s.symbol AND e.rn = s.rn
) m
