WITH RECURSIVE s AS (
  SELECT symbol, date, rn, greatest(d, 0) AS g, greatest(-d, 0) AS l FROM (
    SELECT symbol, date, close - lag(close) OVER w AS d, row_number() OVER w AS rn
    FROM ({conformed_bars}) b0 WHERE close IS NOT NULL
    WINDOW w AS (PARTITION BY symbol ORDER BY date)
  ) x
),
e(symbol, rn, gs, ls) AS (
  SELECT symbol, rn, g, l FROM s WHERE rn = 2
  UNION ALL
  SELECT s.symbol, s.rn, (1 - 1.0 / 14) * e.gs + (1.0 / 14) * s.g, (1 - 1.0 / 14) * e.ls + (1.0 / 14) * s.l
  FROM e JOIN s ON s.symbol = e.symbol AND s.rn = e.rn + 1
)
SELECT s.symbol, s.date,
       CASE WHEN s.rn < 14 THEN NULL WHEN e.ls = 0 THEN 100.0 ELSE 100 - 100 / (1 + e.gs / e.ls) END AS rsi
FROM s LEFT JOIN e ON e.symbol = s.symbol AND e.rn = s.rn
