SELECT symbol, date, ret, position, ret * position AS strat
FROM (
  SELECT symbol, date, ret,
         CASE WHEN lag(prob_up, 1) OVER (PARTITION BY symbol ORDER BY date) > 0.60 THEN 1 ELSE 0 END AS position
  FROM (
    SELECT symbol, date, close / lag(close) OVER (PARTITION BY symbol ORDER BY date) - 1 AS ret,
           CASE WHEN volume IS NOT NULL THEN (((floor(volume / 100) % 100) + 100) % 100) / 100 END AS prob_up
    FROM ({conformed_bars}) b0 WHERE close IS NOT NULL
  ) r
) q
WHERE ret IS NOT NULL
