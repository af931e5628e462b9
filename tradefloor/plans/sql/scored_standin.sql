SELECT symbol, date, prob_up, label FROM (
  SELECT symbol, date, prob_up, lead(CASE WHEN ret > 0 THEN 1 ELSE 0 END) OVER (PARTITION BY symbol ORDER BY date) AS label
  FROM (
    SELECT symbol, date, close / lag(close) OVER (PARTITION BY symbol ORDER BY date) - 1 AS ret,
           CASE WHEN volume IS NOT NULL THEN (((floor(volume / 100) % 100) + 100) % 100) / 100 END AS prob_up
    FROM ({conformed_bars}) b0 WHERE close IS NOT NULL
  ) r
) q WHERE label IS NOT NULL AND prob_up IS NOT NULL
