WITH m AS ({macd_lines}),
d AS (
  SELECT symbol, date, close, open, hist, coalesce(close - lag(close) OVER (PARTITION BY symbol ORDER BY date), 0) AS d FROM m
),
r AS (
  SELECT symbol, date, close, open, hist, count(d) OVER w AS n, avg(greatest(d, 0)) OVER w AS g, avg(greatest(-d, 0)) OVER w AS l
  FROM d WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
),
x AS (
  SELECT symbol, date, close, open, hist,
         CASE WHEN n < 14 THEN NULL WHEN l = 0 THEN CASE WHEN g > 0 THEN 100.0 END ELSE 100 - 100 / (1 + g / l) END AS rsi
  FROM r
)
SELECT symbol, date, close < open AS down, hist >= 0 AS hist_up,
       CASE WHEN rsi < 30 THEN 'oversold' WHEN rsi > 70 THEN 'overbought' WHEN rsi IS NOT NULL THEN 'neutral' END AS rsi_band
FROM x
