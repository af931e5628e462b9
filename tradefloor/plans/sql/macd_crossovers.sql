WITH m AS ({macd_lines}),
p AS (
  SELECT symbol, date, macd, signal, lag(macd) OVER w AS pm, lag(signal) OVER w AS ps
  FROM m WINDOW w AS (PARTITION BY symbol ORDER BY date)
)
SELECT symbol, date, macd > signal AND pm <= ps AS golden, macd < signal AND pm >= ps AS death, macd > signal AS above
FROM p WHERE pm IS NOT NULL
