WITH s AS ({strategy_frame}),
e AS (
  SELECT symbol, date, product(1 + strat) OVER w AS equity FROM s
  WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT symbol, min(equity / peak - 1) AS max_drawdown
FROM (SELECT symbol, equity, max(equity) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak FROM e) x
GROUP BY symbol
