WITH s AS ({strategy_frame})
SELECT symbol, date,
       product(1 + strat) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS equity,
       product(1 + ret) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS market
FROM s
