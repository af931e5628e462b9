WITH s AS ({strategy_frame}),
a AS (SELECT symbol, product(1 + strat) AS eq, product(1 + ret) AS mk FROM s GROUP BY symbol)
SELECT symbol, eq - 1 AS strategy_return, mk - 1 AS market_return, eq - mk AS excess, 100000000 * eq AS final_capital FROM a
