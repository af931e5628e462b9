WITH s AS ({strategy_frame})
SELECT symbol, count(*) AS n, pow(product(1 + strat), 252.0 / count(*)) - 1 AS strategy_cagr,
       pow(product(1 + ret), 252.0 / count(*)) - 1 AS market_cagr
FROM s GROUP BY symbol
