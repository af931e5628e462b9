WITH s AS ({strategy_frame})
SELECT symbol,
       CASE WHEN stddev_samp(strat) > 0 THEN avg(strat) / stddev_samp(strat) * sqrt(252) ELSE 0 END AS strategy_sharpe,
       CASE WHEN stddev_samp(ret) > 0 THEN avg(ret) / stddev_samp(ret) * sqrt(252) END AS market_sharpe
FROM s GROUP BY symbol
