WITH s AS ({strategy_frame})
SELECT symbol, count(*) FILTER (WHERE position = 1) AS trades,
       count(*) FILTER (WHERE position = 1 AND ret > 0) AS wins,
       coalesce((count(*) FILTER (WHERE position = 1 AND ret > 0)) / nullif(count(*) FILTER (WHERE position = 1), 0), 0) AS win_rate
FROM s GROUP BY symbol
