WITH s AS ({strategy_frame})
SELECT symbol, date, CAST(position AS INTEGER) AS position, strat FROM s
