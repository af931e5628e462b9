WITH b AS ({conformed_bars} )
SELECT symbol, date, close FROM b
WHERE close IS NOT NULL AND date > DATE '2026-01-21' - INTERVAL 24 MONTH AND date <= DATE '2026-01-21'
