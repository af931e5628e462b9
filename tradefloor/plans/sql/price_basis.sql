WITH b AS ({conformed_bars} )
SELECT symbol, date, adj_close AS price FROM b WHERE close IS NOT NULL
