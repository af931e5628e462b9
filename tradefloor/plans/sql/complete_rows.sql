WITH b AS ({conformed_bars} )
SELECT symbol, date, open, high, low, close, volume FROM b
WHERE close IS NOT NULL AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND volume IS NOT NULL
