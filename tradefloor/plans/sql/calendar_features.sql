WITH b AS ({conformed_bars} )
SELECT symbol, date, CAST(isodow(date) - 1 AS INTEGER) AS weekday, CAST(month(date) AS INTEGER) AS month
FROM b WHERE close IS NOT NULL
