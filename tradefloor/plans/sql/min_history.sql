WITH b AS ({conformed_bars} )
SELECT symbol, count(*) AS n_bars, count(*) >= 20 AS dashboard, count(*) >= 50 AS features,
       count(*) >= 2 AS recommendation, count(*) >= 499 AS screener
FROM b WHERE close IS NOT NULL GROUP BY symbol
