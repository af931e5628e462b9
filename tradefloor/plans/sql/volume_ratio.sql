WITH b AS ({conformed_bars} )
SELECT symbol, date,
       volume / (CASE WHEN count(volume) OVER w = 20 THEN avg(volume) OVER w END + 1) AS vol_ratio
FROM b WHERE close IS NOT NULL
WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
