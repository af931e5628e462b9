WITH b AS ({conformed_bars} ),
d AS (
  SELECT symbol, date, coalesce(close - lag(close) OVER (PARTITION BY symbol ORDER BY date), 0) AS d
  FROM b WHERE close IS NOT NULL
),
gl AS (
  SELECT symbol, date, count(d) OVER w AS n,
         avg(greatest(d, 0)) OVER w AS g, avg(greatest(-d, 0)) OVER w AS l
  FROM d WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
)
SELECT symbol, date,
       CASE WHEN n < 14 THEN NULL
            WHEN l = 0 THEN CASE WHEN g > 0 THEN 100.0 END
            ELSE 100 - 100 / (1 + g / l) END AS rsi
FROM gl
