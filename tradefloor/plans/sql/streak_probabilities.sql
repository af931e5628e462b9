WITH b AS ({conformed_bars} ),
r AS (
  SELECT symbol, date, close / lag(close) OVER (PARTITION BY symbol ORDER BY date) - 1 AS ret
  FROM b WHERE close IS NOT NULL
),
d AS (
  SELECT symbol, date, CASE WHEN ret > 0 THEN 1 ELSE 0 END AS dir FROM r
),
s AS (
  SELECT symbol, date, dir, lead(dir) OVER w AS nxt,
         count(dir) OVER w2 = 2 AND sum(dir) OVER w2 = 2 AS s2,
         count(dir) OVER w3 = 3 AND sum(dir) OVER w3 = 3 AS s3
  FROM d
  WINDOW w AS (PARTITION BY symbol ORDER BY date),
         w2 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 1 PRECEDING AND CURRENT ROW),
         w3 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
)
SELECT symbol, 2 AS k, count(*) AS n, avg(nxt) AS p_up_next FROM s WHERE s2 AND nxt IS NOT NULL GROUP BY symbol
UNION ALL
SELECT symbol, 3 AS k, count(*) AS n, avg(nxt) AS p_up_next FROM s WHERE s3 AND nxt IS NOT NULL GROUP BY symbol
