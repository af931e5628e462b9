WITH b AS ({conformed_bars} ),
r AS (
  SELECT symbol, date, close / lag(close) OVER (PARTITION BY symbol ORDER BY date) - 1 AS ret
  FROM b WHERE close IS NOT NULL
),
d AS (
  SELECT symbol, ret, CASE WHEN ret > 0 THEN 1 ELSE 0 END AS dir,
         lead(CASE WHEN ret > 0 THEN 1 ELSE 0 END) OVER (PARTITION BY symbol ORDER BY date) AS nxt
  FROM r
),
p AS (
  SELECT symbol, count(ret) AS n,
         coalesce(avg(nxt) FILTER (WHERE ret IS NOT NULL AND nxt IS NOT NULL AND dir = 1), 0) AS uu,
         coalesce(avg(nxt) FILTER (WHERE ret IS NOT NULL AND nxt IS NOT NULL AND dir = 0), 0) AS du
  FROM d GROUP BY symbol
)
SELECT symbol, uu AS p_up_after_up, 1 - uu AS p_down_after_up, du AS p_up_after_down, 1 - du AS p_down_after_down
FROM p WHERE n >= 2
