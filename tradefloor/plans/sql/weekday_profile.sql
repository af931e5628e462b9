WITH b AS ({conformed_bars} ),
r AS (
  SELECT symbol, date, close / lag(close) OVER (PARTITION BY symbol ORDER BY date) - 1 AS ret
  FROM b WHERE close IS NOT NULL
)
SELECT symbol, CAST(isodow(date) - 1 AS INTEGER) AS weekday, count(*) AS n,
       avg(CASE WHEN ret > 0 THEN 1 ELSE 0 END) AS prob_up, avg(ret) AS mean_ret, stddev_samp(ret) AS std_ret
FROM r WHERE ret IS NOT NULL GROUP BY 1, 2
