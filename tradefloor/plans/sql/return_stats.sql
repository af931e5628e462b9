WITH b AS ({conformed_bars} ),
r AS (
  SELECT symbol, close / lag(close) OVER (PARTITION BY symbol ORDER BY date) - 1 AS ret
  FROM b WHERE close IS NOT NULL
)
SELECT symbol, count(ret) AS total, count(*) FILTER (WHERE ret > 0) AS up, count(*) FILTER (WHERE ret < 0) AS down,
       (count(*) FILTER (WHERE ret > 0)) / count(ret) AS prob_up, (count(*) FILTER (WHERE ret < 0)) / count(ret) AS prob_down,
       avg(ret) AS mean_ret, stddev_samp(ret) AS std_ret
FROM r WHERE ret IS NOT NULL GROUP BY symbol
