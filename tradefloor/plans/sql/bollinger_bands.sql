WITH b AS ({conformed_bars} ),
s AS (
  SELECT symbol, date, close,
         CASE WHEN count(close) OVER w = 20 THEN avg(close) OVER w END AS mid,
         CASE WHEN count(close) OVER w = 20 THEN stddev_samp(close) OVER w END AS sd
  FROM b WHERE close IS NOT NULL
  WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
)
SELECT symbol, date, mid, mid + 2 * sd AS upper, mid - 2 * sd AS lower,
       ((mid + 2 * sd) - (mid - 2 * sd)) / mid AS bb_width,
       CASE WHEN (mid + 2 * sd) <> (mid - 2 * sd) THEN (close - (mid - 2 * sd)) / ((mid + 2 * sd) - (mid - 2 * sd)) END AS bb_position
FROM s
