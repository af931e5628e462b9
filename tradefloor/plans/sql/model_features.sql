WITH m AS ({macd_lines}),
a AS (
  SELECT symbol, date, close, volume, macd, signal, hist,
         close / lag(close) OVER w - 1 AS ret,
         coalesce(close - lag(close) OVER w, 0) AS d,
         count(*) OVER (PARTITION BY symbol) AS n
  FROM m WINDOW w AS (PARTITION BY symbol ORDER BY date)
),
b AS (
  SELECT symbol, date, ret, CASE WHEN ret > 0 THEN 1 ELSE 0 END AS direction,
         CASE WHEN count(close) OVER w5 = 5 THEN avg(close) OVER w5 END AS sma5,
         CASE WHEN count(close) OVER w20 = 20 THEN avg(close) OVER w20 END AS sma20,
         CASE WHEN count(close) OVER w50 = 50 THEN avg(close) OVER w50 END AS sma50,
         CASE WHEN count(d) OVER w14 = 14
              THEN 100 - 100 / (1 + avg(greatest(d, 0)) OVER w14 / (avg(greatest(-d, 0)) OVER w14 + 0.0001)) END AS rsi,
         macd, signal, hist,
         volume / (CASE WHEN count(volume) OVER w20 = 20 THEN avg(volume) OVER w20 END + 1) AS vol_ratio,
         CASE WHEN count(close) OVER w20 = 20 THEN avg(close) OVER w20 + 2 * stddev_samp(close) OVER w20 END AS bb_upper,
         CASE WHEN count(close) OVER w20 = 20 THEN avg(close) OVER w20 - 2 * stddev_samp(close) OVER w20 END AS bb_lower,
         CAST(isodow(date) - 1 AS INTEGER) AS weekday, CAST(month(date) AS INTEGER) AS month
  FROM a WHERE n >= 50
  WINDOW w5 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
         w14 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW),
         w20 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
         w50 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)
)
SELECT * FROM b
WHERE ret IS NOT NULL AND sma5 IS NOT NULL AND sma20 IS NOT NULL AND sma50 IS NOT NULL AND rsi IS NOT NULL
  AND macd IS NOT NULL AND signal IS NOT NULL AND hist IS NOT NULL AND vol_ratio IS NOT NULL
  AND bb_upper IS NOT NULL AND bb_lower IS NOT NULL
