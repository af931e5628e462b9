WITH m AS ({macd_lines}),
a AS (
  SELECT symbol, date, rn, close, volume, macd, signal, hist,
         close / lag(close) OVER w - 1 AS ret,
         coalesce(close - lag(close) OVER w, 0) AS d,
         count(*) OVER (PARTITION BY symbol) AS n
  FROM m WINDOW w AS (PARTITION BY symbol ORDER BY date)
),
b AS (
  SELECT symbol, date, close, macd, signal, hist, ret,
         CASE WHEN ret > 0 THEN 1 ELSE 0 END AS direction,
         CASE WHEN count(close) OVER w5 = 5 THEN avg(close) OVER w5 END AS sma5,
         CASE WHEN count(close) OVER w20 = 20 THEN avg(close) OVER w20 END AS sma20,
         CASE WHEN n >= 50 THEN CASE WHEN count(close) OVER w50 = 50 THEN avg(close) OVER w50 END
              ELSE CASE WHEN rn = n THEN avg(close) OVER (PARTITION BY symbol) END END AS sma50,
         CASE WHEN count(d) OVER w14 = 14
              THEN 100 - 100 / (1 + avg(greatest(d, 0)) OVER w14 / (avg(greatest(-d, 0)) OVER w14 + 0.0001)) END AS rsi,
         volume / (CASE WHEN count(volume) OVER w20 = 20 THEN avg(volume) OVER w20 END + 1) AS vol_ratio,
         CAST(isodow(date) - 1 AS INTEGER) AS weekday
  FROM a WHERE n >= 20
  WINDOW w5 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
         w14 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW),
         w20 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
         w50 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)
)
SELECT symbol, date, close,
       coalesce(last_value(ret IGNORE NULLS) OVER run, first_value(ret IGNORE NULLS) OVER whole) AS ret,
       direction,
       coalesce(last_value(sma5 IGNORE NULLS) OVER run, first_value(sma5 IGNORE NULLS) OVER whole) AS sma5,
       coalesce(last_value(sma20 IGNORE NULLS) OVER run, first_value(sma20 IGNORE NULLS) OVER whole) AS sma20,
       coalesce(last_value(sma50 IGNORE NULLS) OVER run, first_value(sma50 IGNORE NULLS) OVER whole) AS sma50,
       coalesce(last_value(rsi IGNORE NULLS) OVER run, first_value(rsi IGNORE NULLS) OVER whole) AS rsi,
       macd, signal, hist,
       coalesce(last_value(vol_ratio IGNORE NULLS) OVER run, first_value(vol_ratio IGNORE NULLS) OVER whole) AS vol_ratio,
       weekday
FROM b
WINDOW run AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
       whole AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
