WITH f AS ({dashboard_features})
SELECT symbol, date AS last_date, close, ret * 100 AS change_pct, rsi, macd, signal
FROM f QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY date DESC) = 1
