WITH f AS ({dashboard_features})
SELECT symbol, date, close, rsi
FROM f QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY date DESC) <= 100
