SELECT symbol, coalesce(current_price, previous_close) AS price, sector, nullif(market_cap, 0) AS market_cap, trailing_pe,
       nullif(dividend_yield, 0) * 100 AS dividend_pct,
       CASE WHEN upper(replace(rating, '_', ' ')) = 'NONE' THEN NULL ELSE upper(replace(rating, '_', ' ')) END AS rating,
       summary
FROM fundamentals
