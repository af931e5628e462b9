SELECT id,
       CAST(CASE WHEN original_price > price THEN (200 * (original_price - price) + original_price) // (2 * original_price) ELSE 0 END AS INTEGER) AS discount_pct,
       stock = 0 AS sold_out
FROM products
