WITH c AS (
  SELECT id, CASE WHEN length(trim(name)) > 0 THEN trim(name) END AS name,
         list_filter([
           CASE WHEN name IS NULL OR length(trim(name)) = 0 THEN 'name' END,
           CASE WHEN category IS NULL OR length(trim(category)) = 0 THEN 'category' END,
           CASE WHEN coalesce(price, 0) = 0 THEN 'price' END,
           CASE WHEN coalesce(stock, 0) = 0 THEN 'stock' END
         ], lambda x: x IS NOT NULL) AS errors,
         coalesce(original_price, price) AS original_price, coalesce(rating, 4.5) AS rating
  FROM products
)
SELECT id, name, len(errors) = 0 AS valid, errors, original_price, rating FROM c
