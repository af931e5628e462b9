WITH l AS (
  SELECT id, date_trunc('month', created_at AT TIME ZONE 'UTC' + INTERVAL 7 HOUR)::DATE AS month, unnest(items) AS i
  FROM shop_orders WHERE status <> 'cancelled'
),
r AS (
  SELECT l.id, month, i.product_id AS product_id, p.category, coalesce(i.qty, 0) AS units, coalesce(i.qty, 0) * coalesce(i.price, 0) AS revenue
  FROM l LEFT JOIN products p ON p.id = i.product_id WHERE i IS NOT NULL
)
SELECT month, 'product' AS level, category, product_id, count(DISTINCT id) AS orders, sum(units) AS units, sum(revenue) AS revenue FROM r GROUP BY month, category, product_id
UNION ALL SELECT month, 'category', category, NULL, count(DISTINCT id), sum(units), sum(revenue) FROM r GROUP BY month, category
UNION ALL SELECT month, 'all', NULL, NULL, count(DISTINCT id), sum(units), sum(revenue) FROM r GROUP BY month
