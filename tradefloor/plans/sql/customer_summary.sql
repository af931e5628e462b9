WITH o AS (SELECT customer.phone AS phone, count(*) AS n, sum(total) AS spent, max(created_at) AS last_at FROM shop_orders GROUP BY 1)
SELECT c.id, coalesce(o.n, 0) AS n_orders, CAST(coalesce(o.spent, 0) AS BIGINT) AS spent, o.last_at AS last_order_at
FROM customers c LEFT JOIN o ON o.phone = c.phone
