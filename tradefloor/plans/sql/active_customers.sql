WITH o AS (
  SELECT customer.phone AS phone, max(created_at) AS last_at FROM shop_orders
  WHERE created_at >= TIMESTAMPTZ '2026-01-20 00:00:00+00' - INTERVAL 720 HOUR AND created_at <= TIMESTAMPTZ '2026-01-20 00:00:00+00'
  GROUP BY 1
)
SELECT c.id, o.last_at AS last_order_at FROM customers c JOIN o ON o.phone = c.phone
