SELECT phone, CAST(rn AS INTEGER) AS rn, id, created_at, total FROM (
  SELECT customer.phone AS phone, id, created_at, total,
         row_number() OVER (PARTITION BY customer.phone ORDER BY created_at DESC, id DESC) AS rn
  FROM shop_orders
) x WHERE rn <= 5
