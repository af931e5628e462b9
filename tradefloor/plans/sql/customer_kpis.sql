SELECT (SELECT count(*) FROM customers) AS customers,
       (SELECT count(*) FROM customers c JOIN (
          SELECT DISTINCT customer.phone AS phone FROM shop_orders
          WHERE created_at >= TIMESTAMPTZ '2026-01-20 00:00:00+00' - INTERVAL 720 HOUR AND created_at <= TIMESTAMPTZ '2026-01-20 00:00:00+00'
        ) o ON o.phone = c.phone) AS active,
       (SELECT count(*) FROM shop_orders) AS orders,
       (SELECT count(*) FROM customers WHERE created_at > TIMESTAMPTZ '2026-01-20 00:00:00+00' - INTERVAL 24 HOUR
                                       AND created_at <= TIMESTAMPTZ '2026-01-20 00:00:00+00') AS new_24h
