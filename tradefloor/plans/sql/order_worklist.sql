SELECT id, status, status = 'confirmed' AND coalesce(shipping_cost, 0) > 0 AS needs_payment,
       status IN ('pending', 'confirmed') AS can_cancel
FROM shop_orders
