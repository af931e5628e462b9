WITH lines AS (SELECT id, unnest(items) AS i FROM shop_orders),
sums AS (SELECT id, sum(coalesce(i.price, 0) * coalesce(i.qty, 0)) AS lines_total FROM lines GROUP BY 1)
SELECT 'order_customer' AS rule, id AS record_id, customer_id AS value FROM shop_orders WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT id FROM customers)
UNION SELECT 'order_product', id, i.product_id::VARCHAR FROM lines WHERE i.product_id IS NOT NULL AND i.product_id NOT IN (SELECT id FROM products)
UNION SELECT 'event_order', seq::VARCHAR, order_id FROM order_events WHERE order_id NOT IN (SELECT id FROM shop_orders)
UNION SELECT 'cart_product', cart_id::VARCHAR, product_id::VARCHAR FROM cart_events WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM products)
UNION SELECT 'product_category', id::VARCHAR, category FROM products WHERE category IS NOT NULL AND category NOT IN (SELECT id FROM categories)
UNION SELECT 'staff_code', id, referral_code FROM staff WHERE regexp_replace(referral_code, '\s', '', 'g') <> ''
  AND upper(regexp_replace(referral_code, '^\s+|\s+$', '', 'g')) NOT IN (SELECT upper(regexp_replace(code, '^\s+|\s+$', '', 'g')) FROM referral_codes)
UNION SELECT 'order_total', id, total::VARCHAR FROM shop_orders LEFT JOIN sums USING (id) WHERE total <> coalesce(lines_total, 0)
UNION SELECT 'order_grand_total', id, grand_total::VARCHAR FROM shop_orders WHERE grand_total <> 0 AND grand_total <> total + coalesce(shipping_cost, 0)
UNION SELECT 'code_used', code, used::VARCHAR FROM referral_codes WHERE used <> coalesce(len(used_by), 0)
