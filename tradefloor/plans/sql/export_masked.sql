SELECT 'products' AS collection, CAST(id AS VARCHAR) AS record_id, false AS masked FROM products
UNION ALL SELECT 'customers', id, true FROM customers
UNION ALL SELECT 'orders', id, false FROM shop_orders
UNION ALL SELECT 'admins', id, true FROM staff
