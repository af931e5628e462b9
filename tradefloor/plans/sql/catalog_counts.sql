SELECT 'category' AS kind, category AS name, count(*) AS n FROM products GROUP BY category
UNION ALL SELECT 'category', NULL, count(*) FROM products
UNION ALL SELECT 'table', 'products', count(*) FROM products
UNION ALL SELECT 'table', 'customers', count(*) FROM customers
UNION ALL SELECT 'table', 'shop_orders', count(*) FROM shop_orders
UNION ALL SELECT 'table', 'staff', count(*) FROM staff
UNION ALL SELECT 'table', 'referral_codes', count(*) FROM referral_codes
UNION ALL SELECT 'table', 'categories', count(*) FROM categories
