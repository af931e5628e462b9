SELECT p.id, p.category, coalesce(c.name, p.category) AS category_name
FROM products p LEFT JOIN categories c ON c.id = p.category
