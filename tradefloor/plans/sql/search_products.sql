SELECT id, name, category, price FROM products
