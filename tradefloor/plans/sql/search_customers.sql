SELECT id, name, phone FROM customers
WHERE coalesce(contains(lower(name), ''), false) OR coalesce(contains(phone, ''), false) OR coalesce(contains(lower(email), ''), false)
