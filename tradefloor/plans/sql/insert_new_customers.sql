WITH k AS (
  SELECT regexp_replace(phone, '[^0-9]', '', 'g') AS phone_digits, id, created_at FROM customers
)
SELECT phone_digits, arg_min(id, (created_at, id)) AS id, min(created_at) AS created_at, count(*) - 1 AS rejected
FROM k WHERE length(phone_digits) > 0 GROUP BY phone_digits
