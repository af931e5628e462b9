WITH d AS (SELECT *, regexp_replace(phone, '[^0-9]', '', 'g') AS digits FROM customers),
c AS (SELECT *, CASE WHEN length(digits) >= 9 THEN regexp_replace(digits, '^(62|0)', '') END AS number FROM d),
k AS (
  SELECT *, coalesce('n' || number, 'c' || id) AS person, nullif(regexp_replace(name, '^\s+|\s+$', '', 'g'), '') AS n1,
    nullif(regexp_replace(email, '^\s+|\s+$', '', 'g'), '') AS e1, nullif(regexp_replace(address, '^\s+|\s+$', '', 'g'), '') AS a1,
    nullif(regexp_replace(city, '^\s+|\s+$', '', 'g'), '') AS c1
  FROM c
),
s AS (
  SELECT person, arg_min(id, (created_at, id)) AS id, any_value(number) AS number, arg_min(n1, (created_at, id)) FILTER (WHERE n1 IS NOT NULL) AS name,
    arg_min(e1, (created_at, id)) FILTER (WHERE e1 IS NOT NULL) AS email, arg_min(a1, (created_at, id)) FILTER (WHERE a1 IS NOT NULL) AS address,
    arg_min(c1, (created_at, id)) FILTER (WHERE c1 IS NOT NULL) AS city, count(*) - 1 AS merged
  FROM k GROUP BY person
),
o AS (SELECT total, customer_id, regexp_replace(customer.phone, '[^0-9]', '', 'g') AS digits FROM shop_orders WHERE len(items) > 0),
p AS (
  SELECT coalesce(k.person, s.person) AS person, count(*) AS n_orders, sum(total) AS spent
  FROM o LEFT JOIN k ON k.id = o.customer_id
  LEFT JOIN s ON s.number = CASE WHEN length(o.digits) >= 9 THEN regexp_replace(o.digits, '^(62|0)', '') END GROUP BY 1
)
SELECT s.id, s.number, name, email, address, city, merged, coalesce(n_orders, 0) AS n_orders, coalesce(spent, 0) AS spent FROM s LEFT JOIN p USING (person)
