WITH c AS (
  SELECT id,
         CASE WHEN length(trim(name)) > 0 THEN trim(name) END AS name,
         nullif(regexp_replace(phone, '[^0-9]', '', 'g'), '') AS phone_digits,
         CASE WHEN length(trim(address)) > 0 THEN trim(address) END AS address,
         CASE WHEN length(trim(city)) > 0 THEN trim(city) END AS city,
         lower(nullif(trim(label), '')) AS label
  FROM customers
),
e AS (
  SELECT *, list_filter([
           CASE WHEN name IS NULL THEN 'name' END,
           CASE WHEN coalesce(length(phone_digits), 0) = 0 THEN 'phone' END,
           CASE WHEN coalesce(length(phone_digits), 0) < 9 THEN 'phone_length' END,
           CASE WHEN address IS NULL THEN 'address' END,
           CASE WHEN city IS NULL THEN 'city' END
         ], lambda x: x IS NOT NULL) AS errors
  FROM c
)
SELECT id, name, phone_digits, city, label, errors,
       NOT list_contains(errors, 'name') AND NOT list_contains(errors, 'phone') AS staff_ok, len(errors) = 0 AS signup_ok
FROM e
