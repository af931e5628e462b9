WITH d AS (
  SELECT regexp_replace(customer.phone, '[^0-9]', '', 'g') AS digits, date_trunc('month', created_at AT TIME ZONE 'UTC' + INTERVAL 7 HOUR)::DATE AS month, total
  FROM shop_orders WHERE status <> 'cancelled'
),
o AS (SELECT regexp_replace(digits, '^(62|0)', '') AS number, month, total FROM d WHERE length(digits) >= 9),
f AS (SELECT number, min(month) AS cohort FROM o GROUP BY 1),
c AS (SELECT cohort, count(*) AS customers FROM f GROUP BY 1),
g AS (SELECT cohort, customers, unnest(range(0, datediff('month', cohort, (SELECT max(month) FROM o)) + 1))::INT AS month_no FROM c),
a AS (
  SELECT cohort, datediff('month', cohort, month)::INT AS month_no, count(DISTINCT number) AS active, sum(total)::BIGINT AS spent
  FROM o JOIN f USING (number) GROUP BY 1, 2
)
SELECT cohort, month_no, customers, coalesce(active, 0) AS active, coalesce(active, 0) / customers AS share, coalesce(spent, 0) AS spent
FROM g LEFT JOIN a USING (cohort, month_no)
