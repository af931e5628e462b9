WITH l AS (SELECT DISTINCT id, unnest(items).product_id AS p FROM shop_orders),
k AS (SELECT * FROM l WHERE p IS NOT NULL),
t AS (SELECT a.p AS product_id, b.p AS other_id, count(*) AS together FROM k a JOIN k b ON a.id = b.id AND a.p <> b.p GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY together DESC, other_id) AS rank FROM t)
SELECT product_id, rank, other_id, together, together / n AS share
FROM r JOIN (SELECT p AS product_id, count(*) AS n FROM k GROUP BY p) USING (product_id) WHERE rank <= 5
