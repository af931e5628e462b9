WITH l AS (
  SELECT unnest(items) AS i FROM shop_orders WHERE status <> 'cancelled'
    AND created_at >= TIMESTAMPTZ '2026-01-20 00:00:00+00' - INTERVAL 720 HOUR AND created_at <= TIMESTAMPTZ '2026-01-20 00:00:00+00'
),
s AS (SELECT i.product_id AS id, sum(coalesce(i.qty, 0))::BIGINT AS sold FROM l GROUP BY 1)
SELECT id, (row_number() OVER (ORDER BY 30.0 * stock / sold, sold - stock DESC, id))::INT AS rank, name, stock, sold, sold - stock AS missing,
  30::DOUBLE * stock / sold AS days_left
FROM products JOIN s USING (id) WHERE sold > stock
