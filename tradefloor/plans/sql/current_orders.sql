WITH e AS (SELECT DISTINCT ON (seq) * FROM order_events),
f AS (
  SELECT *, action = 'quote_shipping' AND coalesce(shipping_cost, 0) > 0 AS quote FROM e
),
g AS (
  SELECT order_id,
    arg_max(CASE WHEN quote THEN 'confirmed' WHEN action = 'confirm_payment' THEN 'processing' WHEN action = 'cancel' THEN 'cancelled' ELSE status END, seq)
      FILTER (WHERE quote OR action IN ('confirm_payment', 'cancel') OR (action = 'set_status' AND status IS NOT NULL)) AS status,
    arg_max(coalesce(shipping_cost, 0), seq) FILTER (WHERE quote OR action = 'edit_shipping') AS cost,
    arg_max(ts, seq) FILTER (WHERE quote) AS confirmed, arg_max(ts, seq) FILTER (WHERE action = 'confirm_payment') AS paid,
    arg_max(ts, seq) FILTER (WHERE action = 'cancel') AS cancelled,
    arg_max(ts, seq) FILTER (WHERE quote OR action IN ('confirm_payment', 'cancel', 'edit_shipping') OR (action = 'set_status' AND status IS NOT NULL)) AS updated
  FROM f GROUP BY order_id
)
SELECT o.id, coalesce(g.status, o.status) AS status, o.total, coalesce(cost, o.shipping_cost) AS shipping_cost,
  coalesce(o.total + cost, o.grand_total) AS grand_total, coalesce(confirmed, confirmed_at) AS confirmed_at, coalesce(paid, paid_at) AS paid_at,
  coalesce(cancelled, cancelled_at) AS cancelled_at, CASE WHEN cancelled IS NOT NULL THEN 'customer' ELSE o.cancelled_by END AS cancelled_by,
  coalesce(updated, o.updated_at) AS updated_at
FROM shop_orders o LEFT JOIN g ON g.order_id = o.id
