WITH e AS (SELECT DISTINCT ON (seq) * FROM order_events),
f AS (
  SELECT *, action = 'quote_shipping' AND coalesce(shipping_cost, 0) > 0 AS quote FROM e
)
SELECT order_id,
       arg_max(CASE WHEN quote THEN 'confirmed' WHEN action = 'confirm_payment' THEN 'processing'
                    WHEN action = 'cancel' THEN 'cancelled' ELSE status END, seq)
         FILTER (WHERE quote OR action IN ('confirm_payment', 'cancel', 'set_status')) AS status,
       arg_max(coalesce(shipping_cost, 0), seq) FILTER (WHERE quote OR action = 'edit_shipping') AS shipping_cost,
       arg_max(ts, seq) FILTER (WHERE quote) AS confirmed_at,
       arg_max(ts, seq) FILTER (WHERE action = 'confirm_payment') AS paid_at,
       arg_max(ts, seq) FILTER (WHERE action = 'cancel') AS cancelled_at,
       count(*) AS n_events
FROM f GROUP BY order_id
