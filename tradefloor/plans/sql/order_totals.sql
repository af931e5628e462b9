SELECT id, CAST(coalesce(list_sum(list_transform(items, lambda x: coalesce(x.qty, 0))), 0) AS BIGINT) AS units,
       total + coalesce(shipping_cost, 0) AS grand_total, coalesce(nullif(grand_total, 0), total) AS shown_total
FROM shop_orders
